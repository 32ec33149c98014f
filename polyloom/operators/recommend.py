"""Item recommendations based on community detection in the user-item graph.

Label propagation (Raghavan, Albert and Kumara, 2007) clusters users with the items they share, and each user
is recommended the most popular items in their community. Unlike item co-occurrence counts or scoring every item
for every user, no step generates pairs within a group, so the cost is linear in the number of interactions even
if they are heavily skewed towards one user or item.

An interaction history stores each user's items as lists of numeric ids; :func:`build_interaction_history` builds
one from ``user, item`` rows. Item names are joined back once per ranking entry, so the cost of the intermediate
steps does not depend on name length.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_size,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    log10,
    posexplode,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from polyloom.operators.adjacency import ADJACENCY_WRITE_OPTIONS, adjacency_lists
from polyloom.operators.joins import skew_join, union_all
from polyloom.operators.ranking import (
    top_n_per_group,
    with_row_number,
    with_monotonic_id,
)
from polyloom.plans.barriers import disable_broadcast, with_column_no_pushdown
from polyloom.plans.scratch import materialize, release_materialized

# Id of the global community, which contains all users. Detected communities have non-negative ids.
_EVERYONE = -1
BLOCK_SIZE = 1024


def _max_list_size() -> int:
    """Return half a block, leaving room for the recommendations within the map-side limit of :func:`top_n_per_group`."""
    return BLOCK_SIZE // 2


@dataclass(frozen=True)
class InteractionHistory:
    """User-item interactions. ``users`` maps each ``user`` to an ``id``, and ``items`` each ``item`` to a ``number``.

    ``lists`` holds the :func:`adjacency_lists` of item numbers per user ``id``, and ``audiences`` those of user ids
    per item ``number``.
    """

    users: DataFrame
    items: DataFrame
    lists: DataFrame
    audiences: DataFrame


def _index_item_audiences(item_name_lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the ``items`` and ``audiences`` of an :class:`InteractionHistory` from each user's lists of item names."""
    interactions = item_name_lists.select(
        col("id").alias("fan"), explode("members").alias("item")
    )
    users_by_item = adjacency_lists(interactions, "item", "fan", _max_list_size())
    # Tied votes go to the higher item number, so number items in hash order to avoid alphabetical bias.
    order_by = [shiftrightunsigned(xxhash64("item"), 1), "item"]
    items = with_monotonic_id(
        users_by_item.select("item").distinct(), order_by, "number", ["item"]
    )
    indexed = skew_join(disable_broadcast(users_by_item), items, ["item"]).select(
        "number", "members", "degree"
    )
    audiences = materialize(indexed, "audiences", ADJACENCY_WRITE_OPTIONS)
    release_materialized(users_by_item)
    return items, audiences


def build_interaction_history(visits: DataFrame) -> InteractionHistory:
    """Materialize non-null ``user, item`` rows, which may contain duplicates, as an :class:`InteractionHistory`."""
    item_name_lists = adjacency_lists(visits, "user", "item", _max_list_size())
    light_users, heavy_users = (
        item_name_lists.where(condition).select("user", "id")
        for condition in ("NOT split", "split")
    )
    items, audiences = _index_item_audiences(item_name_lists)
    edges = audiences.select("number", explode("members").alias("fan"))
    item_lists = (
        adjacency_lists(edges, "fan", "number", _max_list_size())
        .drop("id")
        .withColumnRenamed("fan", "id")
    )
    return InteractionHistory(
        union_all([light_users, heavy_users.distinct()]), items, item_lists, audiences
    )


def explode_seen_items(item_lists: DataFrame, *columns: str) -> DataFrame:
    """Explode the lists into one row per user and seen item ``number``, keeping the given ``columns``."""
    return item_lists.select(*columns, explode("members").alias("number"))


def _assign_by_weighted_vote(
    adjacency: DataFrame,
    communities: DataFrame,
    source_col: str,
    target_col: str,
    weight: Column,
) -> DataFrame:
    """Assign each target node to the community with the highest total weight among its adjacent source nodes."""
    weighted = skew_join(
        disable_broadcast(adjacency), communities, [source_col]
    ).withColumn("weight", weight)
    votes = (
        weighted.withColumn(target_col, explode("members"))
        .groupBy(target_col, "community")
        .sum("weight")
    )
    top_community = F.max(struct("sum(weight)", "community"))["community"]
    return votes.groupBy(target_col).agg(top_community.alias("community"))


def detect_user_communities(
    history: InteractionHistory, num_iterations: int = 2
) -> DataFrame:
    """Assign a ``community`` to each user ``id`` by label propagation, starting from one community per item.

    An item's vote weight decreases with each order of magnitude of its user count, so a universally popular item
    does not absorb the other communities. Weights are integers, which keeps ties deterministic across runs.
    """
    weight = floor(1000 / ceil(log10(col("degree") + 10)))
    seeds = history.audiences.select(
        "members", weight.alias("weight"), col("number").alias("community")
    )
    top_community = F.max(struct("weight", "community"))["community"]
    user_labels = (
        seeds.withColumn("id", explode("members"))
        .groupBy("id")
        .agg(top_community.alias("community"))
    )
    for _ in range(num_iterations):
        item_labels = _assign_by_weighted_vote(
            history.lists, user_labels, "id", "number", lit(1)
        )
        user_labels = _assign_by_weighted_vote(
            history.audiences, item_labels, "number", "id", weight
        )
    return materialize(user_labels, "users", ADJACENCY_WRITE_OPTIONS)


def _add_global_community(rows: DataFrame) -> DataFrame:
    """Emit each row twice: once for its own ``community`` and once for the global community."""
    return rows.withColumn("community", explode(array("community", lit(_EVERYONE))))


def _count_item_users(history: DataFrame) -> DataFrame:
    """Count the users per ``community`` and item ``number``, as ``fans``."""
    interactions = explode_seen_items(_add_global_community(history), "community")
    return interactions.groupBy("community", "number").agg(count("*").alias("fans"))


def _to_recommendations(entries: Column, user_count: Column) -> Column:
    """Convert an array of ``position, number, item, fans`` ranking entries into recommendations, best first."""

    def to_struct(entry: Column) -> Column:
        return struct(
            entry.number.alias("number"),
            entry["item"].alias("item"),
            (entry.fans / user_count).alias("share"),
        )

    return transform(sort_array(entries), to_struct)


def _recommend_for_light_users(
    history: DataFrame, popularity: DataFrame, community_sizes: DataFrame, n: int
) -> DataFrame:
    """Recommend items to users whose history fits in one list, by filtering each ranking's top items within the row."""
    top_items = (
        top_n_per_group(
            popularity, _max_list_size() + n, ["community"], [desc("fans"), "item"]
        )
        .groupBy("community")
        .agg(
            collect_list(
                struct(col("place").alias("position"), "number", "item", "fans")
            ).alias("entries")
        )
        .join(community_sizes, "community")
        .select(
            "community", _to_recommendations(col("entries"), col("count")).alias("own")
        )
    )
    # Safe to broadcast: this is a single row of bounded size.
    global_top = broadcast(
        top_items.where(col("community") == _EVERYONE).select(
            col("own").alias("general")
        )
    )
    candidates = skew_join(
        disable_broadcast(history), top_items, ["community"]
    ).crossJoin(global_top)
    unseen_cols = []
    for ranking_col in ("own", "general"):
        candidates = with_column_no_pushdown(
            candidates, ranking_col, F.slice(ranking_col, 1, array_size("members") + n)
        )
        unseen = F.filter(
            ranking_col, lambda rec: ~array_contains("members", rec.number)
        )
        unseen_cols.append(F.slice(unseen, 1, n).alias(ranking_col))
    return candidates.select("user", *unseen_cols, col("members").alias("seen"))


def _compute_search_ranges(users: DataFrame, rankings: DataFrame, n: int) -> DataFrame:
    """Compute the range of ranking positions to search, ``first`` to ``horizon``, per ``user`` and ``community``.

    If a user has seen ``k`` items, their top ``n`` unseen items are within the ranking's first ``k + n`` positions.
    """
    bounds = rankings.groupBy("community").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    upper_bound = least("last", col("first") + col("seen") + (n - 1))
    return skew_join(_add_global_community(users), bounds, ["community"]).withColumn(
        "horizon", upper_bound
    )


def _find_unseen_positions(
    history: DataFrame, search_ranges: DataFrame, rankings: DataFrame, n: int
) -> DataFrame:
    """Return ``user`` and ``position`` for the first ``n`` unseen positions in each search range.

    Ranges are split into blocks, so a user who has seen nearly every item is not processed by a single task.
    """
    blocks = search_ranges.withColumn(
        "block", explode(sequence("first", "horizon", lit(BLOCK_SIZE)))
    )
    seen = (
        skew_join(
            skew_join(history, search_ranges, ["user"]),
            rankings,
            ["community", "number"],
        )
        .where("position <= horizon")
        .withColumn("block", expr(f"position - (position - first) % {BLOCK_SIZE}"))
    )
    block_positions = sequence(
        "block", least("horizon", col("block") + (BLOCK_SIZE - 1))
    )
    unseen = (
        union_all([blocks, seen])
        .groupBy("user", "community", "horizon", "block")
        .agg(
            F.slice(
                array_except(block_positions, collect_list("position")), 1, n
            ).alias("positions")
        )
        .select("user", "community", explode("positions").alias("position"))
    )
    return top_n_per_group(unseen, n, ["user", "community"], ["position"]).select(
        "user", "position"
    )


def _recommend_for_heavy_users(
    history: DataFrame, popularity: DataFrame, community_sizes: DataFrame, n: int
) -> DataFrame:
    """Recommend items to users whose history spans several lists. Their unseen items may be anywhere in the rankings."""
    users = history.select("user", "community", col("degree").alias("seen")).distinct()
    rankings = with_row_number(
        popularity, ["community", desc("fans"), "item"], "position"
    )
    positions = _find_unseen_positions(
        explode_seen_items(history, "user"),
        _compute_search_ranges(users, rankings, n),
        rankings,
        n,
    )
    unseen_items = skew_join(
        skew_join(positions, rankings, ["position"]), community_sizes, ["community"]
    )

    def collect_recommendations(in_ranking: Column) -> Column:
        entries = collect_list(
            when(in_ranking, struct("position", "number", "item", "fans"))
        )
        return _to_recommendations(entries, F.max(when(in_ranking, col("count"))))

    is_global = col("community") == _EVERYONE
    per_user = union_all([unseen_items, users.select("user")]).groupBy("user")
    return per_user.agg(
        collect_recommendations(~is_global).alias("own"),
        collect_recommendations(is_global).alias("general"),
    )


def recommend_popular_items(history: InteractionHistory, n: int) -> DataFrame:
    """Return one row per ``user`` with the top ``n`` unseen items in their community (``own``) and globally (``general``).

    Both arrays hold ``number``, ``item`` and ``share``, the fraction of that ranking's users who have seen the item,
    best first. ``general`` on its own is the popularity baseline, with ties broken by the smaller item.
    ``seen`` holds the item numbers in the user's history, or null if the history is split across several lists.
    """
    communities = detect_user_communities(history)
    community_sizes = _add_global_community(communities).groupBy("community").count()
    labeled_users = skew_join(disable_broadcast(history.users), communities, ["id"])
    labeled_history = skew_join(
        disable_broadcast(history.lists), labeled_users, ["id"]
    ).drop("id")
    labeled_history = materialize(
        labeled_history, "placed_history", ADJACENCY_WRITE_OPTIONS
    )
    counts = materialize(
        _count_item_users(labeled_history), "fans", ADJACENCY_WRITE_OPTIONS
    )
    popularity = skew_join(disable_broadcast(counts), history.items, ["number"])

    results = [
        _recommend_for_light_users(
            labeled_history.where("NOT split"), popularity, community_sizes, n
        )
    ]
    heavy_history = labeled_history.where("split")
    if not heavy_history.isEmpty():
        results.append(
            _recommend_for_heavy_users(heavy_history, popularity, community_sizes, n)
        )
    recommendations = materialize(union_all(results), "offers", ADJACENCY_WRITE_OPTIONS)
    release_materialized(communities, labeled_history, counts)
    return recommendations


def merge_recommendations(n: int) -> Column:
    """Return the top ``n`` items in a :func:`recommend_popular_items` row: community items first, then global ones."""
    fallbacks = F.filter(
        "general", lambda rec: ~array_contains("own.number", rec.number)
    )
    return F.slice(concat("own", fallbacks), 1, n)


def rank_recommendations(recommendations: DataFrame, n: int) -> DataFrame:
    """Merge community and global recommendations into ``user``, ``place``, ``item`` and ``score``, ``n`` rows per user.

    A community recommendation scores 1 plus its share, so global recommendations serve only as a fallback.
    """
    merged = recommendations.select(
        "user",
        array_size("own").alias("own_count"),
        merge_recommendations(n).alias("merged"),
    )
    return merged.select(
        "user", "own_count", posexplode("merged").alias("index", "offer")
    ).selectExpr(
        "user",
        "index + 1 AS place",
        "offer.item AS item",
        "offer.share + IF(index < own_count, 1, 0) AS score",
    )
