"""Sharding that co-locates linked documents, using balanced label propagation (Ugander and Backstrom, 2013).

Linked nodes start in random shards. Each pass joins every node to its neighbours' assignments and proposes a move
to the shard with the most neighbours. Moves are aggregated into batches (the ``lot`` column), and as many batches
are approved as shard capacity allows. Neighbours never move in the same pass, so every move reduces the edge cut.
Isolated nodes do not affect the edge cut, so they skip propagation and are used to balance the shards at the end.
"""

import itertools
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from polyloom.functions.numbers import list_literal
from polyloom.llm.decisions import row_key, join_documents
from polyloom.llm.prefix_sums import with_prefix_sums
from polyloom.llm.tables import text_or_empty
from polyloom.operators.joins import anti_join, mark_join, skew_join
from polyloom.operators.ranking import with_row_number
from polyloom.plans.scratch import (
    materialize,
    materialize_counting,
    materialize_with_sum,
    release_materialized,
)

# Moves are collected to the driver in about this many batches, or one per pair of shards if that is more.
_NUM_MOVE_BATCHES = 1 << 13
# Nodes larger than this fraction of a shard are too coarse for final balancing, so they are assigned first.
_LARGE_NODE_FRACTION = 1 / 32


def _assign_by_water_filling(
    nodes: DataFrame, total_size: int, loads: Sequence[int]
) -> DataFrame:
    """Randomly assign nodes, whose sizes sum to ``total_size``, so that the least-loaded shards reach equal load."""
    target_load = min(
        (total_size + cumulative_load) / count
        for count, cumulative_load in enumerate(itertools.accumulate(sorted(loads)), 1)
    )
    upper_bounds = [
        round(bound)
        for bound in itertools.accumulate(max(target_load - load, 0) for load in loads)
    ]
    offsets_df = with_prefix_sums(
        nodes.select("node", "size"), [], [xxhash64("node")], before=col("size")
    )
    midpoint = col("before") + col("size") / 2
    shard_id = size(
        F.filter(
            list_literal(upper_bounds[:-1], "array<bigint>"),
            lambda bound: bound <= midpoint,
        )
    )
    return offsets_df.select("node", "size", shard_id.alias("shard"))


def _propose_moves(
    edges: DataFrame, assignments: DataFrame, iteration: int
) -> DataFrame:
    """Return the nodes that have more neighbours in another shard, with the best ``target`` shard and its ``gain``."""
    neighbour_shards = skew_join(
        edges, assignments.selectExpr("node AS other", "shard AS target"), ["other"]
    )
    link_counts = (
        neighbour_shards.groupBy("node", "target")
        .agg(F.count("*").alias("links"))
        .join(assignments, "node")
    )
    sort_key = struct("links", xxhash64("node", "target", lit(iteration)), "target")
    best_targets = link_counts.groupBy("node", "size", "shard").agg(
        F.max(sort_key)["target"].alias("target"),
        (F.max("links") - F.sum(expr("if(target = shard, links, 0)"))).alias("gain"),
        F.sum("links").alias("degree"),
    )
    # Alternate priority between low- and high-degree nodes, so that one whose target is full cannot block the other.
    precedence = struct(
        col("degree") * (1 if iteration % 2 else -1),
        xxhash64("node", lit(iteration)),
        "node",
    )
    return (
        best_targets.where("gain > 0")
        .withColumn("precedence", precedence)
        .drop("degree")
    )


def _drop_conflicting_moves(proposals: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop a move if a neighbour's move has higher precedence. Otherwise the two could swap shards indefinitely."""
    proposal_edges = skew_join(edges, proposals.select("node", "precedence"), ["node"])
    conflicts = skew_join(
        proposal_edges,
        proposals.selectExpr("node AS other", "precedence AS theirs"),
        ["other"],
    )
    return anti_join(proposals, conflicts.where("theirs > precedence"), ["node"])


def _approve_moves(
    move_batches: Sequence[Row], loads: Sequence[int], capacity: float
) -> tuple[list[int], list[int]]:
    """Return the ids of the approved move batches and the resulting loads. No shard grows beyond ``capacity``.

    All batches are tentatively approved, so that outgoing moves free capacity for incoming ones. An overloaded shard
    then rolls back the incoming batches with the lowest gain per unit size, which may overload their source shards.
    """
    limits, loads = [max(capacity, load) for load in loads], list(loads)
    incoming: list[list[Row]] = [[] for _ in loads]
    for batch in sorted(
        move_batches, key=lambda batch: (batch["size"] / batch["gain"], batch["lot"])
    ):
        incoming[batch["target"]].append(batch)
        loads[batch["target"]] += batch["size"]
        loads[batch["shard"]] -= batch["size"]
    pending_shards = list(range(len(loads)))
    while pending_shards:
        shard = pending_shards.pop()
        while loads[shard] > limits[shard]:
            batch = incoming[shard].pop()
            loads[shard] -= batch["size"]
            loads[batch["shard"]] += batch["size"]
            pending_shards.append(batch["shard"])
    return [batch["lot"] for batch in itertools.chain(*incoming)], loads


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    num_shards: int,
    capacity: float,
    max_passes: int,
) -> tuple[DataFrame, list[int]]:
    """Run up to ``max_passes``, stopping when no moves are proposed or approved. Return assignments and shard loads."""
    shard_sizes = Counter(dict(assignments.groupBy("shard").sum("size").collect()))
    loads = [shard_sizes[shard] for shard in range(num_shards)]
    idle_passes = 0
    for iteration in range(max_passes):
        proposals, num_proposals = materialize_counting(
            _propose_moves(edges, assignments, iteration), "wishes"
        )
        if not num_proposals:
            break
        salt = pmod(
            xxhash64(lit(iteration), "node"), max(_NUM_MOVE_BATCHES // num_shards**2, 1)
        )
        batch_id = (salt * num_shards + col("shard")) * num_shards + col("target")
        requests = materialize(
            _drop_conflicting_moves(proposals, edges).withColumn("lot", batch_id),
            "requests",
        )
        agg_exprs = [F.sum("size").alias("size"), F.sum("gain").alias("gain")]
        approved_ids, loads = _approve_moves(
            requests.groupBy("lot", "shard", "target").agg(*agg_exprs).collect(),
            loads,
            capacity,
        )
        if approved_ids:
            moves = requests.where(
                f"lot IN ({', '.join(map(str, approved_ids))})"
            ).select("node", "target")
            new_assignments = assignments.join(moves, "node", "left").selectExpr(
                "node", "size", "coalesce(target, shard) AS shard"
            )
            assignments, old_assignments = (
                materialize(new_assignments, "placed"),
                assignments,
            )
            release_materialized(old_assignments)
        release_materialized(proposals, requests)
        idle_passes = 0 if approved_ids else idle_passes + 1
        if idle_passes == 2:
            break
    return assignments, loads


def partition_graph(
    nodes: DataFrame,
    links: DataFrame,
    num_shards: int,
    slack: float = 0.01,
    max_passes: int = 20,
) -> DataFrame:
    """Assign a ``shard`` to each unique ``node`` of positive ``size``, cutting few of the ``src``, ``dst`` links.

    No move grows a shard beyond ``1 + slack`` times the mean size, so a group that is too large for one shard is
    split. Duplicate links, self-loops and links with a null or unknown endpoint are ignored. ``nodes`` is scanned
    more than once.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    symmetric_links = links.where("src <> dst").selectExpr(
        "stack(2, src, dst, dst, src) AS (node, other)"
    )
    edges = materialize(symmetric_links.distinct(), "edges")
    total_size = nodes.agg(F.sum("size")).first()[0] or 0
    flagged_nodes = mark_join(nodes.select("node", "size"), edges, ["node"], "linked")
    is_linked_or_large = col("linked") | (
        col("size") > _LARGE_NODE_FRACTION * total_size / num_shards
    )
    flagged_nodes, initial_size = materialize_with_sum(
        flagged_nodes, "nodes", when(is_linked_or_large, col("size"))
    )

    assignments = materialize(
        _assign_by_water_filling(
            flagged_nodes.where(is_linked_or_large), initial_size, [0] * num_shards
        ),
        "placed",
    )
    assignments, loads = _propagate_labels(
        assignments,
        edges,
        num_shards,
        (1 + slack) * total_size / num_shards,
        max_passes,
    )
    balanced_df = assignments.unionByName(
        _assign_by_water_filling(
            flagged_nodes.where(~is_linked_or_large), total_size - initial_size, loads
        )
    )
    release_materialized(edges, flagged_nodes)
    return balanced_df.select("node", "shard")


def plan_shards(
    docs: DataFrame, num_shards: int, group: Column | None = None, slack: float = 0.01
) -> DataFrame:
    """Return ``row_key``, ``size``, ``text_crc32``, ``shard`` and the zero-based ``slot`` in it for each input row.

    ``size`` is the text's UTF-8 byte length plus 1, with null text treated as empty. Shards are balanced by size.
    Documents with the same non-null ``group`` (by default, the same text) are linked to the first in that group.
    Slots are ordered by ``doc_id``, nulls first, and each duplicate row gets its own slot. The result is
    deterministic regardless of input partitioning. Documents are never split, so one that exceeds the mean shard
    size enlarges its shard accordingly. Extra columns affect only ``row_key``. Empty input returns no rows.
    """
    text_bytes = text_or_empty().cast("binary")
    metadata_df = docs.select(
        row_key(docs),
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        (xxhash64(text_bytes) if group is None else group).alias("group"),
        monotonically_increasing_id().alias("row"),
    )
    metadata_df = materialize(metadata_df, "described")
    nodes = with_row_number(metadata_df, ["row_key", "row"], "node")
    release_materialized(metadata_df)
    groups = nodes.groupBy("group").agg(
        F.min("node").alias("dst"), F.count("*").alias("members")
    )
    links = skew_join(
        nodes.selectExpr("node AS src", "group"), groups.where("members > 1"), ["group"]
    )
    assignments = materialize(
        nodes.join(partition_graph(nodes, links, num_shards, slack), "node"), "shards"
    )
    plan_df = with_prefix_sums(
        assignments.drop("group", "row"), ["shard"], ["node"], slot=lit(1)
    )
    release_materialized(assignments)
    return plan_df.drop("node")


def shard_documents(
    docs: DataFrame, num_shards: int, group: Column | None = None, slack: float = 0.01
) -> DataFrame:
    """Add ``shard`` and ``slot`` from :func:`plan_shards` to the documents, overwriting columns with those names."""
    plan_df = plan_shards(docs, num_shards, group, slack).select(
        "row_key", "shard", "slot"
    )
    sharded_document = (
        col("document").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    return (
        join_documents(plan_df, docs)
        .select(sharded_document.alias("placed"))
        .select("placed.*")
    )
