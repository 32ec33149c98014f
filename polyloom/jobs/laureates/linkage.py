"""Measure how well the name key links API laureates to people in the graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from polyloom.functions.names import full_name, name_key
from polyloom.functions.numbers import percent
from polyloom.jobs.graph.profiles import LANGUAGE
from polyloom.jobs.laureates import pages
from polyloom.operators.fuzzy import close_pairs
from polyloom.operators.groups import earliest_by
from polyloom.operators.joins import anti_join, semi_join, skew_join, union_all
from polyloom.operators.patterns import Graph
from polyloom.plans.barriers import with_column_no_pushdown
from polyloom.plans.scratch import materialize


def get_api_names(records: DataFrame, code: str) -> DataFrame:
    """Return the ``record_id``, concatenated full ``name`` and ``join_key`` of each laureate in a category."""
    names = pages.filter_by_category(records, code).select(
        "laureate_id", full_name("given_name", "family_name")
    )
    return with_column_no_pushdown(
        names.toDF("record_id", "name"), "join_key", name_key("name")
    )


def get_graph_names(graph: Graph, category: str | None = None) -> DataFrame:
    """Return the ``record_id``, English ``name`` and ``join_key`` of the members of ``category`` (default: any)."""
    members = (
        graph.edges("voc:subject")
        if category is None
        else graph.subjects("voc:subject", category)
    )
    labels = semi_join(graph.texts("voc:label", LANGUAGE), members, ["s"]).distinct()
    return with_column_no_pushdown(
        labels.toDF("record_id", "name"), "join_key", name_key("name")
    )


def find_key_collisions(names: DataFrame) -> DataFrame:
    """Return the join keys shared by multiple people, with person and spelling counts and the most common spelling."""
    grouping_sets = [["join_key", "record_id"], ["join_key", "name"]]
    spelling_sort_key = when(col("name").isNotNull(), struct(-col("count"), "name"))
    return (
        names.where("join_key <> ''")
        .groupingSets(grouping_sets, "join_key", "record_id", "name")
        .count()
        .groupBy("join_key")
        .agg(
            count("record_id").alias("person_count"),
            count("name").alias("spelling_count"),
            F.min(spelling_sort_key)["name"].alias("common_spelling"),
        )
        .where("person_count > 1")
    )


def compute_match_rates(api: DataFrame, graph: DataFrame) -> DataFrame:
    """Return one row counting the laureates that match by raw name, by join key, and by an ambiguous join key.

    A key is ambiguous if multiple people share it. Equal names have equal keys, so the sources are unioned and
    aggregated by name and then by key, which avoids a join.
    """
    laureates = api.selectExpr("join_key", "name", "1 AS laureates")
    people = graph.selectExpr(
        "join_key", "name", "0 AS laureates", "record_id AS first", "record_id AS last"
    )
    person_id_bounds = [F.min("first").alias("first"), F.max("last").alias("last")]
    aggregations = [F.sum("laureates").alias("laureates"), *person_id_bounds]
    name_match_count = expr(
        "sum(laureates) FILTER (WHERE name <> '' AND first IS NOT NULL) AS by_name"
    )
    per_name = (
        union_all([laureates, people]).groupBy("join_key", "name").agg(*aggregations)
    )
    per_key = per_name.groupBy("join_key").agg(*aggregations, name_match_count)
    counts = per_key.selectExpr(
        "sum(laureates) AS laureates",
        "sum(by_name) AS raw_matches",
        "sum(laureates) FILTER (WHERE join_key <> '' AND first IS NOT NULL) AS key_matches",
        "sum(laureates) FILTER (WHERE join_key <> '' AND first <> last) AS ambiguous_matches",
    ).fillna(0)
    return counts.withColumns(
        {
            f"{method}_pct": percent(col(f"{method}_matches"), col("laureates"))
            for method in ("raw", "key")
        }
    )


def find_fuzzy_matches(
    api: DataFrame, graph: DataFrame, max_distance: int
) -> DataFrame:
    """Return the nearest key within ``max_distance`` edits, and its person, for each laureate with no exact key match.

    Ties are broken by the smallest key, then the smallest person. ``matched_key``, ``person`` and ``distance``
    are null if no key is close enough.
    """
    graph_keys = (
        graph.where("join_key <> ''")
        .groupBy("join_key")
        .agg(F.min("record_id").alias("person"))
    )
    graph_keys = materialize(graph_keys, "graph_keys")
    unmatched = materialize(
        anti_join(api.where("join_key <> ''"), graph_keys, ["join_key"]), "unmatched"
    )

    graph_keys = graph_keys.withColumnRenamed("join_key", "matched_key")
    pairs = close_pairs(
        unmatched.select("join_key"), graph_keys.select("matched_key"), max_distance
    )
    nearest = earliest_by(pairs, ["join_key"], struct("distance", "matched_key"))
    fuzzy_matches = skew_join(nearest, graph_keys, ["matched_key"])
    return skew_join(unmatched, fuzzy_matches, ["join_key"], "left").selectExpr(
        "record_id AS laureate_id", "join_key", "matched_key", "person", "distance"
    )
