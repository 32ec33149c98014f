"""Shortest paths of any length over a table of directed edges."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from polyloom.operators.groups import earliest_by
from polyloom.operators.joins import anti_join, semi_join, skew_join, union_all
from polyloom.plans.scratch import (
    materialize,
    materialize_counting,
    release_materialized,
)

HOPS_PER_PASS = 4
PASSES_BEFORE_SHORTCUTS = 6
# Maximum out-degree of a contracted node. Contraction copies its outgoing edges to every predecessor.
_BYPASSED_WAYS = 3


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    """Keep the path with the fewest hops per node. Ties go to the smallest goal, then to an already extended path."""
    best = F.min(struct("hops", "goal", "unextended"))
    return paths.groupBy("node").agg(best.alias("best")).select("node", "best.*")


def _extend(frontier: DataFrame, links: DataFrame) -> DataFrame:
    # Each hop feeds both the next hop's join and the result of the pass. Spark would infer this filter only on the
    # join branch, and it reuses a shuffle exchange only between identical plans, so apply the filter explicitly.
    incoming = links.where("src IS NOT NULL").withColumnRenamed("dst", "node")
    extended = skew_join(incoming, frontier, ["node"])
    return _select_shortest_paths(
        extended.selectExpr(
            "src AS node", "hops + length AS hops", "goal", "unextended"
        )
    )


def _filter_improved_paths(candidates: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Keep candidate paths that are new or better. Known paths of other nodes are filtered out before the shuffle."""
    existing = semi_join(known_paths, candidates, ["node"]).select(
        "node", struct("hops", "goal").alias("rival")
    )
    return skew_join(
        candidates,
        existing,
        ["node"],
        "left_anti",
        residual=col("rival") <= struct("hops", "goal"),
    )


def _contract_chains(
    links: DataFrame, known_paths: DataFrame, frontier: DataFrame, max_length: int
) -> DataFrame:
    """Shortcut edges past unvisited nodes with a low out-degree, halving every chain and narrow ladder subgraph.

    Every later path is longer than the frontier's shortest, so nodes within that many hops are settled and their
    outgoing edges are dropped.
    """
    settled = known_paths.where(col("hops") <= frontier.agg(F.min("hops")).scalar())
    low_degree = (
        links.groupBy(col("src").alias("node"))
        .count()
        .where(col("count") <= _BYPASSED_WAYS)
    )
    outgoing = semi_join(
        links.toDF("node", "next", "next_length"),
        anti_join(low_degree, known_paths, ["node"]),
        ["node"],
    )
    unsettled_links = anti_join(links, settled.selectExpr("node AS src"), ["src"])
    return (
        skew_join(
            unsettled_links, outgoing.withColumnRenamed("node", "dst"), ["dst"], "left"
        )
        .selectExpr(
            "src",
            "coalesce(next, dst) AS dst",
            "length + coalesce(next_length, 0) AS length",
        )
        .where((col("src") != col("dst")) & (col("length") <= max_length))
        .groupBy("src", "dst")
        .agg(F.min("length").alias("length"))
    )


def find_nearest_goal(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Return each ``node`` that can reach a goal via ``src -> dst`` edges, with its nearest ``goal`` and ``hops``.

    ``goals`` must have a single column. Goals reach themselves in 0 hops, and ties go to the smallest goal.

    Runs a multi-source breadth-first search backwards from the goals, several hops per pass. Each pass keeps only
    new or improved paths, so cycles and parallel paths add no rows. If the search turns out to be deep, each
    further pass also halves the remaining chains, so a chain of a million edges takes about twenty more passes.
    """
    distinct_edges = (
        edges.where("src <> dst").selectExpr("src", "dst", "1L AS length").distinct()
    )
    links, link_count = materialize_counting(distinct_edges, "links")
    initial_paths = goals.toDF("node").selectExpr(
        "node", "0L AS hops", "node AS goal", "true AS unextended"
    )
    paths_by_pass = [materialize(initial_paths.dropna().distinct(), "paths")]

    for pass_number in itertools.count(1):
        frontiers = [paths_by_pass[-1].where("unextended")]
        for _ in range(HOPS_PER_PASS):
            frontiers.append(_extend(frontiers[-1], links))
        extended = union_all(frontiers[1:-1]).withColumn("unextended", lit(False))
        candidates = materialize(
            _select_shortest_paths(extended.unionByName(frontiers[-1])), "found"
        )
        improved, frontier_size = materialize_counting(
            _filter_improved_paths(candidates, union_all(paths_by_pass)),
            "paths",
            "unextended",
        )
        paths_by_pass.append(improved)
        release_materialized(candidates)
        if not frontier_size:
            release_materialized(links)
            return _select_shortest_paths(union_all(paths_by_pass)).select(
                "node", "goal", col("hops").cast("int")
            )
        if pass_number >= PASSES_BEFORE_SHORTCUTS:
            contracted = _contract_chains(
                links,
                union_all(paths_by_pass),
                improved.where("unextended"),
                link_count,
            )
            links, previous_links = materialize(contracted, "links"), links
            release_materialized(previous_links)


def compute_distances_to(edges: DataFrame, target: str) -> DataFrame:
    """Return each ``node`` that can reach ``target``, with its distance in ``hops``; the target itself has 0."""
    goal = edges.sparkSession.range(1, numPartitions=1).select(lit(target))
    return find_nearest_goal(edges, goal).drop("goal")


def find_nearest_neighbour(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """For each ``src``, return the ``dst`` with the fewest ``hops`` in ``distances``; ties go to the smallest ``dst``."""
    candidates = skew_join(
        edges.select("src", "dst"), distances.selectExpr("node AS dst", "hops"), ["dst"]
    )
    return earliest_by(candidates, ["src"], struct("hops", "dst"))
