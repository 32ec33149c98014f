"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each pass every node joins a leader, a nearby node that hashes low, and the graph is rewritten in terms of
the leaders. It shrinks by a constant factor per pass whatever its diameter, so the passes are logarithmic
in number and get cheaper. No neighbourhood or component is ever gathered in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, xxhash64

from polyloom.operators.joins import skew_join
from polyloom.plans.scratch import (
    materialize,
    materialize_counting,
    release_materialized,
)


def _elect_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Each node's lowest neighbour or that one's lowest neighbour, whichever hashes lower.

    Looking two steps ahead lets a hub and all its spokes agree on one leader in a single pass.
    """
    # The joins below would each add this filter on one side only, and then could not share the aggregate.
    ends = links.selectExpr("stack(2, src, dst, dst, src) AS (node, other)").where(
        "node IS NOT NULL"
    )
    lot = struct(xxhash64("other", lit(seed)).alias("hash"), "other")
    lowest = ends.groupBy("node").agg(F.min(lot).alias("near"))
    two_steps = skew_join(
        lowest.withColumn("via", col("near.other")), lowest.toDF("via", "far"), ["via"]
    )
    return two_steps.select("node", least("near", "far")["other"].alias("leader"))


def _replace_with_leaders(
    rows: DataFrame, column: str, leaders: DataFrame
) -> DataFrame:
    """Replace the nodes in ``column`` that have a leader by that leader."""
    followed = skew_join(rows, leaders.toDF(column, "_followed"), [column], "left")
    return followed.withColumn(column, coalesce("_followed", column)).drop("_followed")


def _to_undirected(links: DataFrame) -> DataFrame:
    return links.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """For each ``node`` of the undirected ``src``, ``dst`` edges: its ``component`` and that one's ``size``.

    A component is named after its smallest node. List a lone node by giving it an edge to itself.
    """
    links = materialize(_to_undirected(edges.dropna(subset=["src", "dst"])), "links")
    levels = []
    remaining = True
    while remaining:
        leaders = _elect_leaders(links, seed=len(levels))
        leaders = materialize(
            _replace_with_leaders(leaders, "leader", leaders), "leaders"
        )
        levels.append(leaders)
        contracted = _replace_with_leaders(
            _replace_with_leaders(links, "src", leaders), "dst", leaders
        )
        superseded = links
        links, remaining = materialize_counting(
            _to_undirected(contracted.where("src <> dst")), "links"
        )
        release_materialized(superseded)

    roots = levels[-1]
    for level in reversed(levels[:-1]):
        roots = _replace_with_leaders(level, "leader", roots)
    roots = materialize(roots, "roots")
    release_materialized(links, *levels)
    names = roots.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return skew_join(roots, names, ["leader"]).drop("leader")
