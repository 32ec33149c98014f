"""PageRank with a fixed number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from polyloom.operators.joins import skew_join, union_all
from polyloom.plans.scratch import materialize

ITERATIONS_PER_PASS = 4


def _compute_teleport_scores(
    term_totals: dict[int, float], iterations: int
) -> list[float]:
    """Return the per-node teleport score for each iteration: the score not propagated along edges, split evenly."""
    node_count, scores = term_totals.get(0, 1.0), []
    for step in range(iterations + 1):
        propagated = sum(
            score * term_totals.get(step - past_step, 0.0)
            for past_step, score in enumerate(scores)
        )
        scores.append((1 - propagated) / node_count)
    return scores


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute ``score`` and ``in_degree`` for each ``node`` of the distinct ``src -> dst`` edges. Scores sum to 1.

    Initial scores are uniform, and dangling nodes (those without outgoing edges) distribute theirs to all nodes.

    The standard algorithm runs an action after each iteration to sum the dangling nodes' scores and redistribute
    them. Since the update is linear, the result is also a weighted sum of power series terms, where term ``k`` is one
    unit per node propagated over ``k`` hops. These terms need neither the dangling total nor the node list, so several
    are computed in one job that shuffles the edges once, and the weights are derived from their totals at the end.
    """
    distinct_edges = edges.select("src", "dst").dropna().distinct()
    fractions = distinct_edges.groupBy("src").agg(
        (damping / count("*")).alias("fraction")
    )
    weighted_edges = materialize(
        skew_join(distinct_edges, fractions, ["src"]).withColumnRenamed("src", "node"),
        "links",
    )
    endpoints = weighted_edges.selectExpr(
        "stack(2, node, 0L, dst, 1L) AS (node, incoming)"
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(F.sum("incoming").alias("in_degree")), "nodes"
    )

    # Each term feeds both the next term's join and the materialized result. Spark would infer this filter only in
    # the join branch, and it reuses a shuffle only between identical plans.
    weighted_edges = weighted_edges.where("dst IS NOT NULL")
    materialized = [nodes.selectExpr("node", "in_degree", "1D AS amount", "0 AS step")]
    for completed in range(0, iterations, ITERATIONS_PER_PASS):
        terms = [materialized[-1].where(col("step") == completed)]
        for step in range(
            completed + 1, min(completed + ITERATIONS_PER_PASS, iterations) + 1
        ):
            contributions = skew_join(weighted_edges, terms[-1], ["node"]).groupBy(
                col("dst").alias("node")
            )
            terms.append(
                contributions.agg(
                    expr("sum(amount * fraction) AS amount"), lit(step).alias("step")
                )
            )
        materialized.append(materialize(union_all(terms[1:]), "waves"))

    all_terms = union_all(materialized)
    term_totals = dict(all_terms.groupBy("step").sum("amount").take(iterations + 1))
    weights = lit(_compute_teleport_scores(term_totals, iterations)[::-1])
    return all_terms.groupBy("node").agg(
        F.sum(col("amount") * weights[col("step")]).alias("score"),
        F.sum("in_degree").alias("in_degree"),
    )
