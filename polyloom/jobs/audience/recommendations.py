"""Recommend performers to clients and evaluate the recommendations on a time-based holdout set."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, count_if, lit

from polyloom.operators.joins import skew_join
from polyloom.operators.recommend import (
    InteractionHistory,
    rank_recommendations,
    recommend_popular_items,
    build_interaction_history,
    merge_recommendations,
    explode_seen_items,
)
from polyloom.plans.barriers import disable_broadcast
from polyloom.sources.outputs import OutputFolder

_log = logging.getLogger(__name__)


def _evaluate_recommendations(
    history: InteractionHistory,
    test_df: DataFrame,
    candidates: DataFrame,
    **rec_lists: Column,
) -> DataFrame:
    """Return one row with the number of test clients and the hit count of each recommendation list.

    Test clients are known clients who later saw a known performer for the first time. All ``rec_lists``
    come from a client's single row in ``candidates``, so one join scores them all.
    """
    visits = skew_join(test_df, history.items, ["item"]).drop("item")
    # Candidate rows omit the seen items of clients with a split history, so exclude those with an anti join.
    if not (split_histories := history.lists.where("split")).isEmpty():
        seen_items = explode_seen_items(
            skew_join(disable_broadcast(split_histories), history.users, ["id"]), "user"
        )
        visits = skew_join(
            visits, disable_broadcast(seen_items), ["user", "number"], "left_anti"
        )
    recommended = candidates.select(
        "user",
        "seen",
        *[recs["number"].alias(name) for name, recs in rec_lists.items()],
    )
    is_unseen = col("seen").isNull() | ~array_contains("seen", col("number"))
    unseen_visits = skew_join(
        visits, disable_broadcast(recommended), ["user"], residual=is_unseen
    )
    hit_flags = [
        F.max(array_contains(name, col("number"))).alias(name) for name in rec_lists
    ]
    client_hits = unseen_visits.groupBy("user").agg(*hit_flags)
    return client_hits.agg(
        count("*").alias("test_clients"),
        *[count_if(name).alias(name) for name in rec_lists],
    )


def recommend_performers(
    attendances: DataFrame, cutoff: date, n: int, output: OutputFolder
) -> tuple[DataFrame, DataFrame]:
    """Train on concerts before ``cutoff``, then write and return the recommendations and their evaluation.

    Concerts on or after ``cutoff`` are held out and used only to count hits for the model and the popularity baseline.
    """
    interactions = attendances.selectExpr(
        "client AS user", "performer AS item", "concert_date"
    ).dropna()
    is_train = col("concert_date") < lit(cutoff)
    history = build_interaction_history(interactions.where(is_train))
    test_df = interactions.where(~is_train).select("user", "item")

    candidates = recommend_popular_items(history, n)
    ranked_df = rank_recommendations(candidates, n).withColumnsRenamed(
        {"user": "client", "item": "performer"}
    )
    recommendations = output.write_table("recommendations", ranked_df)

    metrics_df = _evaluate_recommendations(
        history,
        test_df,
        candidates,
        model_hits=merge_recommendations(n),
        baseline_hits=col("general"),
    )
    evaluation = output.write_table("evaluation", metrics_df)
    _log.info("Recommendations: %s", evaluation.first())
    return recommendations, evaluation
