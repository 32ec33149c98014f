"""A logistic regression model, trained on known links, that scores candidate entities from graded blocks."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, exp, lit, log2, struct

from polyloom.operators.candidates import BIRTH_MATCH_SCORES, NAME_MATCH_SCORES
from polyloom.operators.groups import earliest_by
from polyloom.plans.scratch import materialize_counting

# Additive smoothing for both labels of each feature pattern. Keeps weights finite when a pattern always matches.
SMOOTHING = 0.1


def _build_features() -> dict[str, Column]:
    """Build one indicator per name and birth match level, plus the rounded-up log2 of the tied entity count."""
    features = {
        f"name:{level}": col("name_match") == level for level in NAME_MATCH_SCORES
    }
    features |= {
        f"birth:{level}": col("birth_match") == level for level in BIRTH_MATCH_SCORES
    }
    features["tied"] = ceil(log2("tied"))
    return {name: value.cast("double") for name, value in features.items()}


@dataclass(frozen=True)
class Matcher:
    """Log-odds weights per feature. A matcher trained on no examples scores every candidate as 0."""

    weights: Mapping[str, float]
    intercept: float

    @classmethod
    def train(cls, blocks_df: DataFrame) -> "Matcher":
        """Fit the model on graded blocks, each with the number of true ``links`` among its ``tied`` entities.

        Features are discrete, so examples are first aggregated by feature pattern. The optimiser then iterates
        over a few hundred weighted rows, regardless of the size of the training set.
        """
        features = _build_features()
        match_rate = col("links") / col("tied")
        patterns_df = blocks_df.groupBy(
            array(*features.values()).alias("features")
        ).agg(
            (F.sum(match_rate) + SMOOTHING).alias("right"),
            (F.sum(1 - match_rate) + SMOOTHING).alias("wrong"),
        )
        weighted_df = patterns_df.selectExpr(
            "features", "stack(2, 1D, right, 0D, wrong) AS (label, weight)"
        )
        weighted_df, row_count = materialize_counting(weighted_df, "match_patterns")
        if not row_count:
            return cls({}, float("-inf"))
        training_df = weighted_df.withColumn(
            "features", array_to_vector(col("features"))
        )
        model = LogisticRegression(weightCol="weight", maxIter=30, tol=1e-4).fit(
            training_df
        )
        return cls(
            dict(zip(features, model.coefficients.toArray().tolist())), model.intercept
        )

    def probability(self) -> Column:
        """Return the predicted probability that a given entity in a block is the correct match."""
        features = _build_features()
        terms = [features[name] * weight for name, weight in self.weights.items()]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def best_matches(self, candidates_df: DataFrame, threshold: float) -> DataFrame:
        """Return the top ``entity`` and its ``score`` for each ``record``, if the score exceeds ``threshold``."""
        scored_df = candidates_df.select(
            "record", "entity", self.probability().alias("score")
        )
        above_threshold_df = scored_df.where(col("score") > threshold)
        return earliest_by(
            above_threshold_df, ["record"], struct(-col("score"), "entity")
        )
