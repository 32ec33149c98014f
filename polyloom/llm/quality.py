"""A quality classifier: kernel ridge regression on text statistics, calibrated into probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a linear model. Its normal
equations are sums over rows, so each partition computes a partial sum and only the total is solved. Training uses
all labelled rows.

Ridge scores are not probabilities, so they are calibrated with isotonic regression. Calibration uses out-of-fold
scores from a two-fold split, because in-sample scores are overly optimistic.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    pmod,
    stddev_pop,
    xxhash64,
)

from polyloom.llm.decisions import document_struct
from polyloom.llm.tables import select_id_and_text, text_or_empty
from polyloom.llm.tasks import (
    Columns,
    arrow_struct_udf,
    map_slices,
    sum_over_partitions,
)
from polyloom.llm.text_statistics import STATISTICS, compute_text_statistics
from polyloom.operators.joins import skew_join
from polyloom.plans.scratch import (
    materialize,
    materialize_counting,
    release_materialized,
)

_NUM_FOLDS = 2
# Ridge scores are clipped to this range and binned at this width before calibration.
_SCORE_RANGE, _SCORE_STEP = (-1.0, 2.0), 1e-3
# Without this floor, any deviation in a statistic that is near-constant in training would make a text an outlier.
_MIN_STD_DEV = 0.05
_LOG_WORDS_INDEX = STATISTICS.index("log_words")
_NARROW_SLICE_BYTES = 1 << 19


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(len(statistics), len(STATISTICS))


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose dot products approximate a Gaussian kernel, plus a constant for the intercept.

    Statistics are first clipped to the training range, because the kernel cannot extrapolate far beyond it.
    """

    lowest: np.ndarray
    highest: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = np.clip(statistics, self.lowest, self.highest) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and a calibration curve mapping score ``knots`` to non-decreasing ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def predict(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Texts without words score 0."""
        calibrated = np.interp(
            self.features(statistics) @ self.weights, self.knots, self.probabilities
        )
        return np.where(
            statistics[:, _LOG_WORDS_INDEX] > 0, np.clip(calibrated, 0, 1), 0.0
        )

    def score_of_text(self, spark: SparkSession) -> Column:
        """Return a column that scores each row's ``text`` without a shuffle."""

        def score_batch(batch: pa.RecordBatch) -> Columns:
            return [self.predict(compute_text_statistics(batch["text"]))]

        return arrow_struct_udf(
            spark, score_batch, "score double", text=text_or_empty()
        )["score"]

    def scores(self, stats_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for each row produced by :func:`compute_document_statistics`."""

        def score_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            yield batch["doc_id"], self.predict(_to_matrix(batch["statistics"]))

        return map_slices(
            stats_df, score_batch, "doc_id long, score double", _NARROW_SLICE_BYTES
        )


def _compute_batch_statistics(batch: pa.RecordBatch) -> Iterator[Columns]:
    statistics = compute_text_statistics(batch["text"])
    yield batch["doc_id"], pa.FixedSizeListArray.from_arrays(
        statistics.ravel(), len(STATISTICS)
    )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id`` and full-text ``statistics``. Null text is empty; other columns are ignored."""
    schema = "doc_id long, statistics array<double>"
    return materialize(
        map_slices(select_id_and_text(docs), _compute_batch_statistics, schema),
        "statistics",
    )


def _build_normal_equations(
    features: FourierFeatures, parts: Iterator[pa.RecordBatch]
) -> np.ndarray | None:
    """Accumulate each fold's Gram matrix of the features, with the label appended as an extra column."""
    gram_sums = None
    for batch in parts:
        augmented = np.column_stack(
            [features(_to_matrix(batch["statistics"])), batch["label"].to_numpy()]
        )
        folds = (
            augmented[batch["half"].to_numpy() == fold] for fold in range(_NUM_FOLDS)
        )
        grams = np.stack([fold_rows.T @ fold_rows for fold_rows in folds]).ravel()
        gram_sums = grams if gram_sums is None else gram_sums + grams
    return gram_sums


def _solve(gram: np.ndarray, ridge: float) -> np.ndarray:
    """Solve for the ridge weights, leaving the intercept effectively unregularized."""
    penalty = np.diag(np.append(np.full(len(gram) - 2, ridge), 1e-9))
    return np.linalg.solve(gram[:-1, :-1] + penalty, gram[:-1, -1])


def _score_out_of_fold(
    features: FourierFeatures, weights: np.ndarray, batch: pa.RecordBatch
) -> Iterator[Columns]:
    scores = np.einsum(
        "ij,ij->i",
        features(_to_matrix(batch["statistics"])),
        weights[batch["half"].to_numpy()],
    )
    yield np.round(np.clip(scores, *_SCORE_RANGE) / _SCORE_STEP).astype(
        np.int32
    ), batch["label"]


def fit_isotonic_regression(
    points: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-decreasing rates to ``positives / counts`` at ascending ``points`` by pooling adjacent violators."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([counts, positives, np.ones(len(points))]):
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    pooled_counts, pooled_positives, pool_sizes = np.transpose(pools)
    return points, np.repeat(pooled_positives / pooled_counts, pool_sizes.astype(int))


def fit_quality_model(
    stats_df: DataFrame,
    labels: DataFrame,
    num_frequencies: int = 128,
    bandwidth: float = 4.0,
    ridge: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Train on all :func:`compute_document_statistics` rows whose ``doc_id`` has ``quality`` 0 or 1 in ``labels``.

    ``bandwidth`` is the kernel bandwidth, in standard deviations of the statistics. Null ids and other label values
    are ignored, and multiple labels for an id are averaged. If there are no labelled rows, every text that contains
    words scores 1.
    """
    labels_by_doc = labels.where(col("quality").cast("double").isin(0, 1)).groupBy(
        expr("bigint(doc_id) AS doc_id")
    )
    train_df = skew_join(
        stats_df,
        labels_by_doc.agg(avg(col("quality").cast("double")).alias("label")),
        ["doc_id"],
    )
    # Hash the statistics so that duplicates land in the same fold; otherwise labels would leak across folds.
    train_df, num_rows = materialize_counting(
        train_df.withColumn("half", pmod(xxhash64("statistics"), _NUM_FOLDS)),
        "labelled",
    )
    if not num_rows:
        constant_features = FourierFeatures(
            np.zeros(1), np.zeros(1), np.zeros((len(STATISTICS), 1))
        )
        return QualityModel(constant_features, np.zeros(3), np.zeros(1), np.ones(1))

    stat_cols = [col("statistics")[i] for i in range(len(STATISTICS))]
    agg_exprs = (
        array(*map(agg_func, stat_cols)) for agg_func in (F.min, F.max, stddev_pop)
    )
    mins, maxs, std_devs = map(np.array, train_df.agg(*agg_exprs).first())
    directions = np.random.default_rng(seed).normal(
        size=(len(STATISTICS), num_frequencies)
    )
    features = FourierFeatures(
        mins,
        maxs,
        directions / (bandwidth * np.maximum(std_devs, _MIN_STD_DEV))[:, None],
    )

    grams = sum_over_partitions(
        train_df, partial(_build_normal_equations, features), np.float64
    )
    grams = grams.reshape(_NUM_FOLDS, 2 * num_frequencies + 2, -1)
    total_gram = grams.sum(axis=0)
    score_batch = partial(
        _score_out_of_fold,
        features,
        np.stack([_solve(total_gram - fold_gram, ridge) for fold_gram in grams]),
    )
    binned_df = map_slices(
        train_df, score_batch, "step int, label double", _NARROW_SLICE_BYTES
    )
    bins, counts, positives = np.transpose(
        sorted(binned_df.groupBy("step").agg(count("*"), F.sum("label")).collect())
    )
    release_materialized(train_df)
    return QualityModel(
        features,
        _solve(total_gram, ridge),
        *fit_isotonic_regression(bins * _SCORE_STEP, counts, positives)
    )


def keep_good_documents(
    docs: DataFrame, labels: DataFrame, threshold: float
) -> DataFrame:
    """Train on the labelled documents and keep all documents, labelled or not, that score at least ``threshold``.

    Every row, including duplicates and rows with a null id, is scored on its full text and retains all its columns.
    Null texts and texts without words score 0. Empty input returns no rows. Text is never shuffled.
    """
    stats_df = compute_document_statistics(docs)
    model = fit_quality_model(stats_df, labels)
    release_materialized(stats_df)
    scored_df = docs.select(
        document_struct(docs), model.score_of_text(docs.sparkSession).alias("score")
    )
    return scored_df.where(col("score") >= threshold).select("document.*")
