import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from polyloom.llm import queries
from polyloom.llm.quality import (
    FourierFeatures,
    compute_document_statistics,
    fit_quality_model,
    fit_isotonic_regression,
    keep_good_documents,
)
from polyloom.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.corpus import (
    documents,
    generate_low_quality_text,
    make_edge_case_rows,
    check_passthrough_and_count_rows,
    generate_prose,
    read_sample_table,
    words,
)
from tests.support import data_dir, make_df

LABELS_SCHEMA = "doc_id long, quality int"


def make_mixed_quality_rows():
    return [
        (
            n,
            generate_low_quality_text(n) if n % 4 == 0 else generate_prose(n, 40 + n),
            "web",
        )
        for n in range(300)
    ]


def test_statistics_for_empty_and_short_text():
    empty_stats, text_stats = compute_text_statistics(
        pa.array(["", "no no no no\nÉté, 42 $"])
    )
    assert not empty_stats.any()
    assert dict(zip(STATISTICS, text_stats)) == pytest.approx(
        {
            "lower_share": 10 / 21,
            "upper_share": 1 / 21,
            "digit_share": 2 / 21,
            "space_share": 5 / 21,
            "line_break_share": 1 / 21,
            "sentence_mark_share": 1 / 21,
            "symbol_share": 1 / 21,
            "log_words": math.log(8),
            "mean_log_word_length": math.log(2**5 * 4) / 7,
            "short_word_share": 4 / 7,
            "plain_word_share": 4 / 7,
            "stutter_share": 3 / 7,
            "top_word_share": 3 / 7,
            "repeated_word_share": 3 / 7,
            "repeated_trigram_share": 1 / 7,
        }
    )


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(
        np.full(3, -9), np.full(3, 9), rng.normal(size=(3, 20_000))
    )(points)[:, :-1]
    kernel = np.exp(-np.sum((points[:, None] - points) ** 2, axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.03


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 5)).filter(sum),
        min_size=1,
        max_size=9,
    )
)
def test_isotonic_regression_matches_max_min_formula(bins):
    positives = np.array([num_positive for num_positive, _ in bins])
    counts = np.array([sum(pair) for pair in bins])
    num_bins = len(bins)
    expected = [
        max(
            min(
                positives[a:b].sum() / counts[a:b].sum()
                for b in range(i + 1, num_bins + 1)
            )
            for a in range(i + 1)
        )
        for i in range(num_bins)
    ]
    assert fit_isotonic_regression(np.arange(num_bins), counts, positives)[
        1
    ] == pytest.approx(expected)


def test_distributed_fit_matches_closed_form_ridge_solution(spark):
    rows = make_mixed_quality_rows()
    labels = [(n, int(n % 4 > 0)) for n, _, _ in rows]
    model = fit_quality_model(
        compute_document_statistics(documents(spark, rows)),
        make_df(spark, LABELS_SCHEMA, labels),
        ridge=0.5,
    )
    features = model.features(
        compute_text_statistics(pa.array([text for _, text, _ in rows]))
    )
    penalty = np.diag([0.5] * (features.shape[1] - 1) + [0])
    expected = np.linalg.solve(
        features.T @ features + penalty, features.T @ [label for _, label in labels]
    )
    assert model.weights == pytest.approx(expected, abs=1e-6)


def test_unlabelled_and_edge_case_rows_are_filtered_by_text(spark):
    rows = make_mixed_quality_rows()
    edge_case_rows = make_edge_case_rows()
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (5555, 0),
    ]
    docs_df = documents(
        spark,
        rows
        + edge_case_rows[:3]
        + edge_case_rows[5:]
        + [(9006, generate_low_quality_text(1), "web")],
    )
    row_counts = check_passthrough_and_count_rows(
        keep_good_documents(docs_df, make_df(spark, LABELS_SCHEMA, labels), 0.7)
    )
    assert row_counts == Counter(
        [row for row in rows if row[0] % 4]
        + [row for row in edge_case_rows[5:] if row[1]]
    )


def test_no_labels_or_no_documents(spark):
    row_counts = check_passthrough_and_count_rows(
        keep_good_documents(
            documents(spark, make_edge_case_rows()),
            make_df(spark, LABELS_SCHEMA, []),
            0.7,
        )
    )
    assert row_counts == Counter(row for row in make_edge_case_rows() if words(row[1]))
    assert (
        keep_good_documents(
            documents(spark, []), make_df(spark, LABELS_SCHEMA, [(1, 1)]), 0.7
        ).collect()
        == []
    )


def test_single_positive_label_keeps_all_documents(spark):
    filtered_df = keep_good_documents(
        documents(spark, make_mixed_quality_rows()[:5]),
        make_df(spark, LABELS_SCHEMA, [(1, 1)]),
        0.7,
    )
    assert filtered_df.count() == 5


def test_held_out_accuracy_on_sample_corpus(spark):
    scored_by_id = {
        row.doc_id: row
        for row in queries.quality_scores(spark, data_dir("sf0.01")).collect()
    }
    assert len(scored_by_id) == len(read_sample_table("documents"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scored_by_id.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_by_id.values()
    )
    labelled_rows = [
        (scored_by_id[label_row["doc_id"]], label_row["quality"])
        for label_row in read_sample_table("labels")
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row, label in labelled_rows
                    if row.held_out and label == quality
                ]
            )
            >= 0.9
        )
