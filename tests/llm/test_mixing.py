import itertools
import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from polyloom.llm import queries
from polyloom.llm.mixing import mix_documents, plan_mix, with_systematic_sample_counts
from polyloom.llm.prefix_sums import with_prefix_sums
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    check_passthrough_and_count_rows,
    generate_prose,
    read_sample_table,
    words,
)
from tests.support import data_dir, make_df, collect_sorted


def reference_targets(sizes):
    """Allocate the budget by weight, capping each source and redistributing the excess until no cap is exceeded."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights, targets = dict(zip(sources, itertools.cycle((3, 1, 2)))), {}
    while True:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped_sources = [
            source
            for source, weight in uncapped_weights.items()
            if weight * budget_per_weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * budget_per_weight
                for source, weight in uncapped_weights.items()
            }
        targets |= {source: 2 * sizes[source] for source in capped_sources}
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in capped_sources
        }


def assert_meets_targets(plan, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    assert len(plan) == len(rows)
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        rate = target / max(sizes[source], 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def make_skewed_source_rows():
    sources = ["web"] * 200 + ["code"] * 60 + ["😀"] * 30 + ["￿"] * 30 + [None] * 15
    rows = [
        (n, generate_prose(n, 5 + n * 37 % 400), source)
        for n, source in enumerate(sources)
    ]
    return [*rows, *make_edge_case_rows(), (8000, "", "silent")]


def test_prefix_sums_accumulate_across_slices(spark):
    rows = [("hot" if n % 3 else None, n, n % 7) for n in range(300)]
    summed_df = with_prefix_sums(
        make_df(spark, "key string, n int, x int", rows),
        ["key"],
        ["n"],
        before=col("x"),
    )
    assert collect_sorted(summed_df, "n", "before") == [
        (n, sum(r[2] for r in rows[:n] if r[0] == key)) for key, n, _ in rows
    ]


def test_systematic_sampling_keeps_cumulative_error_below_one(spark):
    df = make_df(
        spark, "n int, expected double", [(n, n * 7 % 25 / 10) for n in range(400)]
    )
    sampled_rows = collect_sorted(
        with_systematic_sample_counts(df, col("expected"), [], ["n"], seed=3)
    )
    assert all(
        abs(error) < 1
        for error in itertools.accumulate(
            copies - expected for _, expected, copies in sampled_rows
        )
    )


def test_mix_with_edge_case_rows_meets_targets_and_matches_plan(spark):
    rows = make_skewed_source_rows()
    plan = plan_mix(documents(spark, rows), **queries.MIX_PARAMS).collect()
    assert_meets_targets(plan, rows)
    planned_counts = Counter(
        (row.row_key.doc_id, row.size, row.source)
        for row in plan
        for _ in range(row.copies)
    )
    mixed_counts = check_passthrough_and_count_rows(
        mix_documents(documents(spark, rows[::-1], partitions=5), **queries.MIX_PARAMS)
    )
    assert (
        Counter(
            (doc_id, len(words(text)), source)
            for doc_id, text, source in mixed_counts.elements()
        )
        == planned_counts
    )


def test_explicit_weights_exclude_unlisted_sources(spark):
    rows = [
        (n, "ten words " * 5, source) for n, source in enumerate(["a", "b", None] * 20)
    ]
    mixed_df = mix_documents(
        documents(spark, rows), {"a": 1, None: 3}, share=1, max_repeats=2
    )
    assert collect_sorted(mixed_df.groupBy("source").count()) == [(None, 40), ("a", 20)]


def test_no_documents(spark):
    assert mix_documents(documents(spark, []), **queries.MIX_PARAMS).collect() == []


def test_sample_corpus(spark):
    plan = queries.source_mix(spark, data_dir("sf0.01")).collect()
    assert_meets_targets(
        plan,
        [
            (doc["doc_id"], doc["text"], doc["source"])
            for doc in read_sample_table("documents")
        ],
    )
    assert all(row.taken == row.size * row.copies for row in plan)
