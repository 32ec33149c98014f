"""Tests for the recommendation hit report, using ticket data small enough to verify by hand."""

from datetime import date

import pytest

from polyloom.jobs.audience.recommendations import recommend_performers
from polyloom.operators import recommend
from polyloom.plans import scratch
from polyloom.sources.outputs import OutputFolder, write_table
from tests.support import make_df, measure_max_output_rows, collect_sorted

EARLIER = date(2021, 1, 1)
CUTOFF = date(2022, 1, 1)


def test_hits_are_counted_without_exploding_recommendations(spark, tmp_path):
    class SpyOutputFolder(OutputFolder):
        def write_table(self, name, df):
            max_output_rows[name] = measure_max_output_rows(df)
            return super().write_table(name, df)

    # Ten communities of one performer each, so both recommendation lists are the first five unseen of p0 to p9.
    train_pairs = [(f"c{i}", f"p{i % 10}") for i in range(200)] + [("c0", "p0")] * 2000
    hits = [("c1", "p0"), ("c1", "p0"), ("c2", "p5")]
    misses = [("c3", "p6")]
    excluded = [("c0", "p0"), ("c4", "p4"), ("c5", "newcomer"), ("stranger", "p1")]
    visits = [(*pair, EARLIER) for pair in train_pairs] + [
        (*pair, CUTOFF) for pair in hits + misses + excluded
    ]
    tickets_df = make_df(
        spark, "client string, performer string, concert_date date", visits
    )
    max_output_rows = {}

    _, evaluation_df = recommend_performers(
        tickets_df, CUTOFF, 5, SpyOutputFolder(str(tmp_path))
    )
    assert collect_sorted(evaluation_df) == [(3, 2, 2)]
    assert max_output_rows["evaluation"] == 200


@pytest.mark.parametrize(
    "block_size", [recommend.BLOCK_SIZE, 4], ids=["whole", "split"]
)
def test_histories_are_written_as_strings_once_and_ties_break_by_name(
    spark, tmp_path, monkeypatch, block_size
):
    def spy_write_table(df, path, **options):
        column_types.extend(dtype for _, dtype in df.dtypes)
        return write_table(df, path, **options)

    column_types = []
    monkeypatch.setattr(scratch, "write_table", spy_write_table)
    monkeypatch.setattr(recommend, "BLOCK_SIZE", block_size)
    # Every performer has one client, so the recommendations are the first unseen names in code point order.
    train_pairs = [("ann", "B"), ("ann", "a"), ("ann", "é"), ("bob", "Z"), ("cy", "b")]
    holdout_pairs = [("ann", "a"), ("bob", "a"), ("cy", "é")]
    visits = [(*pair, EARLIER) for pair in train_pairs] + [
        (*pair, CUTOFF) for pair in holdout_pairs
    ]
    tickets_df = make_df(
        spark, "client string, performer string, concert_date date", visits
    )

    recommendations_df, evaluation_df = recommend_performers(
        tickets_df, CUTOFF, 2, OutputFolder(str(tmp_path))
    )
    expected = {"ann": "Zb", "bob": "Ba", "cy": "BZ"}
    assert collect_sorted(recommendations_df, "client", "place", "performer") == [
        (client, rank, name)
        for client, names in expected.items()
        for rank, name in enumerate(names, 1)
    ]
    assert collect_sorted(evaluation_df) == [(2, 1, 1)]
    assert column_types.count("array<string>") == 1
