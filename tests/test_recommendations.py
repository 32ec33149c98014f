"""Tests that client histories and recommendations stay in arrays, and splitting long histories preserves results."""

from datetime import date

from polyloom.jobs.audience.recommendations import recommend_performers
from polyloom.operators import recommend
from polyloom.operators.adjacency import adjacency_lists
from polyloom.plans import scratch
from polyloom.sources.outputs import OutputFolder, write_table
from tests.support import make_df, collect_sorted

TICKETS_SCHEMA = "client string, performer string, concert_date date"
EARLIER = date(2021, 1, 1)
CUTOFF = date(2022, 1, 1)


def test_adjacency_lists_split_hot_key_without_losing_members(spark):
    pairs = [("hot", i) for i in range(200)] * 2 + [
        ("cold", 1),
        ("cold", 1),
        ("cold", 2),
    ]
    rows = adjacency_lists(
        make_df(spark, "key string, member long", pairs), "key", "member", 20
    ).collect()
    (cold_row,), hot_rows = (
        [row for row in rows if row.split == is_split] for is_split in (False, True)
    )
    assert (cold_row.key, sorted(cold_row.members), cold_row.degree) == (
        "cold",
        [1, 2],
        2,
    )
    assert sorted(member for row in hot_rows for member in row.members) == list(
        range(200)
    )
    assert max(len(row.members) for row in hot_rows) <= 20
    assert len({row.id for row in hot_rows}) == 1 and hot_rows[0].id != cold_row.id


def test_scratch_tables_avoid_row_per_visit_and_splitting_preserves_recommendations(
    spark, tmp_path, monkeypatch
):
    def spy_write_table(df, path, **options):
        written_df = write_table(df, path, **options)
        row_counts.append(written_df.count())
        return written_df

    row_counts = []
    output = OutputFolder(str(tmp_path), replace=True)
    visits = [
        (f"c{i}", f"p{i % 2}-{(i // 2 + step) % 12}", EARLIER)
        for i in range(200)
        for step in range(6 + i % 5)
    ]
    tickets_df = make_df(spark, TICKETS_SCHEMA, visits)
    with monkeypatch.context() as patch:
        patch.setattr(scratch, "write_table", spy_write_table)
        unsplit_result = collect_sorted(
            recommend_performers(tickets_df, CUTOFF, 5, output)[0]
        )
    assert len(unsplit_result) == 5 * 200 and max(row_counts) == 200

    monkeypatch.setattr(recommend, "BLOCK_SIZE", 4)
    assert (
        collect_sorted(recommend_performers(tickets_df, CUTOFF, 5, output)[0])
        == unsplit_result
    )
