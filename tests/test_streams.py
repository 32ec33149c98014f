"""Test that incremental jobs recover from a failure after their writes but before Spark commits the batch."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from polyloom.jobs.audience import check_sql as audience_sql
from polyloom.jobs.audience.streams import DailyTickets, LoyalClients, TicketValidation
from polyloom.jobs.orders import check_sql as orders_sql
from polyloom.jobs.orders.stream import OrderImport
from polyloom.jobs.warehouse import check_sql as warehouse_sql
from polyloom.jobs.warehouse.incremental import AlbumUpsert, ManagerShares
from polyloom.sources.tables import read_table, read_tables
from polyloom.streaming import tables
from polyloom.streaming.job import StreamJob, cached, read_inbox_stream
from polyloom.streaming.tables import AppendTable, CountTable, KeyedTable
from polyloom.streaming.versions import get_latest_versions, get_version_changelog
from tests.support import assert_matches_sql, make_df, collect_sorted


@pytest.mark.parametrize(
    ("job_class", "table", "lists", "sql"),
    [
        (AlbumUpsert, "albums", [], warehouse_sql.ALBUM_STAGING_UPSERT),
        (ManagerShares, "albums", [], warehouse_sql.MANAGER_SHARE_STREAM),
        (DailyTickets, "attendances", [], audience_sql.TICKET_STREAM_DAILY),
        (LoyalClients, "attendances", [], audience_sql.LOYAL_CLIENTS_STREAM),
        (
            TicketValidation,
            "attendances",
            ["parties", "concerts"],
            audience_sql.TICKET_STREAM_VALIDATION,
        ),
        (OrderImport, "landing_lines", [], orders_sql.ORDER_STREAM_COUNTS),
    ],
    ids=["albums", "shares", "daily", "loyal", "validation", "orders"],
)
def test_batch_replay_is_idempotent(
    spark, odd_dir, tmp_path, job_class, table, lists, sql
):
    class FailingJob(job_class):
        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            raise RuntimeError("stopped on purpose")

    def run_job(job_type):
        job = job_type(
            spark, str(tmp_path / "job"), **read_tables(spark, odd_dir, *lists)
        )
        job.catch_up(read_inbox_stream(spark, inbox, source_df.schema))
        return job

    source_df = read_table(spark, odd_dir, table)
    inbox = str(tmp_path / "inbox")
    first_batch, second_batch, third_batch = source_df.randomSplit(
        [1.0, 1.0, 1.0], seed=1
    )
    first_batch.write.mode("append").parquet(inbox)
    run_job(job_class)
    second_batch.write.mode("append").parquet(inbox)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        run_job(FailingJob)
    third_batch.write.mode("append").parquet(inbox)
    assert assert_matches_sql(run_job(job_class).result(), sql, odd_dir) > 0


def test_read_skips_uncommitted_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "tickets [old]"), "id bigint")
    assert collect_sorted(table.read()) == []
    table.append(0, spark.range(1))
    table.append(1, spark.range(5, 7))
    next(tmp_path.glob("*/*1-batch/_SUCCESS")).unlink()
    assert collect_sorted(table.read()) == [(0,)]
    table.append(1, spark.range(5, 7))
    assert collect_sorted(table.read()) == [(0,), (5,), (6,)]


@pytest.mark.parametrize("signed", [False, True])
def test_stale_and_duplicate_versions_are_dropped_without_table_lookup(
    spark, tmp_path, signed
):
    class LatestVersionsJob(StreamJob):
        def prepare(self, stream):
            if signed:
                return get_version_changelog(stream, "key", col("version"), ["colour"])
            return get_latest_versions(stream, "key", col("version")).withColumn(
                "sign", lit(1)
            )

        def store(self, batch, batch_id):
            with cached(batch):
                changes.append(collect_sorted(batch))

        def result(self):
            return changes

    schema = "key string, version long, colour string"
    inbox = str(tmp_path / "inbox")
    changes = []
    batches = [
        [("a", 2, "red"), ("a", 1, "grey"), ("b", 2**53, None)],
        [("a", 1, "grey"), ("a", 2, "red"), ("c", 1, "red")],
        [
            ("b", 2**53 + 1, "blue"),
            ("b", 2**53 + 1, "blue"),
            ("a", 3, "blue"),
            ("c", 0, "red"),
        ],
    ]
    for batch in batches:
        make_df(spark, schema, batch).write.mode("append").parquet(inbox)
        LatestVersionsJob(spark, str(tmp_path)).catch_up(
            read_inbox_stream(spark, inbox, schema)
        )
    retractions = [(None, None, None, -1), (None, None, "red", -1)] if signed else []
    assert changes == [
        [("a", 2, "red", 1), ("b", 2**53, None, 1)],
        [("c", 1, "red", 1)],
        [*retractions, ("a", 3, "blue", 1), ("b", 2**53 + 1, "blue", 1)],
    ]


def test_snapshots_preserve_results_and_delete_only_current_run_dirs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_PER_SNAPSHOT", 2)
    schema = "key string, n bigint"
    path = str(tmp_path / "items")
    KeyedTable(spark, path, schema, ["key"]).put(
        0, make_df(spark, schema, [("old", 0)])
    )
    items = KeyedTable(spark, path, schema, ["key"])
    counts = CountTable(spark, str(tmp_path / "n"), schema, ["key"])
    for batch_id in [1, 2, 3, 4, 5, 5]:
        batch_df = make_df(spark, schema, [("ab"[batch_id % 2], batch_id)])
        items.put(batch_id, batch_df)
        counts.add(batch_id, batch_df)

    assert collect_sorted(items.read()) == [("a", 4), ("b", 5), ("old", 0)]
    assert collect_sorted(counts.read()) == [("a", 6), ("b", 9)]
    remaining_dirs = sorted(
        folder.name[11:] for folder in (tmp_path / "items").iterdir()
    )
    assert remaining_dirs == [
        "0-batch",
        "2-snapshot",
        "3-batch",
        "4-batch",
        "4-snapshot",
        "5-batch",
    ]
    with pytest.raises(ValueError, match="later batches"):
        items.put(0, make_df(spark, schema, []))
    superseded_dirs = items.superseded_folders()
    active_files = items.read().inputFiles()
    assert superseded_dirs and not any(
        folder in file for folder in superseded_dirs for file in active_files
    )
