"""Tests that the order import deduplicates ids using a native Spark aggregation, with no Python call per id."""

from polyloom.jobs.orders.stream import OrderImport
from polyloom.sources.tables import SCHEMAS
from polyloom.streaming.job import read_inbox_stream
from tests.support import make_df, collect_sorted


def line(line_id, order_id, country):
    return (
        line_id,
        "orders.json",
        f'{{"_id": "{order_id}", "Address": {{"Country": "{country}"}}}}',
    )


def test_only_stored_document_is_replaced_when_batch_has_multiple_lower_line_ids(
    spark, tmp_path
):
    # The corrupt line is synthetic.
    batches = [
        [
            [
                line(50, "a", "Peru"),
                line(51, "b", "Peru"),
                (52, "orders.json", "{cut off"),
            ]
        ],
        [
            [line(40, "a", "Chad"), line(60, "b", "Chad")],
            [line(30, "a", "Fiji"), line(35, "a", "Mali")],
        ],
    ]
    job = OrderImport(spark, str(tmp_path / "job"))
    inbox_dir = str(tmp_path / "inbox")
    for files in batches:
        for lines in files:
            make_df(spark, "landing_lines", lines).coalesce(1).write.mode(
                "append"
            ).parquet(inbox_dir)
        query = job.start(read_inbox_stream(spark, inbox_dir, SCHEMAS["landing_lines"]))
        query.awaitTermination()

    assert collect_sorted(job.result()) == [("Fiji", 1), ("Peru", 1)]
    assert collect_sorted(job.collection.read(), "line_id", "country") == [
        (30, "Fiji"),
        (51, "Peru"),
    ]
    assert collect_sorted(job.quarantine.read()) == [(52, "{cut off", "corrupt")]
    assert [state.operatorName for state in query.lastProgress.stateOperators] == [
        "stateStoreSave"
    ]
