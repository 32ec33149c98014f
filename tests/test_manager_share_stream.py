"""Tests that manager shares reflect album updates using a native Spark aggregation, with no Python call per album."""

from datetime import date
from decimal import Decimal

from polyloom.jobs.warehouse.incremental import ManagerShares
from polyloom.sources.tables import SCHEMAS
from polyloom.streaming.job import read_inbox_stream
from tests.support import make_df, collect_sorted


def make_album(pair, year, manager, change_no):
    return pair, "Band", "V", "Title", date(year, 1, 1), "Label", manager, change_no


def test_repeatedly_updated_album_is_counted_once(spark, tmp_path):
    batches = [
        [make_album("a", 2000, 1, 1), make_album("b", 2000, 1, 2)],
        [make_album("a", 2001, change_no, change_no) for change_no in range(3, 100)],
        [
            make_album("a", 2000, 2, 100),
            make_album("a", 2000, 1, 1),
            make_album("b", 2000, 1, 2),
            make_album("b", 2000, None, 101),
        ],
    ]
    job = ManagerShares(spark, str(tmp_path / "job"))
    inbox_dir = str(tmp_path / "inbox")
    for albums in batches:
        make_df(spark, "albums", albums).repartition(3).write.mode("append").parquet(
            inbox_dir
        )
        query = job.start(read_inbox_stream(spark, inbox_dir, SCHEMAS["albums"]))
        query.awaitTermination()

    assert collect_sorted(job.result()) == [
        (2000, 1, 1, 2, Decimal("50.00")),
        (2000, 2, 1, 2, Decimal("50.00")),
    ]
    assert collect_sorted(job.albums.read(), "pair", "change_no") == [
        ("a", 100),
        ("b", 2),
    ]
    assert [state.operatorName for state in query.lastProgress.stateOperators] == [
        "stateStoreSave"
    ]
