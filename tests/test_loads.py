"""Tests for the side effects of the load and delete jobs. All test data is synthetic."""

import os
from datetime import date
from decimal import Decimal

import pytest

from polyloom.jobs.books import batch
from polyloom.jobs.florist import upkeep
from polyloom.jobs.florist.load import load_catalogue
from polyloom.jobs.florist.schema import CATALOGUE, FOREIGN_KEYS, TABLE_NAMES
from polyloom.jobs.warehouse.build import build_warehouse
from polyloom.jobs.warehouse.staging import QUARANTINE_TABLE, EXTRACT_TABLE
from polyloom.jobs.warehouse.views import register_tracks
from polyloom.operators import audits
from polyloom.operators.constraints import ForeignKey, OnDelete
from polyloom.operators.deletes import DeleteRestrictedError, delete_by_key
from polyloom.plans.scratch import create_scratch_database
from polyloom.sources.outputs import OutputFolder
from polyloom.sources.tables import read_tables, table_path
from tests.support import make_df, collect_sorted, write_all_tables


def test_warehouse_quarantines_invalid_rows_rebuilds_and_reflects_inserts(
    spark, tmp_path
):
    release_date = date(2001, 5, 1)
    albums = [
        ("A", "Ash", "V", "Old", release_date, "Label", 1, 1),
        ("A", "Ash", "V", "New", release_date, "Label", 1, 2),
    ]
    albums.append(("A", "Ash", "V", "", release_date, "Label", 10**9, 3))
    source = write_all_tables(tmp_path, albums=albums)
    database = create_scratch_database(spark, "warehouse")

    totals = collect_sorted(build_warehouse(source, database))
    assert collect_sorted(build_warehouse(source, database)) == totals
    assert "release_year" not in database.read(EXTRACT_TABLE).columns
    assert collect_sorted(database.read(QUARANTINE_TABLE)) == [
        (*albums[2], ["required:title", "size:manager"])
    ]

    for i, year in enumerate([2002, 2003]):
        values_sql = f"'B{i}', 'Ash', 'C', 'Later', DATE '{year}-05-01', 'Label', 1"
        spark.sql(
            f"INSERT INTO {database.sql_name(EXTRACT_TABLE)} VALUES ({values_sql})"
        )
        release_gaps = collect_sorted(
            database.read("album_release_context"), "title", "months_since_prev_album"
        )
        assert release_gaps == [("Later", 12)] * (i + 1) + [("New", None)]


def test_register_tracks_accepts_relative_path_and_raises_on_missing_path(
    spark, odd_dir, tmp_path
):
    database = create_scratch_database(spark, "warehouse")
    with pytest.raises(FileNotFoundError):
        register_tracks(database, str(tmp_path / "tracks.parquet"))
    register_tracks(database, os.path.relpath(table_path(odd_dir, "tracks")))
    assert not database.read("tracks").isEmpty()


def test_loaded_catalogue_satisfies_all_constraints(spark, odd_dir):
    database = create_scratch_database(spark, "florist")
    load_catalogue(read_tables(spark, odd_dir, *TABLE_NAMES), database)
    loaded_tables = {name: database.read(name) for name in TABLE_NAMES}

    assert not any(df.isEmpty() for df in loaded_tables.values())
    assert audits.find_row_violations(loaded_tables, CATALOGUE).isEmpty()
    assert audits.find_key_violations(loaded_tables, CATALOGUE).isEmpty()
    assert audits.find_orphan_values(loaded_tables, FOREIGN_KEYS).isEmpty()
    assert dict(loaded_tables["flowers"].dtypes)["coste_unitario"] == "decimal(4,2)"
    reasons = {
        (row.outcome, row.reasons[0])
        for row in database.read("bunches_quarantine").collect()
    }
    assert {
        ("invalid", "check:unidades"),
        ("duplicate", "bunches_pk"),
        ("orphan", "bunches.ramo"),
    } <= reasons


@pytest.fixture
def catalogue(spark):
    flowers = [
        ("Rose", "P", "Iris"),
        ("Tulip", "P", None),
        ("Iris", "V", None),
        ("Aster", "O", "Nothing"),
    ]
    return {
        "flowers": make_df(
            spark,
            "flowers",
            [(name, "Flos", Decimal(1), *rest) for name, *rest in flowers],
        ),
        "bouquets": make_df(
            spark,
            "bouquets",
            [{"referencia": "B1", "disponible_hasta": date(2019, 1, 1)}],
        ),
        "bunches": make_df(
            spark, "bunches", [("B1", "Rose", Decimal(2)), ("B9", "Rose", Decimal(3))]
        ),
    }


def test_restricted_delete_writes_nothing_and_reports_blocking_rows(
    catalogue, tmp_path
):
    spring_flowers_df = catalogue["flowers"].where("temporada = 'P'")
    with pytest.raises(DeleteRestrictedError, match="bunches.flor") as exc_info:
        upkeep.delete_flowers(catalogue, spring_flowers_df, OutputFolder(str(tmp_path)))
    assert collect_sorted(exc_info.value.blocking_rows, "ramo") == [("B1",), ("B9",)]
    assert not list(tmp_path.iterdir())


def test_only_unblocked_delete_requests_are_applied(spark, catalogue, tmp_path):
    output = OutputFolder(str(tmp_path))
    outcomes_df = upkeep.process_delete_requests(
        catalogue, catalogue["flowers"], "temporada", output
    )
    assert collect_sorted(outcomes_df) == [
        ("O", 1, 0, 0, False),
        ("P", 2, 1, 2, True),
        ("V", 1, 0, 0, False),
    ]
    blocking_df = spark.read.parquet(str(tmp_path / "blocking_rows"))
    flowers_df = spark.read.parquet(str(tmp_path / "flowers.parquet"))
    assert collect_sorted(blocking_df, "temporada", "ramo") == [
        ("P", "B1"),
        ("P", "B9"),
    ]
    assert collect_sorted(flowers_df, "nombre_flor", "flor_sustituta") == [
        ("Rose", None),
        ("Tulip", None),
    ]


def test_delete_expired_bouquets_is_idempotent(catalogue, tmp_path):
    tables = catalogue
    for run in ("first", "second"):
        tables = upkeep.delete_expired_bouquets(
            tables, date(2020, 1, 1), OutputFolder(str(tmp_path / run))
        )
        assert collect_sorted(tables["bouquets"]) == []
        assert collect_sorted(tables["bunches"], "ramo") == [("B9",)]


def test_delete_cascades_across_tables_and_rejects_cycles(spark):
    tables = {
        name: make_df(spark, "id int, up int", [(1, 1), (2, 2), (3, 1)])
        for name in "abc"
    }
    parents = {"b": "a", "c": "b", "a": "c"}
    foreign_keys = [
        ForeignKey(child, ["up"], parent, ["id"], OnDelete.CASCADE)
        for child, parent in parents.items()
    ]
    delete_keys_df = make_df(spark, "id int", [(1,)])
    remaining = delete_by_key(tables, foreign_keys[:2], "a", delete_keys_df)
    assert [collect_sorted(remaining[name], "id") for name in "abc"] == [
        [(2,), (3,)],
        [(2,)],
        [(2,)],
    ]
    with pytest.raises(ValueError, match="a -> b -> c -> a"):
        delete_by_key(tables, foreign_keys, "a", delete_keys_df)


@pytest.fixture
def book_files(tmp_path):
    (tmp_path / "ebooks.csv").write_text("1,Tides,\\N,2000\n2,,Rey,1980\n")
    (tmp_path / "epublishing.csv").write_text("1,Owl\n1,Owl\n2,\n")
    return tmp_path


def test_reloading_book_tables_overwrites_them_and_preserves_source_files(
    spark, book_files
):
    database = create_scratch_database(spark, "books")
    batch.load_tables(str(book_files), database)
    tables = batch.load_tables(str(book_files), database)
    assert collect_sorted(tables["ebooks"]) == [
        ("1", "Tides", None, 2000),
        ("2", "", "Rey", 1980),
    ]
    assert sorted(path.name for path in book_files.iterdir()) == [
        "ebooks.csv",
        "epublishing.csv",
    ]


def test_report_folders_are_overwritten_only_when_replace_is_set(spark, book_files):
    output_dir = book_files / "reports"
    (output_dir / "query3").mkdir(parents=True)
    (output_dir / "query3" / "earlier").write_text("x")

    def run(replace):
        options = {"listed_year": 2000, "counted_year": 1980, "publisher": "Owl"}
        return batch.run_reports(
            spark, str(book_files), OutputFolder(str(output_dir), replace), **options
        )

    with pytest.raises(FileExistsError, match="query3"):
        run(replace=False)
    assert sorted(path.name for path in output_dir.rglob("*")) == ["earlier", "query3"]

    expected_lines = [
        "Tides,\\N",
        "1",
        ",1",
        "Owl,2",
        "Tides,\\N,2000",
        "Tides,\\N,2000",
    ]
    assert [line for _, line in collect_sorted(run(replace=True))] == expected_lines
    assert len(list(output_dir.glob("*/_SUCCESS"))) == 4
