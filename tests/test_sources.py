"""Read and write round-trip tests for every source and sink."""

import csv
import itertools
import os

import pytest

from polyloom.jobs.books import queries as books
from polyloom.jobs.graph.store import read_graph, store_graph
from polyloom.plans import scratch
from polyloom.session import session_settings
from polyloom.sources import files
from polyloom.sources.catalog import Database
from polyloom.sources.delimited import (
    DATAFLOW_DIALECT,
    Dialect,
    read_delimited,
    write_delimited,
)
from polyloom.sources.json_text import with_json_object
from polyloom.sources.landing import read_numbered_lines, read_saved_responses
from polyloom.sources.outputs import OutputFolder
from polyloom.sources.quoted_csv import round_trip_csv, read_quoted_csv
from polyloom.sources.range_layout import RangeLayout
from tests.support import (
    get_executed_plan,
    make_df,
    sort_rows,
    collect_sorted,
    write_all_tables,
)

# Synthetic strings covering CSV quoting, escaping and encoding edge cases.
EDGE_CASE_STRINGS = [
    None,
    "",
    " a ",
    "a,b",
    '"',
    '""',
    'a"b',
    "\n",
    "\r",
    "a\r\nb",
    "\\",
    "\\N",
    "#",
    "😀",
    "\0",
]


def test_read_delimited_ignores_quotes_and_keeps_blank_lines(spark, tmp_path):
    path = tmp_path / "books.csv"
    path.write_text('1,"x, y",2000\n\n2,,\\N,more\n3\n')
    schema = "isbn string, title string, year int"
    expected_default = [
        ("", None, None),
        ("1", '"x', None),
        ("2", "", None),
        ("3", None, None),
    ]
    assert collect_sorted(read_delimited(spark, str(path), schema)) == expected_default
    expected_dataflow = [
        (None, None, None),
        ("1", '"x', None),
        ("2", None, None),
        ("3", None, None),
    ]
    assert (
        collect_sorted(read_delimited(spark, str(path), schema, DATAFLOW_DIALECT))
        == expected_dataflow
    )


def test_delimited_round_trips_and_overwrites_only_with_replace(spark, tmp_path):
    path = str(tmp_path / "out")
    dialect = Dialect(null_text="NULL", separator="|")
    df = make_df(
        spark, "a string, b bigint", [(' "x", ', -(2**40)), ("", None), (None, 0)]
    )
    write_delimited(df.limit(1), path, dialect, replace=False)
    with pytest.raises(FileExistsError):
        write_delimited(df, path, dialect, replace=False)
    write_delimited(df, path, dialect, replace=True)
    assert collect_sorted(
        read_delimited(spark, path, df.schema, dialect)
    ) == collect_sorted(df)


def test_book_queries_preserve_leading_bom_character(spark, tmp_path):
    lines = [
        (1, "ebooks.csv", "\ufeff1,\ufeffTides,,2000"),
        (2, "epublishing.csv", "\ufeff1,\ufeffOwl"),
    ]
    data_dir = write_all_tables(tmp_path, landing_lines=lines)
    assert collect_sorted(books.books_of_year(spark, data_dir)) == [("\ufeffTides", "")]
    assert collect_sorted(books.books_per_publisher(spark, data_dir)) == [
        ("\ufeffOwl", 1)
    ]
    assert (
        collect_sorted(books.book_tables_load(spark, data_dir), "isbn")
        == [("\ufeff1",)] * 2
    )
    assert collect_sorted(books.book_reports_run(spark, data_dir), "line") == [
        ("0",),
        ("\ufeffOwl,1",),
        ("\ufeffTides,",),
    ]


def test_quoted_csv_is_lossless_and_readable_by_stdlib_csv(spark, tmp_path):
    pairs = list(itertools.product(EDGE_CASE_STRINGS, repeat=2))
    round_trip_df = round_trip_csv(
        make_df(spark, "a string, b string", pairs), str(tmp_path), replace=True
    )
    assert collect_sorted(round_trip_df) == sort_rows(pairs)

    stdlib_rows = []
    for path in tmp_path.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            stdlib_rows += [
                (row["a"], row["b"]) for row in csv.DictReader(file, strict=True)
            ]
    assert sorted(stdlib_rows) == sorted((a or "", b or "") for a, b in pairs)


def test_read_quoted_csv_selects_columns_by_name(spark, tmp_path):
    (tmp_path / "one.csv").write_text("b,c,a\n1,2,3\n")
    assert collect_sorted(read_quoted_csv(spark, str(tmp_path), ["a", "b"])) == [
        ("3", "1")
    ]


def test_json_parsing_requires_exactly_one_complete_object(spark):
    # Deliberately invalid inputs: none is a single well-formed JSON object.
    invalid_json = [
        '{"a": "1"} x',
        '{"a": "1"}{}',
        '{"a": "1"},{}',
        '{"a": "1", "b": {',
        '[{"a": "1"}]',
        "null",
    ]
    invalid_json += [
        "",
        '{a: "1"}',
        "{'a': '1'}",
        '{"a": NaN}',
        '{"b": 1, "c": tru}',
        '{"a": "1"}]}',
        None,
    ]
    valid_cases = {
        '{"a": 1, "b": "text"}': ("1", None),
        ' {"A": "1", "b": {"c": [2]}}\n': (None, ("[2]",)),
    }
    df = make_df(
        spark, "text string", [(text,) for text in [*invalid_json, *valid_cases]]
    )
    parsed_df = with_json_object(df, "text", "object", "a string, b struct<c string>")
    assert dict(parsed_df.collect()) == dict.fromkeys(invalid_json) | valid_cases


def test_range_lookup_prunes_other_partitions(spark, tmp_path):
    keys = [None, "", "Chile", "G", "Ghana", "Spain", "Spain", "Peru"]
    df = make_df(spark, "id int, key string", list(enumerate(keys)))
    RangeLayout.write(
        df, str(tmp_path), "key", ["T", "G", "N"], row_id="id", replace=True
    )
    layout = RangeLayout.open(spark, str(tmp_path))
    assert collect_sorted(layout.spread().drop("pct")) == [
        (0, 3, "", "Chile"),
        (1, 2, "G", "Ghana"),
        (2, 3, "Peru", "Spain"),
        (3, 0, None, None),
    ]
    assert collect_sorted(layout.find(None), "id") == [(0,)]
    assert collect_sorted(layout.find("G"), "id") == [(3,)]
    assert [row.key for row in layout.read().where("range_no = 2").collect()] == [
        "Peru",
        "Spain",
        "Spain",
    ]

    for path in tmp_path.glob("range_no=[01]/*.parquet"):
        path.write_text("deliberately damaged, so that reading this file would fail")
    assert collect_sorted(layout.find("Spain"), "id") == [(5,), (6,)]


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    lines = [f"line {i}" if i % 7 else "" for i in range(900)]
    (tmp_path / "a.json").write_text("\n".join(lines[:300]) + "\n")
    (tmp_path / "b.json").write_text("\n".join(lines[300:]) + "\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert collect_sorted(
            read_numbered_lines(spark, str(tmp_path)), "line_id", "content"
        ) == [*enumerate(lines)]


def test_newer_responses_get_higher_ids(spark, tmp_path):
    for name, body, mtime in [
        ("a.json", "{\n}\n", 2_000_000),
        ("b.json", "[]", 1_000_000),
    ]:
        (tmp_path / name).write_text(body)
        os.utime(tmp_path / name, (mtime, mtime))
    responses_df = read_saved_responses(spark, str(tmp_path))
    assert collect_sorted(responses_df, "page_id", "body") == [(0, "[]"), (1, "{\n}\n")]


def test_stored_graph_returns_same_matches_without_shuffle(spark, odd_dir, tmp_path):
    raw_graph = read_graph(spark, odd_dir)
    pattern = ("?thing", "voc:label", "?name")
    stored_graph = store_graph(raw_graph, str(tmp_path), replace=True)
    assert collect_sorted(stored_graph.match(pattern)) == collect_sorted(
        raw_graph.match(pattern)
    )
    assert "Exchange" not in get_executed_plan(stored_graph.match(pattern))


def test_write_table_overwrites_only_with_replace_and_never_its_input(spark, tmp_path):
    location = str(tmp_path / "out put")
    stored_df = OutputFolder(location).write_table("numbers", spark.range(3))
    with pytest.raises(FileExistsError):
        OutputFolder(location).write_table("numbers", spark.range(1))
    with pytest.raises(ValueError, match="read from"):
        OutputFolder(location, replace=True).write_table(
            "numbers", stored_df.where("id > 0")
        )
    assert stored_df.count() == 3
    assert (
        OutputFolder(location, replace=True)
        .write_table("numbers", spark.range(1))
        .count()
        == 1
    )


def test_database_reopens_only_at_its_original_location(spark, tmp_path):
    name = scratch.generate_unique_name("shop")
    location = tmp_path / "it's 100% here"
    database = Database.open(spark, name, str(location))
    database.create_table("items", "a int, b string")
    database.replace_rows("items", make_df(spark, "b string, a int", [("x", 1)]))
    assert list((location / "items").glob("*.parquet"))
    assert collect_sorted(Database.open(spark, name, str(location)).read("items")) == [
        (1, "x")
    ]
    with pytest.raises(ValueError, match="already exists at"):
        Database.open(spark, name, str(tmp_path / "elsewhere"))


def test_scratch_tables_use_checkpoint_dir_and_cleanup_keeps_other_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_workspaces", {})
    (tmp_path / "someone_elses").write_text("keep")
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {scratch.CHECKPOINT_SETTING: str(tmp_path)}):
            materialized_df, match_count = scratch.materialize_counting(
                spark.range(5), "numbers", "id > 2"
            )
            database = scratch.create_scratch_database(spark, "shop")
    database.create_table(
        "borrowed", "line string", "text", location=str(tmp_path / "someone_elses")
    )
    assert (materialized_df.count(), match_count) == (5, 2)
    assert list(tmp_path.glob("polyloom_*/numbers_*/*.parquet"))

    scratch.cleanup_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["someone_elses"]
    assert not spark.catalog.databaseExists(database.name)


def test_release_materialized_deletes_only_scratch_tables(spark, tmp_path):
    output_df = OutputFolder(str(tmp_path)).write_table("numbers", spark.range(3))
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    scratch_file = materialized_df.inputFiles()[0]
    scratch.release_materialized(output_df, materialized_df.where("id > 0"))
    assert output_df.count() == materialized_df.count() == 3
    scratch.release_materialized(materialized_df)
    assert not files.exists(spark, scratch_file)


def test_cluster_requires_mounted_scratch_dir_to_be_visible_to_executors(
    spark, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(scratch, "_workspaces", {})
    assert scratch.new_scratch_path(spark, "anything")
    monkeypatch.setattr(scratch, "_workspaces", {})
    monkeypatch.setattr(scratch, "_executors_see", lambda *_: False)
    with pytest.raises(RuntimeError, match="only this machine"):
        scratch.new_scratch_path(spark, "anything")


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "a.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.new_scratch_path(spark, "anything")
