"""Tests for the view of tracks per album and cumulative recordings. All albums and tracks are synthetic."""

import re
from datetime import date

from polyloom.jobs.warehouse.check_sql import ALBUM_TRACK_RECORDINGS
from polyloom.jobs.warehouse.queries import album_track_recordings
from polyloom.sources.tables import table_path
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    collect_sorted,
    write_selected_tables,
    write_all_tables,
)


def day(day_of_month):
    return day_of_month and date(2001, 5, day_of_month)


def make_albums(*releases):
    return [
        (pair, performer, "V", "Title", day(release_day), "Label", 1, change_no)
        for change_no, (pair, performer, release_day) in enumerate(releases)
    ]


def make_tracks(*recordings):
    return [
        {"pair": pair, "rec_date": day(recording_day)}
        for pair, recording_day in recordings
    ]


def test_handles_undated_duplicate_and_orphan_tracks_and_empty_albums(spark, tmp_path):
    albums = make_albums(
        ("early", "Ash", 1),
        ("a", "Elm", 3),
        ("a", "Ash", 10),
        ("twin", "Ash", 10),
        ("late", "Ash", 20),
        ("undated", "Oak", 5),
        ("invalid", None, 5),
        (None, "Ash", 5),
    )
    tracks = make_tracks(
        ("a", 10),
        ("a", 10),
        ("a", None),
        ("a", 11),
        ("late", 2),
        ("late", 21),
        ("undated", None),
    )
    orphan_tracks = make_tracks((None, 1), ("", 1), ("A", 1), ("invalid", 1))
    data_dir = write_all_tables(
        tmp_path, albums=albums * 2, tracks=tracks + orphan_tracks
    )
    result_df = album_track_recordings(spark, data_dir)
    counts = collect_sorted(result_df.drop("title", "rel_date"))
    assert counts == [
        ("a", 4, 3),
        ("early", 0, 0),
        ("late", 2, 4),
        ("twin", 0, 3),
        ("undated", 1, 0),
    ]
    assert_matches_sql(result_df, ALBUM_TRACK_RECORDINGS, data_dir)


def test_track_album_join_uses_single_shuffle_and_hash_join(
    spark, as_if_large, tmp_path
):
    data_dir = write_selected_tables(
        tmp_path, albums=make_albums(("a", "Ash", 2)), tracks=make_tracks(("a", 1))
    )
    plan = get_executed_plan(album_track_recordings(spark, data_dir))
    assert not re.search(r"hashpartitioning\(pair#\d+, rec_date", plan)
    assert re.search(r"ShuffledHashJoin \[pair", plan)


def test_hot_album_and_release_date_keys_use_skew_joins(spark, as_if_large, tmp_path):
    range_df = spark.range(60_000, numPartitions=8)
    skewed_key = "string(IF(id % 3 = 0, 0, id))"
    range_df.selectExpr(
        "string(id) AS pair",
        f"{skewed_key} AS performer",
        "'V' AS format",
        "sha1(string(id)) AS title",
        "DATE '2000-01-01' AS rel_date",
        "'Label' AS publisher",
        "1L AS manager",
        "id AS change_no",
    ).write.parquet(table_path(str(tmp_path), "albums"))
    tracks_df = range_df.selectExpr(
        f"{skewed_key} AS pair", "DATE '1900-01-01' + int(id) AS rec_date"
    )
    tracks_df.write.parquet(table_path(str(tmp_path), "tracks"))
    plan = get_executed_plan(album_track_recordings(spark, str(tmp_path)))
    assert "ShuffledHashJoin(skew=true)" in plan and "SortMergeJoin(skew=true)" in plan
