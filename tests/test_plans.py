"""Tests for the query plan properties that the jobs rely on to handle large, skewed data."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from polyloom.jobs.concerts.business import album_only_managers
from polyloom.jobs.registry import get_all_queries
from polyloom.jobs.warehouse.staging import stage_albums
from polyloom.jobs.warehouse.views import publish_view
from polyloom.operators import wildcards
from polyloom.operators.candidates import Blocks
from polyloom.operators.fuzzy import close_pairs
from polyloom.operators.intervals import find_overlapping_pairs
from polyloom.operators.joins import skew_join
from polyloom.operators.patterns import Graph, optional
from polyloom.operators.ranking import top_n_per_group
from polyloom.operators.wildcards import anti_join_on_pattern
from polyloom.plans.scratch import create_scratch_database
from tests.support import data_dir, get_executed_plan, make_df, measure_max_output_rows

SKEWED_KEY_EXPR = "IF(id % 3 = 0, 0, id % 997)"


def get_query_plan(spark, name):
    return get_executed_plan(get_all_queries()[name](spark, data_dir("sf0.001")))


@pytest.mark.parametrize(
    "name",
    [
        "album_track_recordings",
        "overlapping_band_roles",
        "non_promotional_tours",
        "concert_lineups",
        "performers_younger_than_audience",
        "top_songwriters",
        "top_loyal_clients",
        "frequent_songs",
        "resource_authors_languages",
        "ask_smaller_population",
        "laureate_first_match",
    ],
)
def test_plan_has_no_nested_loop_forced_broadcast_or_python_udf(
    spark, as_if_large, name
):
    assert not re.findall(
        "NestedLoop|Cartesian|Broadcast|Python|Pandas", get_query_plan(spark, name)
    )


def test_skew_join_splits_hot_key_unlike_plain_join(spark, as_if_large):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        f"{SKEWED_KEY_EXPR} AS key", "sha1(string(id)) AS payload"
    )
    counts_df = df.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(df.join(counts_df, "key"))
    assert "skew=true" in get_executed_plan(
        skew_join(df, counts_df, ["key"]).groupBy("key").agg(F.max("payload"))
    )


def test_warehouse_splits_skewed_performer_publisher_and_manager_keys(
    spark, as_if_large
):
    albums_df = spark.range(60_000).selectExpr(
        "left(sha1(string(id)), 15) AS pair",
        f"string({SKEWED_KEY_EXPR}) AS performer",
        "'V' AS format",
        "sha1(string(-id)) AS title",
        "DATE '2000-01-01' AS rel_date",
        f"string({SKEWED_KEY_EXPR}) AS publisher",
        f"{SKEWED_KEY_EXPR} AS manager",
        "id AS change_no",
    )
    database = create_scratch_database(spark, "warehouse")
    stage_albums(database, albums_df)
    publish_view(database, "album_release_context")
    assert (
        get_executed_plan(database.read("album_release_context")).count("skew=true")
        == 3
    )


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).selectExpr(
        "id", f"{SKEWED_KEY_EXPR} AS key"
    )
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(top_n_per_group(df, 3, ["key"], ["id"])),
    )
    assert "TakeOrderedAndProject" in get_executed_plan(
        top_n_per_group(df, 3, [], ["key", "id"])
    )


def test_blocking_avoids_pair_explosion_on_identical_names(spark):
    people_df = spark.range(20_000).selectExpr(
        "id", "'Ana Rey' AS name", "string(DATE '1900-01-01' + int(id)) AS birth_date"
    )
    input_dfs = people_df.withColumnRenamed(
        "id", "record"
    ), people_df.withColumnRenamed("id", "entity")
    candidates_df = Blocks.of(*input_dfs).graded()
    candidate_count, correct_count = candidates_df.selectExpr(
        "count(*)", "count_if(record = entity AND score = 100)"
    ).first()
    assert candidate_count <= 5 * 20_000 and correct_count == 20_000


def test_exploded_signatures_are_never_broadcast(spark):
    texts_df = spark.range(10).selectExpr("string(id) AS probe")
    plan = get_executed_plan(close_pairs(texts_df, texts_df.toDF("target"), 2))
    # Only the materialized table of shared signatures, whose size Spark knows, is on the right side of a semi join.
    assert all(
        "LeftSemi, BuildRight" in join
        for join in re.findall("BroadcastHashJoin.*", plan)
    )
    assert re.search("SortMergeJoin.* Inner", plan)


def test_predicate_pushdown_and_column_pruning(spark):
    assert re.search(
        r"PushedFilters: \[[^\]]*EqualTo\(p,",
        get_query_plan(spark, "products_of_author"),
    )
    plan = get_query_plan(spark, "busy_municipalities")
    assert "GreaterThanOrEqual(concert_date,2010-01-01)" in plan
    assert "ReadSchema: struct<concert_date:date,municipality:string>" in plan


def test_skewed_subject_in_optional_group_is_split(spark, as_if_large):
    triples_df = spark.range(60_000, numPartitions=8).selectExpr(
        f"string(IF(id < 2000, id, {SKEWED_KEY_EXPR})) AS s",
        "IF(id < 2000, 'type', 'label') AS p",
        "sha1(string(id)) AS o",
        "'literal' AS o_kind",
        "'' AS o_lang",
        "'' AS o_datatype",
    )
    solutions_df = Graph(triples_df).match(
        ("?s", "type", "?type"), optional(("?s", "label", "?label"))
    )
    assert "skew=true" in get_executed_plan(solutions_df)
    assert solutions_df.count() == 58_000 + 2000 - 997


@pytest.mark.parametrize(
    "member", ["id DIV 33", "0"], ids=["many members", "one member"]
)
def test_non_overlapping_spans_avoid_row_explosion(spark, member):
    date_expr = "DATE '1900-01-01' + int(id)"
    spans_df = spark.range(500 * 33).selectExpr(
        "'band' AS k", f"{member} AS m", f"{date_expr} AS s", f"{date_expr} AS e"
    )
    assert (
        measure_max_output_rows(
            find_overlapping_pairs(spans_df, ["k"], member="m", start="s", end="e")
        )
        <= 500 * 33
    )


def test_close_pairs_avoids_all_pairs_comparison_on_long_shared_surname(spark):
    rng = random.Random(0)
    names = [
        ("".join(rng.choices(string.ascii_lowercase, k=5)) + " featherstonehaugh",)
        for _ in range(6000)
    ]
    pairs_df = close_pairs(
        make_df(spark, "probe string", names[:3000]),
        make_df(spark, "target string", names[3000:]),
        2,
    )
    assert measure_max_output_rows(pairs_df) < 3000 * 3000 / 8


def test_patterns_with_common_prefix_are_compared_only_to_matching_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(wildcards, "_occurs_in", lambda text, pattern: lit(True))
    title_expr = "printf('GREATEST%sHITS V.%03d', IF(id < 500, ' ', '_'), id) AS p"
    titles_df = spark.range(1000).selectExpr("'k' AS k", title_expr)
    tours_df = spark.range(2000).selectExpr(
        "'k' AS k", "printf('GREATEST HITS V.%03x TOUR', id) AS t"
    )
    never_compared_df = anti_join_on_pattern(
        tours_df, titles_df, ["k"], text=col("t"), pattern=col("p")
    )
    assert never_compared_df.count() == sum(not f"{n:x}".isdigit() for n in range(2000))


def test_managers_sharing_skewed_mobile_number_do_not_fan_out_albums(spark):
    managers = [
        {"kind": "manager", "name": str(n), "mobile": mobile}
        for n in range(1, 301)
        for mobile in (0, n)
    ]
    albums_df = spark.range(3000).selectExpr(
        "IF(id > 300, 0, id) AS manager", "'p' AS performer", "string(id) AS pair"
    )
    result = album_only_managers(
        make_df(spark, "parties", managers), albums_df, make_df(spark, "concerts", [])
    )
    assert measure_max_output_rows(result) <= 2 * 3000
    assert {row[1:3] for row in result.collect()} == {(1, 2701)}
