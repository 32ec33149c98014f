"""Tests for the join, ranking, interval, timeline and wildcard operators against brute-force Python results."""

import itertools
import math
import random
import re
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit

from polyloom.operators import joins, ranking
from polyloom.operators.intervals import (
    join_active_spans,
    merge_spans,
    find_overlapping_pairs,
)
from polyloom.operators.shares import with_group_totals
from polyloom.operators.timelines import with_previous_date, sum_as_of
from polyloom.operators.wildcards import DIRECT_PATTERNS, anti_join_on_pattern
from tests.support import make_df, sort_rows, collect_sorted

pytestmark = pytest.mark.usefixtures("as_if_large")


def random_day(rng):
    return (
        None
        if rng.random() < 0.15
        else date(1969, 10, 1) + timedelta(days=9 * rng.randrange(25))
    )


def random_key(rng):
    return rng.choice(["hot", "hot", "cold", None])


def test_null_join_keys_match_only_when_nulls_match_is_set(spark):
    left_df = make_df(spark, "k string, v int", [("a", 1), ("b", 2), (None, 3)])
    right_df = make_df(spark, "k string", [("a",), ("a",), (None,)])
    assert collect_sorted(joins.skew_join(left_df, right_df, ["k"])) == [
        ("a", 1),
        ("a", 1),
    ]
    assert collect_sorted(
        joins.skew_join(left_df, right_df, ["k"], nulls_match=True)
    ) == [(None, 3), ("a", 1), ("a", 1)]
    assert collect_sorted(joins.semi_join(left_df, right_df, ["k"])) == [("a", 1)]
    assert collect_sorted(joins.anti_join(left_df, right_df, ["k"])) == [
        (None, 3),
        ("b", 2),
    ]
    assert collect_sorted(joins.mark_join(left_df, right_df, ["k"], "m"), "v", "m") == [
        (1, True),
        (2, False),
        (3, False),
    ]


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="int on the left and bigint on the right"):
        joins.skew_join(
            make_df(spark, "k int", []), make_df(spark, "k bigint", []), ["k"]
        )


def test_unpivot_keys_deduplicates_values_within_row(spark):
    df = make_df(
        spark,
        "id int, a string, b string",
        [(1, "x", "x"), (2, "x", None), (3, "x", "y")],
    )
    unpivoted_df = joins.unpivot_keys(df, ["a", "b"], "k")
    assert collect_sorted(unpivoted_df, "id", "k") == [
        (1, "x"),
        (2, "x"),
        (3, "x"),
        (3, "y"),
    ]


def test_top_with_ties_keeps_ties_only_on_full_sort_key(spark):
    df = make_df(spark, "id int, score int", list(enumerate([9, 8, 8, 7, None])))
    top_by_score_df = ranking.top_with_ties(df, 2, {"score": "desc"})
    assert collect_sorted(top_by_score_df, "id", "place") == [(0, 1), (1, 2), (2, 2)]
    assert collect_sorted(
        ranking.top_with_ties(df, 2, {"score": "desc", "id": "asc"}), "id"
    ) == [(0,), (1,)]
    assert collect_sorted(
        ranking.top_with_ties(df, 9, {"score": "desc"}), "id", "place"
    )[-1] == (4, 5)


def test_top_with_ties_per_group(spark):
    rng = random.Random(1)
    rows = [(random_key(rng), rng.randrange(30)) for _ in range(120)]
    ranked_rows = [
        (k, v, 1 + sum(k == k2 and v2 > v for k2, v2 in rows)) for k, v in rows
    ]
    result = ranking.top_with_ties(
        make_df(spark, "k string, v int", rows), 4, {"v": "desc"}, within=["k"]
    )
    assert collect_sorted(result) == sort_rows(
        row for row in ranked_rows if row[2] <= 4
    )


def test_pagination_splits_sorted_rows_into_pages(spark):
    values = random.Random(2).sample(range(10_000), 500)
    df = make_df(spark, "v int", [(value,) for value in values])
    expected = [
        (n // 7 * 7, n % 7 + 1, value) for n, value in enumerate(sorted(values))
    ]
    assert collect_sorted(ranking.paginate(df, ["v"], 7)) == expected
    assert (
        collect_sorted(ranking.get_pages_at_offsets(df, ["v"], 7, [7, 497, 700]))
        == expected[7:14] + expected[497:]
    )


@pytest.mark.parametrize("count", [1, 5, 400])
def test_split_points_are_exact_quantiles(spark, count):
    rng = random.Random(count)
    keys = sorted(
        rng.choice(["m", f"{rng.randrange(999)}", f"z{rng.randrange(99)}"])
        for _ in range(count)
    )
    df = make_df(spark, "k string", [(key,) for key in [*keys, None]])
    expected = [(i, keys[math.ceil(i * count / 8) - 1]) for i in range(1, 8)]
    assert collect_sorted(ranking.compute_split_points(df, "k", 8)) == expected


def test_sort_and_repeat_returns_sorted_rows(spark):
    counts = {"c": 1, "a": 1025, "d": 2048, "b": 1024}
    result = ranking.sort_and_repeat(
        make_df(spark, "k string, n bigint", list(counts.items())), ["k"], "n"
    )
    assert [row.k for row in result.collect()] == sorted(Counter(counts).elements())


@pytest.mark.parametrize("bucket_days", [1, 30, 365])
def test_join_active_spans(spark, bucket_days):
    rng = random.Random(3)
    events = [(random_key(rng), random_day(rng)) for _ in range(40)]
    spans = [(random_key(rng), random_day(rng), random_day(rng)) for _ in range(40)]
    expected = [
        (key, day, start, end)
        for (key, day), (span_key, start, end) in itertools.product(events, spans)
        if key
        and key == span_key
        and day
        and start
        and start <= day < (end or date.max)
    ]
    input_dfs = make_df(spark, "k string, day date", events), make_df(
        spark, "k string, s date, e date", spans
    )
    result = join_active_spans(
        *input_dfs, ["k"], at="day", start="s", end="e", bucket_days=bucket_days
    )
    assert collect_sorted(result) == sort_rows(expected)


@pytest.mark.parametrize("bucket_days", [1, 30, 365])
def test_find_overlapping_pairs(spark, bucket_days):
    def starts_on_or_before(start, end):
        return end is None or (start is not None and start <= end)

    rng = random.Random(4)
    members = ["a", "b", "c", None]
    spans = [
        (random_key(rng), rng.choice(members), random_day(rng), random_day(rng))
        for _ in range(60)
    ]
    spans += spans[:20]
    expected = Counter(
        (*left, *right[1:])
        for left, right in itertools.product(
            [span for span in spans if span[0] and span[1]], repeat=2
        )
        if left[0] == right[0] and left[1] < right[1]
        if starts_on_or_before(right[2], left[3])
        and starts_on_or_before(left[2], right[3])
    )
    df = make_df(spark, "k string, m string, s date, e date", spans)
    pairs_df = find_overlapping_pairs(
        df, ["k"], member="m", start="s", end="e", bucket_days=bucket_days
    )
    assert collect_sorted(pairs_df, "k", "one.*", "two.*", "copies") == sort_rows(
        (*p, n) for p, n in expected.items()
    )


def test_merge_spans_merges_adjacent_spans_and_ignores_empty_spans(spark):
    def make_spans(*periods):
        return [
            ("k", *[day and date(2020, 1, day) for day in period]) for period in periods
        ]

    spans = make_spans(
        (1, 3),
        (3, 5),
        (2, 4),
        (2, 4),
        (6, 6),
        (9, 7),
        (None, 8),
        (10, 11),
        (12, None),
        (13, 14),
    )
    merged_df = merge_spans(
        make_df(spark, "k string, s date, e date", spans), ["k"], start="s", end="e"
    )
    assert collect_sorted(merged_df) == make_spans((1, 5), (10, 11), (12, None))


def test_with_previous_date(spark):
    rng = random.Random(5)
    rows = [(row_id, random_key(rng), random_day(rng)) for row_id in range(80)]

    def get_previous_date(row_id, key, day):
        earlier_dates = [
            d
            for n, k, d in rows
            if key and day and d and k == key and (d, n) < (day, row_id)
        ]
        return max(earlier_dates, default=None)

    df = make_df(spark, "id int, k string, d date", rows)
    result = with_previous_date(df, ["k"], day="d", row_id="id", name="p")
    assert collect_sorted(result) == [(*row, get_previous_date(*row)) for row in rows]


def test_sum_as_of_includes_same_day_events(spark):
    rng = random.Random(6)
    rows = [(random_key(rng), random_day(rng)) for _ in range(40)]
    events = [
        (random_key(rng), random_day(rng), rng.randrange(-5, 9)) for _ in range(80)
    ]

    def get_running_totals(key, day):
        amounts = [
            amount
            for k, d, amount in events
            if key and day and d and k == key and d <= day
        ]
        return len(amounts), sum(amounts)

    input_dfs = make_df(spark, "k string, d date", rows), make_df(
        spark, "k string, at date, v int", events
    )
    result = sum_as_of(
        *input_dfs,
        ["k"],
        day="d",
        event_day="at",
        amounts={"n": lit(1), "total": col("v")},
    )
    assert collect_sorted(result) == sort_rows(
        (*row, *get_running_totals(*row)) for row in rows
    )


def test_group_totals_treat_null_as_a_group(spark):
    df = make_df(
        spark,
        "a string, b string, n int",
        [("x", "p", 1), ("x", None, 2), (None, None, 4)],
    )
    groups = {"per_a": ["a"], "per_b": ["b"]}
    assert collect_sorted(with_group_totals(df, groups), "n", *groups) == [
        (1, 2, 1),
        (2, 2, 2),
        (4, 1, 2),
    ]
    assert collect_sorted(with_group_totals(df, groups, weight="n"), "n", *groups) == [
        (1, 3, 1),
        (2, 3, 6),
        (4, 4, 6),
    ]


def test_wildcard_matching_is_consistent_for_few_and_many_patterns(spark):
    rng = random.Random(7)
    texts = [
        "".join(rng.choices("abcd\\.\n😀", k=rng.randrange(24))) for _ in range(150)
    ]

    def make_pattern(text):
        substring = text[rng.randrange(4) :][: rng.randrange(4, 18)]
        return "".join(
            rng.choices([char, "_", "%", "z"], [30, 3, 2, 1])[0] for char in substring
        )

    def search_pattern(pattern, text):
        wildcard_to_regex = {"%": ".*", "_": "."}
        return re.search(
            "".join(wildcard_to_regex.get(c, re.escape(c)) for c in pattern),
            text,
            re.DOTALL,
        )

    pattern_pool = [make_pattern(text) for text in texts[:90] if len(text) > 8]
    assert len(set(pattern_pool)) > DIRECT_PATTERNS
    patterns = {
        "many": [*pattern_pool, "_" * 23],
        "few": pattern_pool[:5],
        "empty": [*pattern_pool, ""],
        "none": [],
    }
    texts_df = make_df(
        spark, "k string, t string", list(itertools.product(patterns, texts))
    )
    patterns_df = make_df(
        spark,
        "k string, p string",
        [(k, p) for k in patterns for p in [*patterns[k], None]],
    )

    result = anti_join_on_pattern(
        texts_df, patterns_df, ["k"], text=col("t"), pattern=col("p")
    )
    expected = [
        (k, t)
        for k in patterns
        for t in texts
        if not any(search_pattern(p, t) for p in patterns[k])
    ]
    assert collect_sorted(result) == sort_rows(expected)
