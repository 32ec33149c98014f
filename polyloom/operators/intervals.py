"""Range joins on date intervals.

An equi-join with a range condition compares all pairs of rows within each key. These joins add a time bucket
to the join key, so only rows that are close in time are compared and a hot key is distributed across its
buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    struct,
    unix_date,
)

from polyloom.functions.dates import active_at
from polyloom.operators.joins import skew_join
from polyloom.plans.barriers import disable_broadcast
from polyloom.plans.scratch import materialize

DEFAULT_BUCKET_DAYS = 365
_OPEN_END_DAY = 2**31


def _to_epoch_day(date_col: str) -> Column:
    """Convert a date to days since the Unix epoch, mapping null to a value later than any date."""
    return coalesce(unix_date(col(date_col).cast("date")), lit(_OPEN_END_DAY))


def _assign_time_buckets(
    points_df: DataFrame,
    spans_df: DataFrame,
    keys: Sequence[str],
    at: str,
    start: str,
    end: str,
    bucket_days: int,
) -> tuple[DataFrame, DataFrame]:
    """Assign each point a ``_bucket``, and replicate each span across the buckets it overlaps.

    Spans are replicated only to buckets that contain a point for their key, so open-ended spans need no cutoff date.
    """

    def to_bucket(date_col: str) -> Column:
        return floor(_to_epoch_day(date_col) / bucket_days)

    points_df = points_df.withColumn("_bucket", to_bucket(at))
    buckets_df = points_df.select(*keys, "_bucket").distinct()
    overlaps_bucket = col("_bucket").between(to_bucket(start), to_bucket(end))
    return points_df, disable_broadcast(
        skew_join(spans_df, buckets_df, keys, residual=overlaps_bucket)
    )


def merge_spans(
    spans_df: DataFrame, keys: Sequence[str], *, start: str, end: str
) -> DataFrame:
    """Merge overlapping and adjacent spans for each key. A null end means the span is open-ended.

    Starts and ends are first aggregated to a net change per day, so a window partition has at most one row per day.
    """
    non_empty_df = spans_df.where(active_at(col(start), col(end), col(start)))
    deltas_df = non_empty_df.select(
        *keys, expr(f"stack(2, `{start}`, 1, `{end}`, -1) AS (_day, _change)")
    )
    daily_df = (
        deltas_df.where("_day IS NOT NULL")
        .groupBy(*keys, "_day")
        .agg(F.sum("_change").alias("_change"))
    )

    day_window = Window.partitionBy(*keys).orderBy("_day")
    active_counts_df = daily_df.withColumn("_active", F.sum("_change").over(day_window))
    transitions_df = active_counts_df.where("(_active > 0) <> (_active - _change > 0)")
    periods_df = transitions_df.withColumn(end, lead("_day").over(day_window))
    return periods_df.where("_active > 0").select(*keys, col("_day").alias(start), end)


def join_active_spans(
    events_df: DataFrame,
    spans_df: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    start: str,
    end: str,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """Join each event to the spans with the same key that have started and not yet ended at the event time.

    The inputs must not share column names other than the keys. Set ``bucket_days`` close to the length
    of a typical span.
    """
    events_df, spans_df = _assign_time_buckets(
        events_df, spans_df, keys, at, start, end, bucket_days
    )
    is_active = active_at(col(start), col(end), col(at))
    return skew_join(events_df, spans_df, [*keys, "_bucket"], residual=is_active).drop(
        "_bucket"
    )


def _expand_overlap_candidates(
    later_df: DataFrame, earlier_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pair each later span with every other ``_member`` whose overall date range in that bucket contains its start."""
    range_aggs = F.min(_to_epoch_day("earlier.start")).alias("_from"), F.max(
        _to_epoch_day("earlier.end")
    ).alias("_to")
    member_ranges_df = earlier_df.groupBy(*keys, "_bucket", "_member").agg(*range_aggs)
    starts_in_range = _to_epoch_day("later.start").between(col("_from"), col("_to"))
    is_candidate = starts_in_range & (col("_member") != col("later.member"))
    return skew_join(
        later_df,
        disable_broadcast(member_ranges_df),
        [*keys, "_bucket"],
        residual=is_candidate,
    ).drop("_from", "_to")


def find_overlapping_pairs(
    spans_df: DataFrame,
    keys: Sequence[str],
    *,
    member: str,
    start: str,
    end: str,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """Find pairs of date spans with the same key and different members that overlap by at least one day.

    Returns the keys, the structs ``one`` and ``two`` (``member``, ``start``, ``end``) with the smaller
    member in ``one``, and ``copies``, the number of input row pairs with these values. Both bounds are
    inclusive, a null end is open-ended, and a span with a null start overlaps only open-ended spans.

    When two spans overlap, the later start falls within the other span, so joining on start dates finds each
    pair exactly once. Each start is joined first to the other members whose date range contains it and then
    to their spans, so spans of the same member are never compared with each other.
    """
    counts_df = (
        spans_df.dropna(subset=[*keys, member])
        .groupBy(*keys, member, start, end)
        .count()
    )
    renamed_df = counts_df.toDF(*keys, "member", "start", "end", "copies")
    structs_df = materialize(
        renamed_df.select(
            *keys, struct("member", "start", "end", "copies").alias("span")
        ),
        "spans",
    )
    join_inputs = structs_df.toDF(*keys, "later"), structs_df.select(
        "*", "span.member"
    ).toDF(*keys, "earlier", "_member")
    later_df, earlier_df = _assign_time_buckets(
        *join_inputs, keys, "later.start", "earlier.start", "earlier.end", bucket_days
    )

    def sort_key(side: str) -> Column:
        return struct(
            _to_epoch_day(f"{side}.start").alias("day"),
            col(f"{side}.member").alias("member"),
        )

    overlaps = (
        (sort_key("earlier") < sort_key("later"))
        & (_to_epoch_day("later.start") <= _to_epoch_day("earlier.end"))
        & (_to_epoch_day("earlier.start") <= _to_epoch_day("later.end"))
    )
    return skew_join(
        _expand_overlap_candidates(later_df, earlier_df, keys),
        earlier_df,
        [*keys, "_bucket", "_member"],
        residual=overlaps,
    ).select(
        *keys,
        least("earlier", "later").dropFields("copies").alias("one"),
        greatest("earlier", "later").dropFields("copies").alias("two"),
        (col("earlier.copies") * col("later.copies")).alias("copies"),
    )
