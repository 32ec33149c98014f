"""Band membership over time."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    unix_date,
)

from polyloom.functions.dates import active_at, days_to_years
from polyloom.functions.text import join_sorted
from polyloom.jobs.audience.profile import compute_attendance_ages
from polyloom.operators.components import connected_components
from polyloom.operators.intervals import (
    join_active_spans,
    merge_spans,
    find_overlapping_pairs,
)
from polyloom.operators.joins import skew_join
from polyloom.operators.ranking import sort_and_repeat
from polyloom.operators.timelines import sum_as_of
from polyloom.sources.tables import select_parties_by_kind


def find_bands_without_active_members(
    parties: DataFrame, involvement: DataFrame, day: date | None = None
) -> DataFrame:
    """Return performers that have membership records but none active on ``day`` (default: now)."""
    is_active = active_at(
        col("start_d"), col("end_d"), None if day is None else lit(day)
    )
    active_counts = involvement.groupBy(col("band").alias("performer")).agg(
        count_if(is_active).alias("active")
    )
    performers = select_parties_by_kind(parties, "performer")
    return performers.join(
        active_counts.where("active = 0"), "performer", "left_semi"
    ).orderBy("performer")


def find_overlapping_roles(involvement: DataFrame) -> DataFrame:
    """Return all pairs of overlapping membership periods in which two musicians held the same role in a band."""
    pairs = find_overlapping_pairs(
        involvement, ["band", "role"], member="musician", start="start_d", end="end_d"
    )
    flattened = pairs.select("band", "role", "one.*", "two.*", "copies").toDF(
        "band",
        "role",
        "musician_1",
        "start_1",
        "end_1",
        "musician_2",
        "start_2",
        "end_2",
        "copies",
    )
    return sort_and_repeat(
        flattened, ["band", "role", "musician_1", "musician_2"], "copies"
    )


def build_lineups(concerts: DataFrame, involvement: DataFrame) -> DataFrame:
    """Return the count and sorted list of active band members for each concert.

    Each musician's membership periods are merged first, so the join yields exactly one row per member per concert.
    """
    concert_key = ["performer", "concert_date"]
    distinct_concerts = (
        concerts.where("performer IS NOT NULL AND concert_date IS NOT NULL")
        .select(*concert_key)
        .distinct()
    )
    memberships = involvement.where("musician IS NOT NULL").withColumnRenamed(
        "band", "performer"
    )
    merged_spans = merge_spans(
        memberships, ["performer", "musician"], start="start_d", end="end_d"
    )
    active_members = join_active_spans(
        distinct_concerts,
        merged_spans,
        ["performer"],
        at="concert_date",
        start="start_d",
        end="end_d",
        bucket_days=91,
    )
    member_list = join_sorted(collect_list("musician"))
    by_concert = active_members.unionByName(
        distinct_concerts, allowMissingColumns=True
    ).groupBy(*concert_key)
    return by_concert.agg(
        count("musician").alias("member_count"), member_list.alias("members")
    )


def _sum_over_concerts(value: Column) -> Column:
    """Sum ``value`` weighted by each day's concert ``count``, using decimals as the products can overflow 64 bits."""
    return F.sum(col("count").cast("decimal(19,0)") * value).cast("double")


def compute_mean_band_ages(
    parties: DataFrame, concerts: DataFrame, involvement: DataFrame
) -> DataFrame:
    """Compute ``band_age`` per performer: the mean member age over all (concert, active membership) pairs.

    The pairs are never materialized. The total age on a date equals the member count times that date minus the
    sum of the birthdates. The count and the sum are running totals that change when a membership starts or ends.
    """
    musicians = select_parties_by_kind(parties, "musician", "birthdate").dropna()
    valid_memberships = involvement.where(
        active_at(col("start_d"), col("end_d"), col("start_d"))
    )
    membership_events = skew_join(
        valid_memberships, musicians, ["musician"]
    ).selectExpr(
        "band AS performer",
        "birthdate",
        "stack(2, start_d, 1, end_d, -1) AS (day, change)",
    )
    running_totals = sum_as_of(
        concerts.groupBy("performer", "concert_date").count(),
        membership_events,
        ["performer"],
        day="concert_date",
        event_day="day",
        amounts={
            "heads": col("change"),
            "birthdays": col("change") * unix_date("birthdate"),
        },
    )
    total_age_days = col("heads") * unix_date("concert_date") - col("birthdays")
    mean_age = days_to_years(
        _sum_over_concerts(total_age_days) / _sum_over_concerts(col("heads"))
    )
    return (
        running_totals.where("heads > 0")
        .groupBy("performer")
        .agg(mean_age.alias("band_age"))
    )


def find_bands_younger_than_audience(
    parties: DataFrame,
    concerts: DataFrame,
    involvement: DataFrame,
    attendances: DataFrame,
) -> DataFrame:
    """Return performers whose mean member age at their concerts is below their mean audience age."""
    mean_age = days_to_years(avg("age_days")).alias("audience_age")
    return (
        select_parties_by_kind(parties, "performer", "nationality")
        .join(compute_mean_band_ages(parties, concerts, involvement), "performer")
        .join(
            compute_attendance_ages(attendances, parties)
            .groupBy("performer")
            .agg(mean_age),
            "performer",
        )
        .where("band_age < audience_age")
        .orderBy("performer")
    )


def find_band_networks(involvement: DataFrame) -> DataFrame:
    """Return each band's network (its connected component via shared musicians) with band and musician counts.

    Each of a musician's bands gets a single edge to the one that sorts first, which yields the same components
    as adding an edge for every pair.
    """
    memberships = involvement.where(col("band").isNotNull()).select("band", "musician")
    first_bands = (
        memberships.dropna().groupBy("musician").agg(F.min("band").alias("node"))
    )
    edges = skew_join(memberships, first_bands, ["musician"], "left")
    components = connected_components(
        edges.selectExpr("band AS src", "coalesce(node, band) AS dst")
    )

    musician_counts = (
        components.join(first_bands.groupBy("node").count(), "node")
        .groupBy("component")
        .sum("count")
    )
    return skew_join(components, musician_counts, ["component"], "left").select(
        col("node").alias("band"),
        col("component").alias("network"),
        col("size").alias("band_count"),
        coalesce("sum(count)", lit(0)).alias("musician_count"),
    )
