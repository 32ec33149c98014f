"""Reports on venues, studios, managers and tours."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    count,
    lit,
    struct,
    upper,
    when,
)

from polyloom.functions.dates import in_period, whole_months_between
from polyloom.functions.numbers import percent
from polyloom.functions.text import contains_any, equals_ignoring_case, join_parts
from polyloom.operators.audits import summarize_foreign_keys
from polyloom.operators.constraints import ForeignKey
from polyloom.operators.groups import latest_by
from polyloom.operators.joins import anti_join, skew_join, unpivot_keys
from polyloom.operators.shares import with_group_totals
from polyloom.operators.timelines import with_previous_date
from polyloom.operators.wildcards import anti_join_on_pattern
from polyloom.plans.scratch import materialize
from polyloom.sources.tables import select_parties_by_kind

PARTY_KINDS = ("client", "musician", "performer", "manager", "studio")
CONCERT_KEY = ["performer", "concert_date"]

# A parent table named after a party kind refers to ``parties`` filtered to that kind.
FOREIGN_KEYS = [
    ForeignKey("albums", ["performer"], "performer", ["performer"]),
    ForeignKey("albums", ["manager"], "manager", ["mobile"]),
    ForeignKey("concerts", ["performer"], "performer", ["performer"]),
    ForeignKey("concerts", ["manager"], "manager", ["mobile"]),
    ForeignKey("involvement", ["band"], "performer", ["performer"]),
    ForeignKey("involvement", ["musician"], "musician", ["musician"]),
    ForeignKey("tracks", ["studio"], "studio", ["studio"]),
    ForeignKey("tracks", ["pair"], "albums", ["pair"]),
    ForeignKey("attendances", ["client"], "client", ["client"]),
    ForeignKey("attendances", CONCERT_KEY, "concerts", CONCERT_KEY, label="concert"),
]


def busy_municipalities(
    concerts: DataFrame, start: date, end: date, threshold: int
) -> DataFrame:
    """Return municipalities with more than ``threshold`` concerts in the date range ``[start, end)``."""
    return (
        concerts.where(
            in_period(F.col("concert_date"), start, end)
            & F.col("municipality").isNotNull()
        )
        .groupBy("municipality")
        .agg(count("*").alias("concert_count"))
        .where(F.col("concert_count") > threshold)
        .orderBy("municipality")
    )


def find_studios_by_address(parties: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return the names of studios whose address contains any keyword, ignoring case."""
    studios = select_parties_by_kind(parties, "studio", "address").where(
        contains_any("address", keywords)
    )
    return studios.select(F.col("studio").alias("name")).orderBy("name")


def count_studio_albums(
    albums: DataFrame, tracks: DataFrame, studio: str, album_format: str
) -> DataFrame:
    """Count albums in ``album_format`` with a track recorded at ``studio`` as ``num_albums``, ignoring case."""
    format_albums = (
        albums.where(equals_ignoring_case("format", album_format))
        .select("pair")
        .distinct()
    )
    studio_albums = (
        tracks.where(equals_ignoring_case("studio", studio)).select("pair").distinct()
    )
    return format_albums.join(studio_albums, "pair", "left_semi").agg(
        count("*").alias("num_albums")
    )


def album_only_managers(
    parties: DataFrame, albums: DataFrame, concerts: DataFrame
) -> DataFrame:
    """Return managers with albums but no concerts or tours, merging managers who have the same full name.

    Many names can share one mobile number (a hot key), so performers and albums are counted once per number.
    Each name starts from the counts of its primary number, the one with the highest total, and adds only the
    items from its other numbers that the primary number does not have.
    """
    name_cols = ["name", "f_name", "surname"]
    count_cols = ["num_performers", "num_albums"]
    concert_managers = unpivot_keys(concerts, ["manager", "tour_manager"], "mobile")
    managed_albums = anti_join(
        albums.selectExpr("manager AS mobile", "performer", "pair"),
        concert_managers,
        ["mobile"],
    )
    items = managed_albums.toDF("mobile", *count_cols).unpivot(
        "mobile", count_cols, "counted_as", "item"
    )
    items = materialize(items.distinct(), "managed")
    count_exprs = [
        count(when(F.col("counted_as") == col, F.col("item"))).alias(col)
        for col in count_cols
    ]

    managers = select_parties_by_kind(parties, "manager", "mobile", *name_cols).select(
        "mobile", struct(*name_cols).alias("who")
    )
    mobile_counts = skew_join(
        managers, items.groupBy("mobile").agg(*count_exprs), ["mobile"]
    )
    primary_counts = latest_by(
        mobile_counts,
        ["who"],
        struct(F.col("num_performers") + F.col("num_albums"), "mobile"),
    )
    with_primary = skew_join(
        managers.distinct(), primary_counts.selectExpr("who", "mobile AS main"), ["who"]
    )
    secondary_items = (
        skew_join(with_primary.where("mobile <> main"), items, ["mobile"])
        .drop("mobile")
        .distinct()
    )
    uncounted_items = anti_join(
        secondary_items,
        items.withColumnRenamed("mobile", "main"),
        ["main", "counted_as", "item"],
    )
    return (
        primary_counts.drop("mobile")
        .unionByName(uncounted_items.groupBy("who").agg(*count_exprs))
        .groupBy("who")
        .agg(*[F.sum(col).alias(col) for col in count_cols])
        .select(
            join_parts(" ", *[f"who.{col}" for col in name_cols]).alias("full_name"),
            *count_cols,
        )
        .withColumns({"num_tours": lit(0), "num_concerts": lit(0)})
        .orderBy("full_name")
    )


def non_promotional_tours(concerts: DataFrame, albums: DataFrame) -> DataFrame:
    """Return tours whose name contains none of the performer's album titles, ignoring case.

    ``%`` and ``_`` in a title are wildcards, and a null title matches every tour name.
    """
    tours = (
        concerts.where(F.col("tour").isNotNull()).select("performer", "tour").distinct()
    )
    title_pattern = upper(coalesce("title", lit("")))
    unmatched = anti_join_on_pattern(
        tours, albums, ["performer"], text=upper("tour"), pattern=title_pattern
    )
    return unmatched.orderBy(asc_nulls_last("performer"), "tour")


def compute_tour_metrics(concerts: DataFrame) -> DataFrame:
    """Compute each tour's months since the performer's previous tour began and its share of their tour concerts.

    A tour is the set of dated concerts with the same performer and tour name, deduplicated by date.
    """
    tour_dates = (
        concerts.select("performer", "tour", "concert_date").dropna().distinct()
    )
    agg_exprs = [
        F.min("concert_date").alias("first_date"),
        count("*").alias("concerts"),
    ]
    tours = materialize(
        tour_dates.groupBy("performer", "tour").agg(*agg_exprs), "tours"
    )
    with_prev_tour = with_previous_date(
        tours, ["performer"], day="first_date", row_id="tour", name="prev_first_date"
    )
    return with_group_totals(
        with_prev_tour, {"performer_concerts": ["performer"]}, weight="concerts"
    ).withColumns(
        {
            "months_since_prev_tour": whole_months_between(
                "first_date", "prev_first_date"
            ),
            "pct_of_performer_concerts": percent(
                F.col("concerts"), F.col("performer_concerts")
            ),
        }
    )


def audit_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count checked rows, orphan rows and missing keys for each constraint in ``FOREIGN_KEYS``."""
    party_tables = {
        kind: select_parties_by_kind(tables["parties"], kind, "mobile")
        for kind in PARTY_KINDS
    }
    return summarize_foreign_keys({**tables, **party_tables}, FOREIGN_KEYS)
