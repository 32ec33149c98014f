"""Loyalty, reach and age metrics for concert audiences."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
    year,
)

from polyloom.functions.dates import days_to_years
from polyloom.operators.groups import single_value_or_null
from polyloom.operators.joins import skew_join
from polyloom.operators.ranking import top_with_ties
from polyloom.sources.tables import select_parties_by_kind

# 2 ** 13 registers give a standard error of about 1.1% and use at most 8 KB per sketch.
HLL_LG_CONFIG_K = 13
# A quantile's rank error can be one or two rows per QUANTILE_ACCURACY rows.
QUANTILE_ACCURACY = 1000


def compute_client_loyalty(attendances: DataFrame) -> DataFrame:
    """Return the only ``performer`` seen (null if not exactly one) and the number of ``visits`` per ``e_mail``.

    Tickets with a null client form one group. Supports both batch and streaming DataFrames.
    """
    return attendances.groupBy(col("client").alias("e_mail")).agg(
        single_value_or_null("performer").alias("performer"), count("*").alias("visits")
    )


def get_top_loyal_clients(attendances: DataFrame) -> DataFrame:
    """Return the clients with the most visits among those who saw exactly one performer, including ties."""
    loyal_clients = compute_client_loyalty(attendances).where(
        col("performer").isNotNull()
    )
    return (
        top_with_ties(loyal_clients, 1, {"visits": "desc"})
        .drop("place")
        .orderBy(asc_nulls_last("e_mail"))
    )


def count_performers_per_client(attendances: DataFrame) -> DataFrame:
    """Return exact distinct performer and concert counts per client, sorted by performer count descending.

    Pre-aggregating dates per performer gives both counts without the row expansion of two distinct aggregates.
    """
    date_counts = attendances.groupBy("client", "performer").agg(
        count_distinct("concert_date").alias("dates")
    )
    concert_count = when(col("performer").isNotNull(), col("dates")).otherwise(0)
    return (
        date_counts.groupBy("client")
        .agg(
            count("performer").alias("num_performers"),
            F.sum(concert_count).alias("num_concerts"),
        )
        .orderBy(desc("num_performers"), asc_nulls_last("client"))
    )


def estimate_reach(attendances: DataFrame) -> DataFrame:
    """Estimate distinct clients per performer, by year and overall (null year), using HyperLogLog sketches.

    Only sketches are shuffled, and the overall estimate merges the yearly sketches instead of rescanning tickets.
    """
    # Hash the client first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("client"), HLL_LG_CONFIG_K)
    return (
        attendances.dropna(subset=["client", "performer", "concert_date"])
        .groupBy("performer", year("concert_date").alias("year"))
        .agg(sketch.alias("clients"))
        .withColumn("concert_year", explode(array("year", lit(None))))
        .groupBy("performer", "concert_year")
        .agg(hll_sketch_estimate(hll_union_agg("clients")).alias("reach"))
    )


def compute_attendance_ages(attendances: DataFrame, parties: DataFrame) -> DataFrame:
    """Return ``performer`` and the client's ``age_days`` for every ticket where both are non-null."""
    tickets = attendances.select("client", "performer", "concert_date").dropna()
    joined_df = skew_join(
        tickets,
        select_parties_by_kind(parties, "client", "birthdate").dropna(),
        ["client"],
    )
    return joined_df.select(
        "performer", datediff("concert_date", "birthdate").alias("age_days")
    )


def compute_age_quantiles(
    attendances: DataFrame, parties: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``age_count`` and an approximate age quantile for each ``column: fraction`` entry, per performer."""
    quantile_days = percentile_approx(
        "age_days", list(quantiles.values()), QUANTILE_ACCURACY
    )
    quantile_cols = [
        days_to_years(quantile_days[index]).alias(name)
        for index, name in enumerate(quantiles)
    ]
    by_performer = compute_attendance_ages(attendances, parties).groupBy("performer")
    return by_performer.agg(count("*").alias("age_count"), *quantile_cols)
