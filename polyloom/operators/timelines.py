"""Per-key lag and as-of aggregations over dates.

Windows run over one row per key and day, never over the input rows, so the size of a window partition is
bounded by the number of distinct dates regardless of key skew.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, when

from polyloom.operators.joins import skew_join


def with_previous_date(
    df: DataFrame, keys: Sequence[str], *, day: str, row_id: str, name: str
) -> DataFrame:
    """Add the date of the previous row with the same key, ordered by ``day`` and then by the unique ``row_id``.

    The result is null for the first row of each key and for rows with a null key or date.
    """
    daily = (
        df.dropna(subset=[*keys, day])
        .groupBy(*keys, day)
        .agg(F.min(row_id).alias("_first_of_day"))
    )
    daily = daily.withColumn(
        "_day_before", lag(day).over(Window.partitionBy(*keys).orderBy(day))
    )
    previous_date = when(col(row_id) > col("_first_of_day"), col(day)).otherwise(
        col("_day_before")
    )
    return skew_join(df, daily, [*keys, day], "left").select(
        *df.columns, previous_date.alias(name)
    )


def sum_as_of(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    day: str,
    event_day: str,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add the sum of each amount over the key's events on or before the row's ``day``, or 0 if there are none.

    ``amounts`` maps new column names to expressions over ``events``; use ``lit(1)`` to count events. Events with
    a null date are ignored. To avoid a range join, row and event dates are unioned into one running total.
    """
    amount_cols = [amount.alias(name) for name, amount in amounts.items()]
    daily = (
        events.select(*keys, col(event_day).alias(day), *amount_cols)
        .unionByName(
            df.select(*keys, day, lit(True).alias("_asked")), allowMissingColumns=True
        )
        .dropna(subset=[*keys, day])
        .groupBy(*keys, day)
        .agg(
            F.max("_asked").alias("_asked"),
            *[F.sum(name).alias(name) for name in amounts],
        )
    )
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = daily.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in amounts}
    )
    joined = skew_join(
        df, running_totals.where("_asked").drop("_asked"), [*keys, day], "left"
    )
    return joined.withColumns({name: coalesce(name, lit(0)) for name in amounts})
