"""Equi-joins that tolerate heavily skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    equal_null,
    explode,
    lit,
    xxhash64,
)


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    residual: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on ``keys`` so that adaptive query execution (AQE) can always split a hot key across tasks.

    Spark splits a skewed partition only if both inputs come directly from the join's own shuffle and the
    next operator does not rely on the join's partitioning. Joining to an aggregate grouped by the same key, or
    grouping by that key afterwards, silently disables this and leaves the hot key in one task. Adding a
    hash of the keys to the join condition gives the join a partitioning that no other operator shares. The hash
    is also the first sort key, which avoids comparing long keys with a common prefix, such as IRIs.

    No broadcast is forced; Spark chooses one when statistics show that a side is small. Outer, semi and anti
    joins can only be split on the left, so pass the skewed side as ``left_df``.
    """
    left_types = dict(left_df.dtypes)
    right_types = dict(right_df.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"Key {key} is {left_types[key]} on the left and {right_types[key]} on the right"
            )

    key_hash = xxhash64(*keys)
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [col("_left_hash") == col("_right_hash")]
    for key, right_key in right_keys.items():
        conditions.append(
            equal_null(key, right_key) if nulls_match else col(key) == col(right_key)
        )
    if residual is not None:
        conditions.append(residual)

    right_df = right_df.withColumn("_right_hash", key_hash).withColumnsRenamed(
        right_keys
    )
    joined_df = left_df.withColumn("_left_hash", key_hash).join(
        right_df, conditions, how
    )
    return joined_df.drop("_left_hash", "_right_hash", *right_keys.values())


def semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the left rows whose key exists in ``right_df``. Right keys are deduplicated before the shuffle."""
    return skew_join(left_df, right_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the left rows whose key is not in ``right_df``. Unlike ``NOT IN``, this keeps rows with a null key."""
    return skew_join(left_df, right_df.select(*keys).distinct(), keys, "left_anti")


def mark_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Return all left rows, with a boolean ``flag_col`` indicating whether their key exists in ``right_df``."""
    flags_df = right_df.select(*keys).distinct().withColumn(flag_col, lit(True))
    return skew_join(left_df, flags_df, keys, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def unpivot_keys(df: DataFrame, columns: Sequence[str], output_col: str) -> DataFrame:
    """Explode each row into one row per distinct non-null value of ``columns``, stored in ``output_col``.

    Use this to join on any of several columns: an ``OR`` of equalities would run as a nested loop join.
    """
    return df.withColumn(output_col, explode(array_distinct(array(*columns)))).dropna(
        subset=[output_col]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
