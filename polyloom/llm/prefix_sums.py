"""Skew-resistant prefix sums within groups, using only built-in DataFrame functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from polyloom.plans.scratch import materialize


def with_prefix_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **value_cols: Column
) -> DataFrame:
    """Add one column per keyword argument, holding that expression's sum over the preceding rows of the group.

    A window partitioned only by group would send a skewed group to a single task. Instead, rows are
    range-partitioned evenly, and each row's result is its prefix sum within the partition plus its group's totals
    from earlier partitions. The sorted data is materialized because range boundaries are sampled and could change
    on recomputation. Null keys form their own group, and ties get an arbitrary but fixed order.
    """
    # Break ties by input partition id so that a large run of equal keys can also be split across partitions.
    sort_keys = [*group_by, *order_by, "_origin"]
    sorted_df = df.withColumn("_origin", spark_partition_id()).orderBy(*sort_keys)
    helper_cols = {
        "_group": struct(lit(0).alias("_any"), *group_by),
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    partitioned_df = materialize(
        sorted_df.withColumns(helper_cols | value_cols), "sorted_slices"
    )

    totals = partitioned_df.groupBy("_group", "_slice").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    preceding_partitions = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_struct = struct(
        *(
            zeroifnull(F.sum(name).over(preceding_partitions)).alias(name)
            for name in value_cols
        )
    )
    offsets = totals.select("_group", "_slice", offset_struct.alias("_carried"))

    preceding_rows = (
        Window.partitionBy("_group", "_slice")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = [
        (col("_carried")[name] + zeroifnull(F.sum(name).over(preceding_rows))).alias(
            name
        )
        for name in value_cols
    ]
    return partitioned_df.join(offsets, ["_group", "_slice"]).select(*df.columns, *sums)
