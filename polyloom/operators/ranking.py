"""Top-N, pagination and quantile operators that avoid sorting a table or a large group in a single task."""

import itertools
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from polyloom.functions.numbers import list_literal
from polyloom.operators.joins import skew_join
from polyloom.plans.scratch import materialize

_SORT_DIRECTIONS = {"asc": asc_nulls_last, "desc": desc_nulls_last}
_COPIES_PER_CHUNK = 1024
# The lower 33 bits of a monotonically increasing id hold the row index within its partition.
_ROW_INDEX_MASK = 2**33 - 1


def top_n_per_group(
    df: DataFrame, n: int, within: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their row number in ``place``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default), Spark limits every
    group to ``n`` rows in each map task, so a skewed group is already small when it is shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)


def top_with_ties(
    df: DataFrame,
    n: int,
    order_by: Mapping[str, Literal["asc", "desc"]],
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the rows whose rank is at most ``n``, including ties, with the rank in ``place``.

    A row's rank is one more than the number of rows strictly ahead of it. Ranks are computed on the top ``n``
    distinct values and joined back. A ``rank`` window would send all tied rows to one task, and the number of
    ties is unbounded.
    """
    keys = [*within, *order_by]
    sort_cols = [
        _SORT_DIRECTIONS[direction](name) for name, direction in order_by.items()
    ]
    top_values = top_n_per_group(
        df.groupBy(*keys).agg(count("*").alias("_tied")), n, within, sort_cols
    )
    rank = (
        F.sum("_tied").over(Window.partitionBy(*within).orderBy(*sort_cols))
        - col("_tied")
        + 1
    )
    ranks = top_values.select(*keys, rank.alias("place")).where(col("place") <= n)
    return skew_join(
        df, ranks.withColumn("place", col("place").cast("int")), keys, nulls_match=True
    )


def _range_partition_with_offsets(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column
) -> tuple[DataFrame, int]:
    """Range-partition and sort the rows, and return them with their total weight.

    Adds ``_slice`` (partition id), ``_index`` (row index within the partition) and ``_offset`` (total weight of
    all earlier partitions). The result is materialized because range bounds are sampled and could change on
    recomputation. Only one total per partition is collected to the driver.
    """
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    indexed = df.orderBy(*order_by).withColumns(
        {"_slice": spark_partition_id(), "_index": row_index}
    )
    partitioned = materialize(indexed, "sorted_slices")
    totals = dict(partitioned.groupBy("_slice").agg(F.sum(weight)).collect())
    weights = [
        totals.get(partition_id, 0)
        for partition_id in range(max(totals, default=0) + 1)
    ]
    offsets = list_literal(
        list(itertools.accumulate(weights, initial=0)), "array<bigint>"
    )
    return partitioned.withColumn("_offset", offsets[col("_slice")]), sum(weights)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global, zero-based row number. ``order_by`` must define a total order."""
    partitioned, _ = _range_partition_with_offsets(df, order_by, lit(1))
    return partitioned.select(*df.columns, (col("_offset") + col("_index")).alias(name))


def with_monotonic_id(
    df: DataFrame, order_by: Sequence[Column | str], name: str, keep: Sequence[str]
) -> DataFrame:
    """Select the ``keep`` columns and add a surrogate key that increases in sort order but is not consecutive."""
    return materialize(
        df.orderBy(*order_by).select(*keep, monotonically_increasing_id().alias(name)),
        "ordered",
    )


def paginate(
    df: DataFrame, order_by: Sequence[Column | str], page_size: int
) -> DataFrame:
    """Add each row's ``page_offset`` (number of rows on earlier pages) and one-based ``position`` on its page."""
    index_in_page = col("_number") % page_size
    return with_row_number(df, order_by, "_number").select(
        (col("_number") - index_in_page).alias("page_offset"),
        (index_in_page + 1).cast("int").alias("position"),
        *df.columns,
    )


def get_pages_at_offsets(
    df: DataFrame,
    order_by: Sequence[Column | str],
    page_size: int,
    offsets: Sequence[int],
) -> DataFrame:
    """Return the pages that start at the given offsets, with the same schema as :func:`paginate`.

    Each task emits only the rows up to the end of the last page. For large offsets, filter :func:`paginate` instead.
    """
    top_rows = df.orderBy(*order_by).limit(max(offsets) + page_size)
    paged = top_rows.withColumn(
        "page_offset", explode(list_literal(sorted(set(offsets)), "array<bigint>"))
    )
    position = F.row_number().over(
        Window.partitionBy("page_offset").orderBy(*order_by)
    ) - col("page_offset")
    numbered = paged.select(
        "page_offset", position.cast("int").alias("position"), *df.columns
    )
    return numbered.where(col("position").between(1, page_size))


def compute_split_points(df: DataFrame, key: str, num_parts: int) -> DataFrame:
    """Compute the exact quantiles of any sortable key as ``split_key``, with ``split_no`` from 1 to ``num_parts - 1``.

    Null keys are ignored. A key with more rows than fit in one part can appear at several split points.
    """
    counts = df.where(col(key).isNotNull()).groupBy(col(key).alias("split_key")).count()
    partitioned, total = _range_partition_with_offsets(
        counts, ["split_key"], col("count")
    )
    cumulative_count = col("_offset") + F.sum("count").over(
        Window.partitionBy("_slice").orderBy("_index")
    )
    split_ranges = partitioned.withColumn("upto", cumulative_count).selectExpr(
        "split_key",
        f"(upto - count) * {num_parts} DIV {max(total, 1)} + 1 AS first",
        f"least(upto * {num_parts} DIV {max(total, 1)}, {num_parts - 1}) AS last",
    )
    return split_ranges.where(col("first") <= col("last")).select(
        explode(sequence("first", "last").cast("array<int>")).alias("split_no"),
        "split_key",
    )


def sort_and_repeat(
    df: DataFrame, order_by: Sequence[Column | str], count_col: str
) -> DataFrame:
    """Sort the rows and repeat each one the number of times given in ``count_col``, which must be positive.

    Copies are sorted as numbered chunks and exploded afterwards, so a row with a high count can span several tasks.
    """
    chunk_starts = sequence(lit(0), col(count_col) - 1, lit(_COPIES_PER_CHUNK))
    chunked = df.withColumn("_done", explode(chunk_starts))
    chunk_size = least(col(count_col) - col("_done"), lit(_COPIES_PER_CHUNK))
    repeated = chunked.orderBy(*order_by, "_done").withColumn(
        "_copy", explode(sequence(lit(1), chunk_size))
    )
    return repeated.drop(count_col, "_done", "_copy")
