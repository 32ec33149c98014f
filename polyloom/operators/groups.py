"""Per-group selection and uniqueness checks, using partial aggregation to reduce hot keys before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, struct, when


def _one_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_func, order_by: Column | str
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), order_by).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*").select(*df.columns)


def latest_by(df: DataFrame, keys: Sequence[str], order_by: Column | str) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key. Tied rows should be exact duplicates."""
    return _one_row_per_key(df, keys, max_by, order_by)


def earliest_by(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key. Tied rows should be exact duplicates."""
    return _one_row_per_key(df, keys, min_by, order_by)


def single_value_or_null(column: Column | str) -> Column:
    """Aggregate a group to its only distinct non-null value, or to null if it has none or several.

    Unlike a distinct count, comparing the min and max needs only two state values per group and no second
    shuffle, so it also works in streaming queries.
    """
    return when(F.min(column) == F.max(column), F.min(column))
