"""Enrich rows from a lookup table without dropping or duplicating them.

The lookup table is aggregated to one row per key before the join, so duplicate keys on both sides
never cause a many-to-many fan-out. Null and empty keys never match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    length,
    sort_array,
    struct,
)

from polyloom.functions.ordering import nulls_last_key
from polyloom.functions.text import LIST_SEPARATOR
from polyloom.operators.joins import skew_join
from polyloom.operators.ranking import with_monotonic_id


def get_sort_prefix(order: Sequence[str], output_cols: Sequence[str]) -> list[str]:
    """Return the sort columns up to the last output column. Rows that tie on these have equal output values."""
    sort_cols = list(dict.fromkeys([*order, *output_cols]))
    return sort_cols[: max(map(sort_cols.index, output_cols)) + 1]


def lookup_first(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *,
    columns: Sequence[str],
    order: Sequence[str]
) -> DataFrame:
    """Add ``columns`` from the first match sorted by ``order``, nulls last. All values come from the same row."""
    sort_key = nulls_last_key(*get_sort_prefix(order, columns))
    first_match_df = (
        lookup_df.where(length(key) > 0)
        .groupBy(key)
        .agg(F.min(sort_key).alias("_first"))
    )
    value_cols = [col("_first")[name].alias(name) for name in columns]
    return skew_join(rows, first_match_df.select(key, *value_cols), [key], "left")


def lookup_all(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *,
    column: str,
    order: Sequence[str],
    name: str
) -> DataFrame:
    """Add ``match_count`` and ``name``, a delimited string of the distinct ``column`` values of all matches.

    Values are ordered by their first occurrence in ``order``. The string is null if there are no matches, and
    empty if no match has a value.
    """
    sort_key = nulls_last_key(*get_sort_prefix(order, [column]))
    agg_exprs = count("*").alias("_matches"), F.min(sort_key).alias("_first")
    values_df = lookup_df.where(length(key) > 0).groupBy(key, column).agg(*agg_exprs)
    # Rank values with a distributed sort, so the task for a key collects little more than its output string.
    ranked_df = with_monotonic_id(
        values_df, [key, "_first"], "_ordinal", keep=[key, column, "_matches"]
    )
    concatenated = array_join(
        sort_array(collect_list(struct("_ordinal", column)))[column], LIST_SEPARATOR
    )
    matches_df = ranked_df.groupBy(key).agg(
        F.sum("_matches").alias("match_count"), concatenated.alias(name)
    )
    return skew_join(rows, matches_df, [key], "left").fillna({"match_count": 0})
