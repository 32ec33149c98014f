"""Add group totals to each row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from polyloom.operators.joins import skew_join


def with_group_totals(
    df: DataFrame, groups: Mapping[str, Sequence[str]], weight: str | None = None
) -> DataFrame:
    """For each ``name: keys``, add a column with the group's row count, or its sum of ``weight`` if given.

    Null keys are grouped like any other value. Totals are aggregated and joined back, because an unordered
    window would buffer each entire group in a single task.
    """
    total = count("*") if weight is None else F.sum(weight)
    result = df
    for name, keys in groups.items():
        result = skew_join(
            result, df.groupBy(*keys).agg(total.alias(name)), keys, nulls_match=True
        )
    return result
