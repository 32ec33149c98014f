"""Sort keys for use inside aggregates and comparisons."""

from pyspark.sql import Column
from pyspark.sql.functions import col, struct


def nulls_last_key(*columns: str) -> Column:
    """Build a struct that sorts by the given columns with nulls last. Each column is kept as a field of that name."""
    fields = []
    for name in columns:
        fields += [col(name).isNull().alias(f"{name}_is_null"), col(name)]
    return struct(*fields)
