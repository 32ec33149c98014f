"""Report constraint violations. Each audit scans a table once, regardless of how many rules apply to it."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    lit,
    struct,
    when,
)

from polyloom.operators.constraints import ForeignKey, TableRules
from polyloom.operators.joins import union_all


def _key_names(width: int) -> list[str]:
    return [f"key_{position}" for position in range(1, width + 1)]


def key_columns(columns: Sequence[str], width: int) -> list[Column]:
    """Return a key as null-padded string columns ``key_1`` to ``key_<width>``, so all keys share one report schema."""
    values = [col(name) for name in columns] + [lit(None)] * (width - len(columns))
    return [
        value.cast("string").alias(name)
        for value, name in zip(values, _key_names(width))
    ]


def _tagged_key(columns: Sequence[str], width: int, *tags: Column) -> Column:
    """Return a struct of the tags and the key, or null if any key column is null."""
    all_not_null = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
    return when(all_not_null, struct(*tags, *key_columns(columns, width)))


def _unpivot_tagged_keys(df: DataFrame, tagged_keys: Sequence[Column]) -> DataFrame:
    return df.select(explode(array(*tagged_keys)).alias("key")).dropna().select("key.*")


def find_row_violations(
    tables: Mapping[str, DataFrame], schema: Sequence[TableRules]
) -> DataFrame:
    """Return one row per input row and violated field rule: ``table_name``, the primary key and ``rule``."""
    width = max(len(rules.primary_key) for rules in schema)
    return union_all(
        rules.invalid_rows(rules.normalize(tables[rules.name])).select(
            lit(rules.name).alias("table_name"),
            *key_columns(rules.primary_key, width),
            explode_outer("broken_rules").alias("rule"),
        )
        for rules in schema
    )


def find_key_violations(
    tables: Mapping[str, DataFrame], schema: Sequence[TableRules]
) -> DataFrame:
    """Return duplicated unique key values, ignoring any with nulls: ``key_name``, the value and ``row_count``."""
    width = max(len(columns) for rules in schema for columns in rules.keys.values())
    values = union_all(
        _unpivot_tagged_keys(
            rules.normalize(tables[rules.name]),
            [
                _tagged_key(key, width, lit(name).alias("key_name"))
                for name, key in rules.keys.items()
            ],
        )
        for rules in schema
    )
    return (
        values.groupBy(*values.columns)
        .agg(count("*").alias("row_count"))
        .where(col("row_count") > 1)
    )


def _aggregate_foreign_key_values(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Compute ``child_rows`` and ``has_parent`` for each foreign key and value.

    The child and parent values of all keys go through a single aggregation, which avoids a join and reduces
    hot keys with map-side partial aggregation.
    """
    width = max(len(key.columns) for key in foreign_keys)
    keys_by_table = defaultdict(list)
    for key in foreign_keys:
        name = lit(key.name).alias("child_column")
        keys_by_table[key.child].append(
            _tagged_key(key.columns, width, name, lit(False).alias("is_parent"))
        )
        keys_by_table[key.parent].append(
            _tagged_key(key.parent_columns, width, name, lit(True).alias("is_parent"))
        )
    return (
        union_all(
            _unpivot_tagged_keys(tables[table], tagged_keys)
            for table, tagged_keys in keys_by_table.items()
        )
        .groupBy("child_column", *_key_names(width))
        .agg(
            count_if(~col("is_parent")).alias("child_rows"),
            F.max("is_parent").alias("has_parent"),
        )
    )


def find_orphan_values(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return foreign key values with no matching parent row: ``child_column``, the value and ``child_rows``."""
    return (
        _aggregate_foreign_key_values(tables, foreign_keys)
        .where(~col("has_parent"))
        .drop("has_parent")
    )


def summarize_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return one row per foreign key, even if unused: ``checked_rows``, ``orphan_rows`` and ``missing_keys``."""
    values = _aggregate_foreign_key_values(tables, foreign_keys)
    placeholder_rows = values.sparkSession.range(1, numPartitions=1).select(
        explode(lit([key.name for key in foreign_keys])).alias("child_column"),
        lit(0).alias("child_rows"),
        lit(True).alias("has_parent"),
    )
    is_orphan = ~col("has_parent")
    return (
        union_all([values, placeholder_rows])
        .groupBy("child_column")
        .agg(
            F.sum("child_rows").alias("checked_rows"),
            F.sum(when(is_orphan, col("child_rows")).otherwise(0)).alias("orphan_rows"),
            count_if(is_orphan).alias("missing_keys"),
        )
    )
