"""Validate the rows of related tables against field rules, unique keys and foreign keys."""

import itertools
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from polyloom.operators.constraints import ForeignKey, TableRules
from polyloom.operators.joins import anti_join, mark_join
from polyloom.operators.traversal import find_nearest_goal
from polyloom.plans.parallel import run_concurrently
from polyloom.plans.scratch import materialize

ACCEPTED = "accepted"


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows that no rule has rejected."""
    return df.where(col("outcome") == ACCEPTED)


def _reject_where(
    df: DataFrame, condition: Column, outcome: str, reason: str
) -> DataFrame:
    """Reject the rows that meet the condition. A row that is already rejected keeps its first outcome."""
    should_reject = condition & (col("outcome") == ACCEPTED)
    return df.withColumns(
        {
            "outcome": when(should_reject, outcome).otherwise(col("outcome")),
            "reasons": when(should_reject, array(lit(reason))).otherwise(
                col("reasons")
            ),
        }
    )


def _validate_fields(rows: DataFrame, rules: TableRules) -> DataFrame:
    """Deduplicate the rows, apply the field rules and materialize the result with a unique ``_row`` id."""
    deduplicated = rules.normalize(rows).distinct()
    checked = deduplicated.withColumn(
        "reasons", when(~rules.is_valid(), rules.broken_rules())
    )
    outcome = when(col("reasons").isNull(), ACCEPTED).otherwise("invalid")
    new_columns = {"outcome": outcome, "_row": monotonically_increasing_id()}
    return materialize(checked.withColumns(new_columns), f"{rules.name}_checked")


def _reject_duplicates(valid_df: DataFrame, rules: TableRules) -> DataFrame:
    validated = valid_df
    for name, columns in rules.keys.items():
        duplicate_keys = valid_df.groupBy(*columns).count().where(col("count") > 1)
        marked = mark_join(validated, duplicate_keys, columns, "_shared")
        validated = _reject_where(marked, col("_shared"), "duplicate", name).drop(
            "_shared"
        )
    return validated


def _reject_orphans(df: DataFrame, parents: DataFrame, key: ForeignKey) -> DataFrame:
    marked = mark_join(
        df, key.as_child_values(filter_accepted(parents)), key.columns, "_has_parent"
    )
    has_reference = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in key.columns))
    return _reject_where(
        marked, has_reference & ~col("_has_parent"), "orphan", key.name
    ).drop("_has_parent")


def _reject_broken_chains(df: DataFrame, key: ForeignKey) -> DataFrame:
    """Reject each row whose chain of self-references leads to a missing row. Cycles are valid."""
    (column,), (parent_column,) = key.columns, key.parent_columns
    df = materialize(df, f"{key.child}_keys")
    accepted_df = filter_accepted(df)
    edges = accepted_df.select(
        col(parent_column).alias("src"), col(column).alias("dst")
    ).dropna()
    dangling_edges = anti_join(
        edges, accepted_df.select(col(parent_column).alias("dst")), ["dst"]
    )
    broken_references = find_nearest_goal(edges, dangling_edges.select("dst")).select(
        col("node").alias(column)
    )
    marked = mark_join(df, broken_references, [column], "_lost")
    return _reject_where(marked, col("_lost"), "orphan", key.name).drop("_lost")


def _validate_table_keys(
    checked: DataFrame,
    rules: TableRules,
    foreign_keys: Sequence[ForeignKey],
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Validate unique and foreign keys on the key columns only, then join the few rejections back to the full rows."""
    table_fks = [key for key in foreign_keys if key.child == rules.name]
    self_references = [key for key in table_fks if key.parent == rules.name]
    if sum(len(key.columns) for key in self_references) > 1:
        raise ValueError(
            f"Table {rules.name} refers to itself through more than one column"
        )

    key_columns = itertools.chain(
        *rules.keys.values(), *(key.columns for key in table_fks)
    )
    keys_df = filter_accepted(checked).select(
        *dict.fromkeys(key_columns), "_row", "outcome", "reasons"
    )
    validated = _reject_duplicates(keys_df, rules)
    for key in table_fks:
        if key not in self_references:
            validated = _reject_orphans(validated, parents[key.parent], key)
    for key in self_references:
        validated = _reject_broken_chains(validated, key)
    result_col = struct("outcome", "reasons").alias("_verdict")
    rejections = materialize(
        validated.where(col("outcome") != ACCEPTED).select("_row", result_col),
        "rejections",
    )
    final_columns = {
        name: coalesce(f"_verdict.{name}", name) for name in ("outcome", "reasons")
    }
    return (
        checked.join(rejections, "_row", "left")
        .withColumns(final_columns)
        .drop("_row", "_verdict")
    )


def validate_tables(
    tables: Mapping[str, DataFrame],
    schema: Sequence[TableRules],
    foreign_keys: Sequence[ForeignKey],
) -> dict[str, DataFrame]:
    """Label each distinct row with an ``outcome`` and, if it is rejected, the violated rules as ``reasons``.

    The first matching outcome is used. ``invalid``: the row violates a field rule. ``duplicate``: it
    shares a unique key with another valid row; all such rows are rejected, as there is no way to tell which is correct.
    ``orphan``: its foreign key matches no accepted row. Otherwise ``accepted``.

    Parent tables are validated before their children, and independent tables concurrently. A table may reference
    itself through one column, but circular references between tables are not supported.
    """
    spark = tables[schema[0].name].sparkSession
    checked = run_concurrently(
        spark,
        [partial(_validate_fields, tables[rules.name], rules) for rules in schema],
    )
    tables = {rules.name: rows for rules, rows in zip(schema, checked)}
    results, pending = {}, list(schema)
    while pending:
        blocked = {
            key.child for key in foreign_keys if key.parent not in {key.child, *results}
        }
        ready = [rules for rules in pending if rules.name not in blocked]
        if not ready:
            raise ValueError(
                f"The parents of {sorted(blocked)} are missing or refer back to them"
            )
        tasks = [
            partial(
                _validate_table_keys, tables[rules.name], rules, foreign_keys, results
            )
            for rules in ready
        ]
        validated = run_concurrently(spark, tasks)
        results |= {rules.name: rows for rules, rows in zip(ready, validated)}
        pending = [rules for rules in pending if rules.name in blocked]
    return results
