"""Serializable cleaning steps, so that a run can be audited and replayed on new data.

A step derives new columns from a source column and inserts them immediately after it. Steps reference lookup
tables by name; the caller supplies a DataFrame for each name.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from polyloom.functions.names import full_name, name_key
from polyloom.operators.joins import semi_join
from polyloom.operators.lookups import lookup_all, lookup_first
from polyloom.operators.reconcile import add_properties, reconcile
from polyloom.plans.barriers import with_column_no_pushdown
from polyloom.plans.scratch import materialize
from polyloom.sources import files
from polyloom.sources.outputs import OutputFolder


@dataclass(frozen=True)
class Step:
    """An operation name from ``OPERATIONS``, its source column, and its JSON-serializable arguments."""

    operation: str
    source: str
    arguments: dict[str, Any]


def _apply_expression(
    rows: DataFrame, source: str, *, column: str, sql: str
) -> DataFrame:
    """Add ``column`` from a Spark SQL expression over the row, in which ``value`` refers to the source column."""
    return rows.withColumn(
        column, expr(f"transform(array(`{source}`), value -> ({sql}))[0]")
    )


def _add_full_name(
    rows: DataFrame, source: str, *, column: str, family_name: str
) -> DataFrame:
    return rows.withColumn(column, full_name(source, family_name))


def _add_name_key(rows: DataFrame, source: str, *, column: str) -> DataFrame:
    return with_column_no_pushdown(rows, column, name_key(source))


@dataclass(frozen=True)
class _LookupTable:
    """A step's lookup table, with a single-column DataFrame of the keys to look up."""

    rows: DataFrame
    keys: DataFrame

    def by(self, column: str) -> DataFrame:
        """Return the rows with a lookup key in ``column``. Filtering first avoids aggregating unused rows."""
        return semi_join(self.rows, self.keys.toDF(column), [column])

    def by_name(self, name_column: str, key: str) -> DataFrame:
        """Add the name key of ``name_column`` as ``key`` and return the rows where it matches a lookup key."""
        return _LookupTable(
            _add_name_key(self.rows, name_column, column=key), self.keys
        ).by(key)


def _lookup_first_match(
    rows: DataFrame, source: str, *, table: _LookupTable, name_column: str, **options
) -> DataFrame:
    return lookup_first(rows, table.by_name(name_column, source), source, **options)


def _lookup_all_matches(
    rows: DataFrame, source: str, *, table: _LookupTable, name_column: str, **options
) -> DataFrame:
    return lookup_all(rows, table.by_name(name_column, source), source, **options)


def _reconcile(
    rows: DataFrame, source: str, *, table: _LookupTable, birth_date: str
) -> DataFrame:
    return reconcile(
        rows, table.by_name("name", source), key=source, birth_date=birth_date
    )


def _add_properties(
    rows: DataFrame, source: str, *, table: _LookupTable, properties: dict
) -> DataFrame:
    return add_properties(rows, table.by("entity"), source, properties)


OPERATIONS = {
    "expression": _apply_expression,
    "full_name": _add_full_name,
    "name_key": _add_name_key,
    "first_match": _lookup_first_match,
    "all_matches": _lookup_all_matches,
    "reconcile": _reconcile,
    "add_properties": _add_properties,
}


def apply_steps(
    rows: DataFrame, steps: Sequence[Step], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply the steps in order. No step drops or duplicates rows."""
    materialized = rows.select()
    for step in steps:
        if step.operation not in OPERATIONS:
            raise ValueError(
                f"Unknown operation {step.operation!r}; choose from {sorted(OPERATIONS)}"
            )
        arguments = dict(step.arguments)
        if "table" in arguments:
            if step.source not in materialized.columns:
                rows = materialized = materialize(rows, "cleaning")
            arguments["table"] = _LookupTable(
                tables[arguments["table"]], materialized.select(step.source)
            )
        else:
            # The step may overwrite a column, which would make its materialized values stale.
            materialized = materialized.drop(arguments["column"])
        result = OPERATIONS[step.operation](rows, step.source, **arguments)

        input_cols = rows.columns
        new_cols = [name for name in result.columns if name not in input_cols]
        insert_at = input_cols.index(step.source) + 1
        rows = result.select(
            *input_cols[:insert_at], *new_cols, *input_cols[insert_at:]
        )
    return rows


def save_history(spark: SparkSession, path: str, steps: Sequence[Step]) -> None:
    """Write the steps, in order, as an indented JSON file."""
    files.write_text(
        spark,
        path,
        json.dumps([asdict(step) for step in steps], indent=2, ensure_ascii=False),
    )


def load_history(spark: SparkSession, path: str) -> list[Step]:
    """Read the steps written by :func:`save_history`."""
    return [Step(**step) for step in json.loads(files.read_text(spark, path))]


def expression_step(source: str, column: str, sql: str) -> Step:
    """Create a step that derives ``column`` from a Spark SQL expression in which ``value`` refers to the source column."""
    return Step("expression", source, {"column": column, "sql": sql})


def apply_and_save_steps(
    rows: DataFrame, steps: Sequence[Step], output: OutputFolder
) -> DataFrame:
    """Apply steps that consult no table; write the result as ``cleaned`` and the steps as ``history.json``."""
    cleaned = output.write_table("cleaned", apply_steps(rows, steps, {}))
    save_history(rows.sparkSession, output.path("history.json"), steps)
    return cleaned


def replay_history(rows: DataFrame, path: str, **tables: DataFrame) -> DataFrame:
    """Load the steps currently in a history file and apply them to ``rows``."""
    return apply_steps(rows, load_history(rows.sparkSession, path), tables)
