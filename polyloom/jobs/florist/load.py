"""Load the catalogue into tables that satisfy every constraint."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from polyloom.jobs.florist.schema import CATALOGUE, FOREIGN_KEYS
from polyloom.operators.admission import ACCEPTED, filter_accepted, validate_tables
from polyloom.operators.audits import key_columns
from polyloom.operators.constraints import TableRules
from polyloom.operators.joins import union_all
from polyloom.plans.parallel import run_concurrently
from polyloom.sources.catalog import Database
from polyloom.sources.tables import SCHEMAS


def _select_outcomes(rules: TableRules, loaded: DataFrame) -> DataFrame:
    max_key_cols = max(len(table.primary_key) for table in CATALOGUE)
    key_cols = key_columns(rules.primary_key, max_key_cols)
    return loaded.select(lit(rules.name).alias("table_name"), *key_cols, "outcome")


def _write_accepted(
    target: Database, rules: TableRules, judged: DataFrame
) -> DataFrame:
    loaded = target.load_table(rules.name, rules.ddl, filter_accepted(judged))
    return _select_outcomes(rules, loaded.withColumn("outcome", lit(ACCEPTED)))


def _write_rejected(
    target: Database, rules: TableRules, judged: DataFrame
) -> DataFrame:
    quarantine_schema = f"{SCHEMAS[rules.name]}, outcome string, reasons array<string>"
    rejected = judged.where(col("outcome") != ACCEPTED)
    return _select_outcomes(
        rules,
        target.load_table(f"{rules.name}_quarantine", quarantine_schema, rejected),
    )


def load_catalogue(tables: Mapping[str, DataFrame], target: Database) -> DataFrame:
    """Overwrite the three tables with their accepted rows, and each ``<table>_quarantine`` with its rejected rows.

    Accepted rows are cast to the declared types. Rejected rows keep the source schema, plus their outcome and
    reasons. Returns the table name, key and outcome of every distinct row, read back from the written tables.
    """
    validated = validate_tables(tables, CATALOGUE, FOREIGN_KEYS)
    write_tasks = [
        partial(write_fn, target, rules, validated[rules.name])
        for rules in CATALOGUE
        for write_fn in (_write_accepted, _write_rejected)
    ]
    return union_all(run_concurrently(target.spark, write_tasks))
