"""Entry points for the florist catalogue jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from polyloom.jobs.florist import planning, upkeep
from polyloom.jobs.florist.load import load_catalogue
from polyloom.jobs.florist.schema import CATALOGUE, FOREIGN_KEYS, TABLE_NAMES
from polyloom.operators import audits
from polyloom.plans.scratch import create_scratch_database, create_scratch_output
from polyloom.sources.tables import read_table, read_tables


def florist_catalogue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows that satisfy all constraints, quarantine the rest, and return each row's outcome."""
    return load_catalogue(
        read_tables(spark, data_dir, *TABLE_NAMES),
        create_scratch_database(spark, "florist"),
    )


def florist_row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all missing required values, oversized values and check constraint violations."""
    return audits.find_row_violations(
        read_tables(spark, data_dir, *TABLE_NAMES), CATALOGUE
    )


def florist_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate key values that violate a unique constraint."""
    return audits.find_key_violations(
        read_tables(spark, data_dir, *TABLE_NAMES), CATALOGUE
    )


def florist_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign key values that reference a missing flower or bouquet."""
    tables = {
        rules.name: rules.normalize(read_table(spark, data_dir, rules.name))
        for rules in CATALOGUE
    }
    return audits.find_orphan_values(tables, FOREIGN_KEYS).withColumnRenamed(
        "key_1", "missing_value"
    )


def bouquet_delete_cascade(
    spark: SparkSession, data_dir: str, cutoff: date = date(2020, 1, 1)
) -> DataFrame:
    """Cascade-delete expired bouquets and return the remaining ``bunches`` rows."""
    tables = read_tables(spark, data_dir, "bouquets", "bunches")
    return upkeep.delete_expired_bouquets(
        tables, cutoff, create_scratch_output(spark, "catalogue")
    )["bunches"]


def flower_delete_set_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete unused flowers and return the rest, with references to deleted substitutes set to null."""
    tables = read_tables(spark, data_dir, "flowers", "bunches")
    unused_flowers = upkeep.find_unused_flowers(tables)
    return upkeep.delete_flowers(
        tables, unused_flowers, create_scratch_output(spark, "catalogue")
    )["flowers"]


def flower_delete_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process one flower delete request per season and report which are blocked by bouquet references."""
    tables = read_tables(spark, data_dir, "flowers", "bunches")
    output = create_scratch_output(spark, "delete_requests")
    return upkeep.process_delete_requests(
        tables, tables["flowers"], "temporada", output
    )


def underpriced_bouquets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bouquets priced at or below the cost of their flowers."""
    return planning.find_underpriced_bouquets(
        **read_tables(spark, data_dir, *TABLE_NAMES)
    )


def flower_substitute_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the substitute for each flower and season, following substitute chains to any depth."""
    return planning.find_seasonal_substitutes(read_table(spark, data_dir, "flowers"))
