"""Load the staging table with the latest valid version of each album."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode
from pyspark.sql.types import DateType, LongType, VarcharType

from polyloom.operators.constraints import Field, TableRules
from polyloom.operators.groups import latest_by
from polyloom.operators.joins import mark_join
from polyloom.plans.parallel import run_concurrently
from polyloom.sources.catalog import Database
from polyloom.sources.tables import SCHEMAS

EXTRACT_TABLE = "albums_stored"
STAGED_VIEW = "albums_staged"
QUARANTINE_TABLE = "albums_quarantine"
QUARANTINE_SCHEMA = f"{SCHEMAS['albums']}, broken_rules array<string>"

ALBUM_RULES = TableRules(
    "albums",
    fields=[
        Field("pair", VarcharType(15)),
        Field("performer", VarcharType(50)),
        Field("format", VarcharType(1)),
        Field("title", VarcharType(50)),
        Field("rel_date", DateType()),
        Field("publisher", VarcharType(25)),
        Field("manager", LongType(), digits=9),
    ],
    keys={"albums_pk": ["pair"]},
)


def stage_albums(database: Database, albums_df: DataFrame) -> DataFrame:
    """Overwrite the staging and quarantine tables from an album extract, and return the staged albums.

    Rows are validated before deduplication, so an invalid correction never replaces a valid row.
    The release year is derived in a view, so it cannot drift from the release date.
    """
    latest_df = latest_by(
        albums_df.where(ALBUM_RULES.is_valid()), ALBUM_RULES.primary_key, "change_no"
    )
    rejected_df = ALBUM_RULES.invalid_rows(albums_df)
    run_concurrently(
        database.spark,
        [
            lambda: database.load_table(EXTRACT_TABLE, ALBUM_RULES.ddl, latest_df),
            lambda: database.load_table(
                QUARANTINE_TABLE, QUARANTINE_SCHEMA, rejected_df
            ),
        ],
    )
    table_name = database.sql_name(EXTRACT_TABLE)
    database.publish_view(
        STAGED_VIEW, f"SELECT *, year(rel_date) AS release_year FROM {table_name}"
    )
    return database.read(STAGED_VIEW)


def summarize_quarantine_reasons(database: Database) -> DataFrame:
    """Count ``rejected_rows`` and ``lost_albums`` (rejected albums with no valid version) for each ``rule``."""
    violations_df = database.read(QUARANTINE_TABLE).select(
        "pair", explode("broken_rules").alias("rule")
    )
    violation_counts_df = violations_df.groupBy("rule", "pair").count()
    return (
        mark_join(violation_counts_df, database.read(EXTRACT_TABLE), ["pair"], "staged")
        .groupBy("rule")
        .agg(
            F.sum("count").alias("rejected_rows"),
            count_if((col("pair") != "") & ~col("staged")).alias("lost_albums"),
        )
    )
