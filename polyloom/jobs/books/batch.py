"""Load the book files and write the reports. ``input_dir`` holds ``ebooks.csv`` and ``epublishing.csv``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from polyloom.jobs.books import reports
from polyloom.jobs.books.reports import SCHEMAS
from polyloom.operators.joins import union_all
from polyloom.plans.parallel import run_concurrently
from polyloom.plans.scratch import materialize
from polyloom.sources import files
from polyloom.sources.catalog import Database
from polyloom.sources.delimited import (
    TABLE_DIALECT,
    TEXT_TABLE_OPTIONS,
    Dialect,
    read_delimited,
    read_lines,
    write_delimited,
    write_lines,
)
from polyloom.sources.outputs import OutputFolder
from polyloom.sources.tables import select_file_lines


def restore_files(landing_lines: DataFrame, input_dir: str) -> None:
    """Rebuild both text files from the landing table under ``input_dir``, where they must not already exist."""
    for name in SCHEMAS:
        write_lines(
            select_file_lines(landing_lines, f"{name}.csv"),
            f"{input_dir}/{name}.csv",
            replace=False,
        )


def load_tables(input_dir: str, target: Database) -> dict[str, DataFrame]:
    """Create both text tables if missing, overwrite their contents and return them. Source files are not moved."""
    tables = {}
    for name, schema in SCHEMAS.items():
        df = read_delimited(target.spark, f"{input_dir}/{name}.csv", schema)
        tables[name] = target.load_table(
            name, schema, df, file_format="csv", options=TEXT_TABLE_OPTIONS
        )
    return tables


def run_reports(
    spark: SparkSession,
    input_dir: str,
    output: OutputFolder,
    *,
    listed_year: int,
    counted_year: int,
    publisher: str,
    dialect: Dialect = TABLE_DIALECT,
) -> DataFrame:
    """Parse both files once, write the four report folders, and return their contents as ``folder`` and ``line``.

    Unless ``output.replace`` is set, an existing report folder raises ``FileExistsError`` before anything is written.
    """
    paths = {
        name: output.path(name) for name in ("query1", "query2", "query3", "query4")
    }
    existing_paths = [
        path
        for path in paths.values()
        if not output.replace and files.exists(spark, path)
    ]
    if existing_paths:
        raise FileExistsError(", ".join(existing_paths))

    ebooks, epublishing = (
        materialize(
            read_delimited(spark, f"{input_dir}/{name}.csv", schema, dialect), name
        )
        for name, schema in SCHEMAS.items()
    )
    report_dfs = [
        reports.get_books_by_year(ebooks, listed_year),
        reports.count_books_by_year(ebooks, counted_year, dialect),
        reports.count_per_publisher(epublishing, dialect),
        reports.get_books_by_publisher(ebooks, epublishing, publisher),
    ]
    write_report = partial(write_delimited, dialect=dialect, replace=output.replace)
    run_concurrently(
        spark,
        [
            partial(write_report, df, path)
            for df, path in zip(report_dfs, paths.values())
        ],
    )
    return union_all(
        read_lines(spark, path).select(
            lit(name).alias("folder"), col("content").alias("line")
        )
        for name, path in paths.items()
    )
