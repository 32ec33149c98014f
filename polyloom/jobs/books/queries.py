"""Entry points for the publishing reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from polyloom.jobs.books import batch, reports
from polyloom.operators.joins import union_all
from polyloom.plans.scratch import create_scratch_database, new_scratch_path
from polyloom.sources.delimited import (
    DATAFLOW_DIALECT,
    TABLE_DIALECT,
    Dialect,
    parse_lines,
    read_delimited,
    write_delimited,
)
from polyloom.sources.outputs import OutputFolder
from polyloom.sources.tables import select_file_lines, read_table

LISTED_YEAR = 2000
COUNTED_YEAR = 1980
PUBLISHER = "Quillomere"


def _read_lines(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return select_file_lines(
        read_table(spark, data_dir, "landing_lines"), f"{table_name}.csv"
    )


def _read_rows(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return parse_lines(
        _read_lines(spark, data_dir, table_name), reports.SCHEMAS[table_name]
    )


def _write_report(report: DataFrame, label: str) -> DataFrame:
    """Write a report as delimited text and read it back."""
    path = new_scratch_path(report.sparkSession, label)
    write_delimited(report, path, replace=True)
    return read_delimited(report.sparkSession, path, report.schema)


def _restore_input_files(spark: SparkSession, data_dir: str) -> str:
    input_dir = new_scratch_path(spark, "book_files")
    batch.restore_files(read_table(spark, data_dir, "landing_lines"), input_dir)
    return input_dir


def _run_batch(
    spark: SparkSession, data_dir: str, dialect: Dialect, replace: bool
) -> DataFrame:
    return batch.run_reports(
        spark,
        _restore_input_files(spark, data_dir),
        OutputFolder(new_scratch_path(spark, "book_reports"), replace),
        listed_year=LISTED_YEAR,
        counted_year=COUNTED_YEAR,
        publisher=PUBLISHER,
        dialect=dialect,
    )


def book_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both files into catalog text tables and return all their rows."""
    tables = batch.load_tables(
        _restore_input_files(spark, data_dir), create_scratch_database(spark, "books")
    )
    return union_all(
        df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()
    )


def book_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four reports, overwriting existing output, and return their lines."""
    return _run_batch(spark, data_dir, TABLE_DIALECT, replace=True)


def book_reports_dataflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four reports to new directories using the dataflow dialect, which treats empty fields as null."""
    return _run_batch(spark, data_dir, DATAFLOW_DIALECT, replace=False)


def books_of_year(
    spark: SparkSession, data_dir: str, year: int = LISTED_YEAR
) -> DataFrame:
    """Return the title and author of each book published in ``year``."""
    return _write_report(
        reports.get_books_by_year(_read_rows(spark, data_dir, "ebooks"), year),
        "books_of_year",
    )


def book_count_of_year(
    spark: SparkSession, data_dir: str, year: int = COUNTED_YEAR
) -> DataFrame:
    """Count the books published in ``year``."""
    return _write_report(
        reports.count_books_by_year(_read_rows(spark, data_dir, "ebooks"), year),
        "book_count",
    )


def books_per_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books per publisher."""
    return _write_report(
        reports.count_per_publisher(_read_rows(spark, data_dir, "epublishing")),
        "books_per_publisher",
    )


def books_of_publisher(
    spark: SparkSession, data_dir: str, publisher: str = PUBLISHER
) -> DataFrame:
    """Return the title, author and year of each book from ``publisher``."""
    ebooks = _read_rows(spark, data_dir, "ebooks")
    epublishing = _read_rows(spark, data_dir, "epublishing")
    return _write_report(
        reports.get_books_by_publisher(ebooks, epublishing, publisher),
        "books_of_publisher",
    )


def book_dialect_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare book counts per publisher between the table and dataflow dialects."""
    return reports.compare_dialects(_read_lines(spark, data_dir, "epublishing"))
