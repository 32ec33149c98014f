"""Publishing reports built from the book and publisher tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, equal_null, lit

from polyloom.operators.joins import skew_join, union_all
from polyloom.sources.delimited import (
    DATAFLOW_DIALECT,
    TABLE_DIALECT,
    Dialect,
    parse_lines,
)

SCHEMAS = {
    "ebooks": "isbn string, title string, author string, year int",
    "epublishing": "isbn string, editorial string",
}


def _is_counted(dialect: Dialect) -> Column:
    """Return the count predicate: all rows for the table dialect, rows with a non-null first field for dataflow."""
    return col("isbn").isNotNull() if dialect == DATAFLOW_DIALECT else lit(True)


def get_books_by_year(ebooks: DataFrame, year: int) -> DataFrame:
    """Return the title and author of each book published in ``year``."""
    return ebooks.where(col("year") == year).select("title", "author")


def count_books_by_year(
    ebooks: DataFrame, year: int, dialect: Dialect = TABLE_DIALECT
) -> DataFrame:
    """Return ``book_count`` for ``year``. With no matches, the table dialect returns 0 and dataflow returns no rows."""
    books = ebooks.where(col("year") == year)
    grouped = books.groupBy("year") if dialect == DATAFLOW_DIALECT else books.groupBy()
    return grouped.agg(count_if(_is_counted(dialect)).alias("book_count")).drop("year")


def count_per_publisher(
    epublishing: DataFrame, dialect: Dialect = TABLE_DIALECT
) -> DataFrame:
    """Return ``book_count`` per ``editorial``, including the null group."""
    return epublishing.groupBy("editorial").agg(
        count_if(_is_counted(dialect)).alias("book_count")
    )


def get_books_by_publisher(
    ebooks: DataFrame, epublishing: DataFrame, publisher: str
) -> DataFrame:
    """Return the title, author and year of a publisher's books, once per matching ``epublishing`` row."""
    isbns = epublishing.where(col("editorial") == publisher).select("isbn")
    return skew_join(ebooks, isbns, ["isbn"]).drop("isbn")


def compare_dialects(publishing_lines: DataFrame) -> DataFrame:
    """Return each publisher's book count under both dialects and whether the counts match.

    A count is null if that dialect has no such group. Run this before migrating a report between dialects.
    """
    dialects = {"table_count": TABLE_DIALECT, "dataflow_count": DATAFLOW_DIALECT}
    count_flags = union_all(
        parse_lines(publishing_lines, SCHEMAS["epublishing"], dialect).select(
            "editorial", _is_counted(dialect).cast("int").alias(count_col)
        )
        for count_col, dialect in dialects.items()
    )
    counts = count_flags.groupBy("editorial").agg(
        *[F.sum(count_col).alias(count_col) for count_col in dialects]
    )
    return counts.withColumn("agree", equal_null(*dialects))
