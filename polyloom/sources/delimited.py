"""Read and write plain delimited text with positional fields, no quoting and no whitespace trimming.

Spark's CSV reader cannot distinguish empty fields from nulls and skips blank lines, so lines are split with
column expressions instead. For values that may contain the delimiter or a line break, see ``quoted_csv``.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    split,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StructType

from polyloom.functions.numbers import parse_integer
from polyloom.plans.barriers import with_column_no_pushdown
from polyloom.sources.outputs import create_writer

_BYTE_ORDER_MARK = "\ufeff"
# The lower 33 bits of monotonically_increasing_id() hold the row index within the partition.
_ROWS_PER_PARTITION = 2**33


@dataclass(frozen=True)
class Dialect:
    """The null marker and field delimiter of a text format."""

    null_text: str
    separator: str = ","


# Warehouse text tables encode null as \N and preserve empty strings; dataflow scripts read empty fields as null.
TABLE_DIALECT = Dialect(null_text="\\N")
DATAFLOW_DIALECT = Dialect(null_text="")

# CSV options that let a catalog table preserve nulls, empty strings, quotes and leading or trailing whitespace.
TEXT_TABLE_OPTIONS = {
    "quoteAll": "true",
    "nullValue": TABLE_DIALECT.null_text,
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _try_cast(raw_value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return parse_integer(raw_value, data_type)
    return raw_value.try_cast(data_type)


def parse_lines(
    lines_df: DataFrame, schema: str | StructType, dialect: Dialect = TABLE_DIALECT
) -> DataFrame:
    """Parse ``content`` into typed columns. Missing or invalid fields become null; extra fields are dropped."""
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    parts = split("content", re.escape(dialect.separator), len(fields) + 1)
    raw_values = [
        nullif(get("_parts", position), lit(dialect.null_text))
        for position in range(len(fields))
    ]
    columns = [
        _try_cast(value, field.dataType).alias(field.name)
        for value, field in zip(raw_values, fields)
    ]
    return with_column_no_pushdown(lines_df, "_parts", parts).select(columns)


def format_lines(rows: DataFrame, dialect: Dialect = TABLE_DIALECT) -> DataFrame:
    """Serialize each row to a delimited ``content`` line, without quoting or escaping."""
    fields = [
        coalesce(rows[name].cast("string"), lit(dialect.null_text))
        for name in rows.columns
    ]
    return rows.select(concat_ws(dialect.separator, *fields).alias("content"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory into a ``content`` column, including blank lines."""
    return spark.read.text(path).toDF("content")


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    dialect: Dialect = TABLE_DIALECT,
) -> DataFrame:
    """Read a delimited file or directory, applying the schema by position."""
    return parse_lines(read_lines(spark, path), schema, dialect)


def write_lines(lines_df: DataFrame, path: str, *, replace: bool) -> None:
    """Write each ``content`` value as a line of text that round-trips unchanged.

    Readers treat U+FEFF at the start of a file as a byte order mark (BOM) and strip it. If a file's first line
    starts with that character, an extra BOM is prepended to preserve it.
    """
    is_first_row = monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
    bom = when(
        is_first_row & col("content").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    create_writer(lines_df.select(concat(bom, "content")), path, replace).option(
        "maxRecordsPerFile", 0
    ).text(path)


def write_delimited(
    rows: DataFrame, path: str, dialect: Dialect = TABLE_DIALECT, *, replace: bool
) -> None:
    """Write delimited part files and a ``_SUCCESS`` marker. ``path`` must not exist unless ``replace`` is set."""
    write_lines(format_lines(rows, dialect), path, replace=replace)
