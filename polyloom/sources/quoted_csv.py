"""Read and write CSV with a header and standard quoting, for lossless text exchange with other tools.

Nulls are written as unquoted empty fields and empty strings as ``""``, so the two remain distinguishable.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from polyloom.sources.outputs import create_writer

# An explicit line separator stops Spark from normalizing carriage returns inside quoted fields.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable and are each read by a single task, so keep them small.
ROWS_PER_FILE = 250_000


def write_quoted_csv(df: DataFrame, path: str, *, replace: bool = False) -> None:
    """Write a directory of CSV files, each with a header row."""
    create_writer(df, path, replace).options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_quoted_csv(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read string columns by header name, in any position. Mismatched headers across files raise an error."""
    # By default Spark also reads "" as null. With a random nullValue, only unquoted empty fields become null.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue=uuid.uuid4().hex
    )
    return reader.csv(path).select(*columns)


def round_trip_csv(df: DataFrame, path: str, *, replace: bool = False) -> DataFrame:
    """Write string columns to CSV and read them back."""
    write_quoted_csv(df, path, replace=replace)
    return read_quoted_csv(df.sparkSession, path, df.columns)
