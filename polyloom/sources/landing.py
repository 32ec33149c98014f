"""Read raw files into the landing tables of numbered lines and pages that the import jobs consume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from polyloom.operators.ranking import with_row_number


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_id``, ``file_name`` and ``content``, with IDs ordered by file path, then line.

    Spark reads a file's blocks in arbitrary order but each block sequentially, so sorting by block offset and
    a monotonically increasing ID restores the original line order.
    """
    lines_df = spark.read.text(path).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("order_in_task"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("content"),
    )
    numbered_df = with_row_number(
        lines_df, ["path", "block", "order_in_task"], "line_id"
    )
    return numbered_df.select("line_id", "file_name", "content")


def read_saved_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read one response per file as ``page_id``, ``fetched_at`` and ``body``. Newer files get higher IDs."""
    responses_df = spark.read.text(path, wholetext=True).select(
        col("_metadata.file_modification_time").alias("saved"),
        col("_metadata.file_path").alias("path"),
        col("value").alias("body"),
    )
    numbered_df = with_row_number(responses_df, ["saved", "path"], "page_id")
    return numbered_df.select(
        "page_id", col("saved").cast("timestamp_ntz").alias("fetched_at"), "body"
    )
