"""Deduplicate a stream, no matter how late the duplicates arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle every copy of a row to one task, whereas an aggregation combines them
    map-side first. In a stream, ``current_timestamp()`` is the batch timestamp, which Spark logs and reuses
    on retry, so a row is new if and only if its first-seen and last-seen timestamps are equal.
    """
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped_df.groupBy(*stream_df.columns)
        .agg(is_new.alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )
