"""Backfill an incremental job from a stored table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand

from polyloom.plans.scratch import new_scratch_path, generate_unique_name
from polyloom.session import session_settings
from polyloom.sources import files
from polyloom.streaming.job import StreamJob, read_inbox_stream


def replay(job: StreamJob, df: DataFrame, num_deliveries: int = 3) -> DataFrame:
    """Replay all rows of ``df`` through a job, unchanged and in arbitrary order, and return its result.

    Rows are randomly split into deliveries that are moved to the job's inbox one at a time. After each, the
    job resumes from its checkpoint, processes the new files and stops, as it would in a scheduled run.
    """
    spark = df.sparkSession
    staging_dir = new_scratch_path(spark, "deliveries")
    inbox_dir = f"{job.location}/inbox"
    assigned_df = df.withColumn("delivery", floor(rand(seed=0) * num_deliveries))
    # Allow a concurrent writer per delivery so that tasks can skip sorting by the partition column.
    with session_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(num_deliveries + 1)}
    ):
        assigned_df.write.partitionBy("delivery").parquet(staging_dir)
    for delivery_id in range(num_deliveries):
        delivery_dir = f"{staging_dir}/delivery={delivery_id}"
        if files.exists(spark, delivery_dir):
            files.rename_path(
                spark, delivery_dir, f"{inbox_dir}/{generate_unique_name('delivery')}"
            )
            job.catch_up(read_inbox_stream(spark, inbox_dir, df.schema))
    return job.result()
