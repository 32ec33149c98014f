"""Entry points for the order collection jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from polyloom.jobs.orders.collection import SPLIT_POINTS, import_and_answer
from polyloom.jobs.orders.stream import OrderImport
from polyloom.operators.ranking import compute_split_points
from polyloom.plans.scratch import create_scratch_output, new_scratch_path
from polyloom.sources.range_layout import RangeLayout
from polyloom.sources.tables import select_file_lines, read_table
from polyloom.streaming.replay import replay


def order_collection_run(
    spark: SparkSession, data_dir: str, country: str = "Spain"
) -> DataFrame:
    """Import the orders once, range-partitioned by country, then run count, group-by and lookup queries on them."""
    return import_and_answer(
        spark, data_dir, create_scratch_output(spark, "order_collection"), country
    )


def order_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing table into a stored collection and return the order count per country."""
    job = OrderImport(spark, new_scratch_path(spark, "order_stream"))
    return replay(job, read_table(spark, data_dir, "landing_lines"))
