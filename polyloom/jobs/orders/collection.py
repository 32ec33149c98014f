"""Import orders once into a collection range-partitioned by country, which can then be queried repeatedly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from polyloom.jobs.orders import documents
from polyloom.operators.joins import union_all
from polyloom.sources.outputs import OutputFolder
from polyloom.sources.range_layout import RangeLayout
from polyloom.sources.tables import select_file_lines, read_table

SPLIT_POINTS = ("G", "N", "T")


def answer_questions(
    spark: SparkSession, collection_path: str, country: str
) -> DataFrame:
    """Return a collection's total count, counts per country and one country's documents, tagged by ``question``."""
    collection = RangeLayout.open(spark, collection_path)
    orders = collection.read()
    row_count = count("*").alias("n")
    results = {
        "find": collection.find(country).select("country", "line_id", "document"),
        "per_country": orders.groupBy("country").agg(row_count),
        "count": orders.agg(row_count),
    }
    return union_all(
        df.select(lit(name).alias("question"), "*") for name, df in results.items()
    )


def import_and_answer(
    spark: SparkSession,
    source_dir: str,
    output: OutputFolder,
    country: str,
    split_points: Sequence[str] = SPLIT_POINTS,
) -> DataFrame:
    """Import orders from the landing table into ``collection`` and ``quarantine``, then query the collection."""
    lines = select_file_lines(
        read_table(spark, source_dir, "landing_lines"), documents.ORDERS_FILE
    )
    valid_orders = documents.screen_orders(lines, output)
    path = output.path("collection")
    RangeLayout.write(
        valid_orders,
        path,
        "country",
        split_points,
        row_id="line_id",
        replace=output.replace,
    )
    return answer_questions(spark, path, country)
