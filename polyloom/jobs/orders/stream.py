"""Streaming import of order documents from the landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from polyloom.jobs.orders import documents
from polyloom.operators.joins import union_all
from polyloom.sources.tables import select_file_lines
from polyloom.streaming.job import StreamJob, cached
from polyloom.streaming.tables import AppendTable, CountTable, KeyedTable
from polyloom.streaming.versions import get_version_changelog


class OrderImport(StreamJob):
    """Incrementally maintain the order collection and its count per country.

    Orders are deduplicated by ID, keeping the lowest ``line_id``. If that line arrives late, it replaces the stored
    document, and the count moves from the old document's country to the new one's.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = f"{documents.COLLECTION_SCHEMA}, identity string"
        self.collection = KeyedTable(
            spark, f"{location}/collection", schema, ["identity"]
        )
        self.quarantine = AppendTable(
            spark, f"{location}/quarantine", documents.QUARANTINE_SCHEMA
        )
        self.countries = CountTable(
            spark, f"{location}/countries", "country string, n bigint", ["country"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed = documents.parse_orders(
            select_file_lines(stream, documents.ORDERS_FILE)
        )
        changelog = get_version_changelog(
            parsed.where("identity IS NOT NULL"),
            "identity",
            -col("line_id"),
            ["country"],
        )
        return union_all([changelog, documents.corrupt_lines(parsed)])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.quarantine.append(batch_id, batch.where("sign IS NULL"))
            self.collection.put(batch_id, batch.where("sign = 1"))
            self.countries.add(
                batch_id,
                batch.where("sign IS NOT NULL").selectExpr("country", "sign AS n"),
            )

    def result(self) -> DataFrame:
        return self.countries.read()
