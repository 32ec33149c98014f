"""Incrementally update the staged albums and manager shares as new album rows and corrections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from polyloom.functions.numbers import percent
from polyloom.jobs.warehouse.staging import ALBUM_RULES, QUARANTINE_SCHEMA
from polyloom.operators.joins import union_all
from polyloom.operators.shares import with_group_totals
from polyloom.sources.tables import SCHEMAS
from polyloom.streaming.job import StreamJob, cached
from polyloom.streaming.tables import AppendTable, CountTable, KeyedTable
from polyloom.streaming.versions import get_latest_versions, get_version_changelog


class AlbumUpsert(StreamJob):
    """Quarantine invalid rows and upsert the rest, keeping the row with the highest ``change_no`` per album."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.albums = KeyedTable(
            spark, f"{location}/albums", SCHEMAS["albums"], ["pair"]
        )
        self.quarantine = AppendTable(
            spark, f"{location}/quarantine", QUARANTINE_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return union_all(
            [
                self._changes(stream.where(ALBUM_RULES.is_valid())),
                ALBUM_RULES.invalid_rows(stream),
            ]
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self._apply(batch.where("sign IS NOT NULL"), batch_id)
            self.quarantine.append(batch_id, batch.where("sign IS NULL"))

    def result(self) -> DataFrame:
        return self.albums.read().withColumn("release_year", year("rel_date"))

    def _changes(self, valid_df: DataFrame) -> DataFrame:
        return get_latest_versions(valid_df, "pair", col("change_no")).withColumn(
            "sign", lit(1)
        )

    def _apply(self, changes_df: DataFrame, batch_id: int) -> None:
        self.albums.put(batch_id, changes_df.where("sign = 1"))


class ManagerShares(AlbumUpsert):
    """Upsert albums and count them per year and manager. A correction retracts the album from its previous count."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = "release_year int, manager bigint, manager_albums bigint"
        self.counts = CountTable(
            spark, f"{location}/counts", schema, ["release_year", "manager"]
        )

    def _changes(self, valid_df: DataFrame) -> DataFrame:
        return get_version_changelog(
            valid_df, "pair", col("change_no"), ["rel_date", "manager"]
        )

    def _apply(self, changes_df: DataFrame, batch_id: int) -> None:
        super()._apply(changes_df, batch_id)
        deltas_df = changes_df.selectExpr(
            "year(rel_date) AS release_year", "manager", "sign AS manager_albums"
        )
        self.counts.add(batch_id, deltas_df)

    def result(self) -> DataFrame:
        counts_df = with_group_totals(
            self.counts.read(),
            {"year_albums": ["release_year"]},
            weight="manager_albums",
        )
        return counts_df.withColumn(
            "pct", percent(col("manager_albums"), col("year_albums"))
        )
