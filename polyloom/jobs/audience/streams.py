"""Streaming jobs for ticket events. None uses a watermark, so late tickets are never dropped."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from polyloom.jobs.audience.profile import compute_client_loyalty
from polyloom.operators.joins import mark_join
from polyloom.session import STATE_CHANGELOG_CONF_KEY, session_settings
from polyloom.sources.tables import SCHEMAS, select_parties_by_kind
from polyloom.streaming.dedupe import deduplicate_stream
from polyloom.streaming.job import StreamJob, cached
from polyloom.streaming.tables import AppendTable, CountTable, KeyedTable

_CLIENT_KEY = ["client"]
_CONCERT_KEY = ["performer", "concert_date"]


class DailyTickets(StreamJob):
    """Count tickets per purchase date. Redelivered tickets are exact duplicates and are counted once."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = "purchase_day date, tickets bigint, anonymous_tickets bigint"
        self.days = CountTable(spark, f"{location}/days", schema, ["purchase_day"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        purchases = stream.selectExpr(
            "ticket_id",
            "date(purchased_at) AS purchase_day",
            "int(client IS NULL) AS anonymous_tickets",
        )
        return deduplicate_stream(purchases.where("purchase_day IS NOT NULL"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.days.add(batch_id, batch.withColumn("tickets", lit(1)))

    def result(self) -> DataFrame:
        return self.days.read()


class LoyalClients(StreamJob):
    """Track clients who have seen exactly one performer so far. Seeing a second removes the client permanently."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = "e_mail string, performer string, visits bigint"
        self.clients = KeyedTable(spark, f"{location}/clients", schema, ["e_mail"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return compute_client_loyalty(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.clients.put(batch_id, batch, present=col("performer").isNotNull())

    def result(self) -> DataFrame:
        return self.clients.read()


def judge_tickets(
    tickets: DataFrame, parties: DataFrame, concerts: DataFrame
) -> DataFrame:
    """Validate tickets and add an ``outcome`` column with the first rejection reason, or ``accepted``."""
    flagged_df = mark_join(
        tickets, select_parties_by_kind(parties, "client"), _CLIENT_KEY, "known_client"
    )
    flagged_df = mark_join(flagged_df, concerts, _CONCERT_KEY, "known_concert")
    outcome = (
        when(
            expr("client IS NULL OR performer IS NULL OR concert_date IS NULL"),
            "missing_value",
        )
        .when(~col("known_client"), "unknown_client")
        .when(~col("known_concert"), "unknown_concert")
        .otherwise("accepted")
    )
    return flagged_df.select(*tickets.columns, outcome.alias("outcome"))


class TicketValidation(StreamJob):
    """Validate each ticket once against the client and concert lookup tables, then accept or quarantine it."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        parties: DataFrame,
        concerts: DataFrame,
    ):
        super().__init__(spark, location)
        self.parties, self.concerts = parties, concerts
        schema = SCHEMAS["attendances"]
        self.accepted = AppendTable(spark, f"{location}/accepted", schema)
        self.quarantine = AppendTable(
            spark, f"{location}/quarantine", f"{schema}, outcome string"
        )

    @contextmanager
    def keeping_lookups(self) -> Iterator[None]:
        """Cache the distinct keys of both lookup tables so that Spark reuses them in ``mark_join``.

        The key sets grow with the tables, so they are persisted ``DISK_ONLY`` to leave executor memory for the joins.
        """
        client_keys = (
            select_parties_by_kind(self.parties, "client")
            .select(*_CLIENT_KEY)
            .distinct()
        )
        concert_keys = self.concerts.select(*_CONCERT_KEY).distinct()
        with cached(client_keys, StorageLevel.DISK_ONLY), cached(
            concert_keys, StorageLevel.DISK_ONLY
        ):
            yield

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query. Catch-up runs disable changelog checkpointing unless the session enables it.

        Spark compacts changelogs into state snapshots in the background of a long-running stream. A short run
        ends before that happens, so the next run would have to reinsert every ticket seen so far.
        """
        settings = (
            {}
            if interval
            else {
                STATE_CHANGELOG_CONF_KEY: self.spark.conf.get(
                    STATE_CHANGELOG_CONF_KEY, "false"
                )
            }
        )
        with session_settings(self.spark, settings):
            return super().start(stream, interval)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(judge_tickets(batch, self.parties, self.concerts)) as validated_df:
            self.accepted.append(batch_id, validated_df.where("outcome = 'accepted'"))
            self.quarantine.append(
                batch_id, validated_df.where("outcome <> 'accepted'")
            )

    def result(self) -> DataFrame:
        accepted_df = self.accepted.read().select(
            "ticket_id", lit("accepted").alias("outcome")
        )
        return accepted_df.union(self.quarantine.read().select("ticket_id", "outcome"))
