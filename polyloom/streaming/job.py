"""Base class and helpers for incremental jobs that ingest files as they arrive in an inbox directory."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from polyloom.session import session_settings, get_streaming_conf


def read_inbox_stream(
    spark: SparkSession,
    inbox_dir: str,
    schema: str | StructType,
    max_batch_bytes: int = 64 << 30,
) -> DataFrame:
    """Stream Parquet files recursively from ``inbox_dir``, limiting the bytes read per micro-batch."""
    reader = spark.readStream.schema(schema)
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
    ).parquet(inbox_dir)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a ``with`` block. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


class StreamJob(ABC):
    """A restartable streaming job that stores its checkpoint and tables under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location

    def keeping_lookups(self) -> AbstractContextManager[None]:
        """Return a context manager within which static table lookups are reused across micro-batches."""
        return nullcontext()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful aggregation."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's result from its stored tables."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``, or ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._store_adaptively)
        )
        with session_settings(self.spark, get_streaming_conf(self.spark)):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.location}/checkpoint"
            )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()

    def _store_adaptively(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch with AQE enabled. Spark disables it in stateful streams, but downstream joins need it."""
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            self.store(batch_df, batch_id)
