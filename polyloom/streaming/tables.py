"""Parquet tables that are written incrementally, one micro-batch at a time.

Each batch writes only its own rows to a directory named after its batch ID, and readers see only committed
directories. After a restart, Spark retries the unfinished batch with the same ID and input. The retry reads
only earlier batches and overwrites its own directory, so no rows are lost or double-counted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from polyloom.operators.groups import latest_by
from polyloom.sources import files
from polyloom.sources.outputs import write_table

BATCHES_PER_SNAPSHOT = 32


class AppendTable:
    """An append-only table containing the rows of every batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path = spark, path
        self.schema = StructType.fromDDL(schema)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._read_folders(self._live_folders())

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch's rows, overwriting any previous attempt at that batch, and read them back."""
        typed_df = rows.select(
            *[col(field.name).cast(field.dataType) for field in self.schema]
        )
        return write_table(typed_df, self._batch_folder(batch_id), replace=True)

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self.path}/{batch_id:012d}-batch"

    def _live_folders(self, before: int | None = None) -> list[str]:
        """List the latest snapshot and subsequent batches, considering only batch IDs below ``before`` if given."""
        names = files.list_committed_dirs(self.spark, self.path)
        if before is not None:
            batch_ids = {name: int(name.partition("-")[0]) for name in names}
            if max(batch_ids.values(), default=before) > before:
                raise ValueError(
                    f"{self.path} has later batches than {before}; was the checkpoint lost?"
                )
            names = [name for name in names if batch_ids[name] < before]
        snapshot_indices = [
            index for index, name in enumerate(names) if name.endswith("snapshot")
        ]
        return names[max(snapshot_indices, default=0) :]

    def _read_folders(self, names: Sequence[str]) -> DataFrame:
        paths = [files.escape_glob(f"{self.path}/{name}") for name in names]
        return self.spark.read.schema(self.schema).parquet(*paths)


class _MergeOnReadTable(AppendTable):
    """A table whose batches are deltas that are merged on read and periodically compacted into a snapshot."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self._written_here: set[str] = set()

    def _fold(self, changes_df: DataFrame) -> DataFrame:
        raise NotImplementedError

    def read(self) -> DataFrame:
        """Read the merged table as of the last committed batch."""
        return self._fold(super().read())

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch's changes. Snapshots cover only earlier batches, which can no longer be retried."""
        previous_dirs = self._live_folders(before=batch_id)
        if self._is_snapshot_due(previous_dirs):
            self._retire_superseded()
            snapshot_path = f"{self.path}/{batch_id - 1:012d}-snapshot"
            write_table(
                self._fold(self._read_folders(previous_dirs)),
                snapshot_path,
                replace=True,
            )
            self._written_here.add(snapshot_path)
        written_df = super().append(batch_id, rows)
        self._written_here.add(self._batch_folder(batch_id))
        return written_df

    def _is_snapshot_due(self, dir_names: Sequence[str]) -> bool:
        """Check periodically whether the deltas have reached the base's size, which bounds write amplification."""
        if (
            len(dir_names) <= BATCHES_PER_SNAPSHOT
            or (len(dir_names) - 1) % BATCHES_PER_SNAPSHOT
        ):
            return False
        base_size, *delta_sizes = (
            files.get_size_bytes(self.spark, f"{self.path}/{name}")
            for name in dir_names
        )
        return sum(delta_sizes) >= base_size

    def _retire_superseded(self) -> None:
        """Delete this run's directories superseded by an earlier snapshot. The delay gives readers time to finish."""
        for dir_path in self._written_here.intersection(self.superseded_folders()):
            fs, hadoop_path = files.get_filesystem_and_path(self.spark, dir_path)
            fs.delete(hadoop_path, True)
            self._written_here.remove(dir_path)

    def superseded_folders(self) -> list[str]:
        """List the directories superseded by a snapshot. Those from earlier runs are not deleted automatically."""
        names = files.list_committed_dirs(self.spark, self.path)
        live_names = set(self._live_folders())
        return [f"{self.path}/{name}" for name in names if name not in live_names]


class CountTable(_MergeOnReadTable):
    """Running counts per key. Batches hold signed increments, and keys whose counts are all 0 are dropped."""

    def add(self, batch_id: int, increments_df: DataFrame) -> None:
        """Sum the increments per key and append them as one batch."""
        self.append(batch_id, self._fold(increments_df))

    def _fold(self, changes_df: DataFrame) -> DataFrame:
        count_cols = [name for name in self.schema.names if name not in self.keys]
        totals_df = changes_df.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in count_cols]
        )
        return totals_df.where(" OR ".join(f"`{name}` <> 0" for name in count_cols))


class KeyedTable(_MergeOnReadTable):
    """A table with one current row per key. In a change record, ``sign`` is 1 for an upsert and -1 for a delete."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, f"{schema}, batch_id bigint, sign int", keys)
        self.columns = self.schema.names[:-2]

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        return super().read().select(*self.columns)

    def put(
        self, batch_id: int, rows: DataFrame, present: Column | bool = True
    ) -> None:
        """Upsert ``rows`` (one per key), deleting the keys for which ``present`` is not true."""
        sign = when(lit(present), 1).otherwise(-1)
        self.append(
            batch_id, rows.withColumns({"batch_id": lit(batch_id), "sign": sign})
        )

    def _fold(self, changes_df: DataFrame) -> DataFrame:
        return latest_by(changes_df, self.keys, struct("batch_id", "sign")).where(
            "sign = 1"
        )
