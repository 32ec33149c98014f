"""A table range-partitioned by a string key, so that a point lookup scans only one partition."""

import bisect
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, size
from pyspark.sql.types import StructType

from polyloom.functions.numbers import percent
from polyloom.sources import files
from polyloom.sources.outputs import create_writer

_LAYOUT_METADATA_FILE = "_layout.json"


@dataclass(frozen=True)
class RangeLayout:
    """A range-partitioned table. A key's ``range_no`` is the number of split points <= the key, or 0 if null."""

    spark: SparkSession
    path: str
    key: str
    split_points: Sequence[str]
    schema: StructType

    @classmethod
    def write(
        cls,
        df: DataFrame,
        path: str,
        key: str,
        split_points: Sequence[str],
        *,
        row_id: str,
        replace: bool = False,
    ) -> "RangeLayout":
        """Write one partition directory per range, sorted by key.

        Using ``row_id`` as a secondary sort key spreads a hot key across multiple tasks and files within its range.
        """
        sorted_points = sorted(set(split_points))
        lower_bounds = F.filter(
            lit(sorted_points).cast("array<string>"), lambda point: point <= col(key)
        )
        ranged_df = df.withColumn("range_no", size(lower_bounds))
        sorted_df = ranged_df.repartitionByRange(key, row_id).sortWithinPartitions(
            "range_no", key, row_id
        )
        writer = create_writer(sorted_df, path, replace).option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("range_no").parquet(path)

        metadata = {
            "key": key,
            "split_points": sorted_points,
            "schema": ranged_df.schema.jsonValue(),
        }
        files.write_text(
            df.sparkSession, f"{path}/{_LAYOUT_METADATA_FILE}", json.dumps(metadata)
        )
        return cls(df.sparkSession, path, key, sorted_points, ranged_df.schema)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "RangeLayout":
        """Open a layout created by :meth:`write`."""
        metadata = json.loads(files.read_text(spark, f"{path}/{_LAYOUT_METADATA_FILE}"))
        return cls(
            spark,
            path,
            metadata["key"],
            metadata["split_points"],
            StructType.fromJson(metadata["schema"]),
        )

    def read(self) -> DataFrame:
        """Read all rows, including the ``range_no`` partition column."""
        return self.spark.read.schema(self.schema).parquet(files.escape_glob(self.path))

    def find(self, value: str | None) -> DataFrame:
        """Look up rows by key. Only one partition is listed, and sorted files enable Parquet data skipping."""
        range_no = 0 if value is None else bisect.bisect_right(self.split_points, value)
        partition_dir = f"{self.path}/range_no={range_no}"
        paths = (
            [files.escape_glob(partition_dir)]
            if files.exists(self.spark, partition_dir)
            else []
        )
        df = (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .withColumn("range_no", lit(range_no))
        )
        return df.where(col(self.key).eqNullSafe(value))

    def spread(self) -> DataFrame:
        """Return ``row_count``, ``pct`` of all rows, ``min_key`` and ``max_key`` per range, including empty ones."""
        stats_df = (
            self.read()
            .groupBy("range_no")
            .agg(
                count("*").alias("n"),
                F.min(self.key).alias("min_key"),
                F.max(self.key).alias("max_key"),
            )
        )
        ranges_df = self.spark.range(len(self.split_points) + 1, numPartitions=1)
        row_count = coalesce("n", lit(0))
        return (
            ranges_df.select(col("id").cast("int").alias("range_no"))
            .join(stats_df, "range_no", "left")
            .select(
                "range_no",
                row_count.alias("row_count"),
                percent(row_count, stats_df.agg(F.sum("n")).scalar()).alias("pct"),
                "min_key",
                "max_key",
            )
        )
