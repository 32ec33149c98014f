"""Run NumPy and Arrow code inside Spark tasks, on record batch slices of bounded size.

A task function yields its results as lists of columns, ordered to match its output schema.
"""

import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    collect_list,
    floor,
    greatest,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import polyloom
from polyloom.llm.ragged import Ragged
from polyloom.operators.joins import skew_join
from polyloom.plans.scratch import (
    materialize,
    release_materialized,
    generate_unique_name,
)

Columns = Sequence[Sequence | np.ndarray | pa.Array]

# Intermediate arrays use tens of times more memory than the slice itself.
SLICE_BYTES = 3 << 20
_SUM_BLOCK_SIZE = 1 << 14
_SUM_FAN_IN = 1024

_shipped_app_ids: set[str] = set()


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so that it does not have to be installed there."""
    context = spark.sparkContext
    package_dir = Path(polyloom.__file__).parent
    if context.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    archive = Path(
        SparkFiles.getRootDirectory(),
        generate_unique_name("package"),
        f"{generate_unique_name('polyloom')}.zip",
    )
    archive.parent.mkdir()
    with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.write(module, module.relative_to(package_dir.parent))
    context.addPyFile(str(archive))
    _shipped_app_ids.add(context.applicationId)


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Recursively halve a batch until each slice fits in ``max_bytes`` or has a single row."""
    if batch.nbytes > max_bytes and batch.num_rows > 1:
        yield from _split_batch(batch.slice(0, batch.num_rows // 2), max_bytes)
        yield from _split_batch(batch.slice(batch.num_rows // 2), max_bytes)
    elif batch.num_rows:
        yield batch


def _prepare_arrow_task(spark: SparkSession, schema: str) -> pa.Schema:
    _ship_package(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Call ``func`` once per partition with an iterator over its slices."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch_slice
            for batch in batches
            for batch_slice in _split_batch(batch, slice_bytes)
        ):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(run, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Call ``func`` on each slice."""
    return map_partitions(
        df,
        lambda batches: (out for batch in batches for out in func(batch)),
        schema,
        slice_bytes,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and call ``func`` on each group. The caller is responsible for bounding the group size."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def run(group: pa.Table) -> pa.Table:
        batches = [
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(group)
        ]
        return pa.Table.from_batches(batches, arrow_schema)

    return df.groupBy(*keys).applyInArrow(run, schema)


def arrow_struct_udf(
    spark: SparkSession,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    **inputs: Column,
) -> Column:
    """Return a struct column computed by ``func`` from ``inputs``, row for row. Other columns stay in the JVM."""
    arrow_schema = _prepare_arrow_task(spark, schema)
    names = list(inputs)

    def run(*columns: pa.Array) -> pa.Array:
        batches = _split_batch(pa.record_batch(list(columns), names=names), SLICE_BYTES)
        results = [
            pa.record_batch(list(func(batch)), schema=arrow_schema) for batch in batches
        ]
        return pa.concat_batches(results).to_struct_array()

    # Spark would re-evaluate a deterministic UDF for each filter or field that references its result.
    return arrow_udf(run, schema).asNondeterministic()(*inputs.values())


def rows_to_columns(rows: Sequence[tuple]) -> Iterator[Columns]:
    """Transpose rows into the columnar output of a task function. Yield nothing if there are no rows."""
    if rows:
        yield [list(column) for column in zip(*rows)]


def group_into_blocks(
    df: DataFrame, key: str, weight: Column, block_weight: int
) -> DataFrame:
    """Collect each key's rows into ``block`` arrays of about ``block_weight``, salting hot keys across many blocks.

    ``df`` is scanned twice and must not contain duplicate rows.
    """
    value_cols = [name for name in df.columns if name != key]
    salt_counts = df.groupBy(key).agg(
        ceil(F.sum(weight) / block_weight).alias("_lanes")
    )
    salt = pmod(xxhash64(*value_cols), greatest("_lanes", lit(1))).alias("_lane")
    blocks = (
        skew_join(df, salt_counts, [key])
        .groupBy(key, salt)
        .agg(collect_list(struct(*value_cols)).alias("block"))
    )
    return blocks.drop("_lane")


def sum_over_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None],
    dtype: type,
) -> np.ndarray | None:
    """Sum the equal-length vectors that ``func`` returns for each partition. Return None if there are none.

    Vectors are split into blocks and summed by a two-level tree aggregation, so only the final sum is collected
    to the driver and no task has to read a block from every partition.
    """
    schema = "lane int, block int, amounts binary"

    def compute_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (vector := func(batches)) is not None:
            bounds = np.append(np.arange(0, len(vector), _SUM_BLOCK_SIZE), len(vector))
            yield np.arange(len(bounds) - 1), Ragged(
                vector.astype(dtype), bounds
            ).to_binary()

    def sum_blocks(group: pa.Table) -> Iterator[Columns]:
        total = sum(
            np.frombuffer(blob.as_buffer(), dtype).astype(np.float64)
            for blob in group["amounts"]
        )
        yield [0], [group["block"][0].as_py()], [total.astype(dtype).tobytes()]

    blocks = map_partitions(df, compute_blocks, "block int, amounts binary")
    blocks = blocks.withColumn("lane", floor(spark_partition_id() / _SUM_FAN_IN))
    sums = materialize(
        map_groups(
            map_groups(blocks, ["block", "lane"], sum_blocks, schema),
            ["block"],
            sum_blocks,
            schema,
        ),
        "sums",
    )
    block_sums = sorted(sums.select("block", "amounts").collect())
    release_materialized(sums)
    return (
        np.concatenate([np.frombuffer(blob, dtype) for _, blob in block_sums])
        if block_sums
        else None
    )
