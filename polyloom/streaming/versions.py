"""Track the highest version per key in a stream with late-arriving data. Both functions require update output mode.

The latest versions are kept in Spark's state store, so a micro-batch processes only its own rows and never scans a table.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    current_timestamp,
    explode,
    expr,
    max_by,
    struct,
    unix_micros,
    when,
)


def get_latest_versions(stream_df: DataFrame, key: str, version: Column) -> DataFrame:
    """Emit each key's highest-version row if it supersedes all earlier batches. Stale and duplicate rows are dropped."""
    versioned_df = stream_df.select(
        key, struct(*stream_df.columns).alias("row"), version.alias("version")
    )
    # In a stream, current_timestamp() is the batch timestamp, which Spark logs and reuses on retry.
    versioned_df = versioned_df.withColumn("age", -unix_micros(current_timestamp()))
    latest = F.max(struct("version", "age", "row"))
    latest_df = versioned_df.groupBy(key).agg(
        latest.alias("winner"), F.min("age").alias("youngest")
    )
    return latest_df.where("winner.age = youngest").select("winner.row.*")


def get_version_changelog(
    stream_df: DataFrame, key: str, version: Column, retraction_cols: Sequence[str]
) -> DataFrame:
    """Emit new latest versions with ``sign`` 1 and retractions of the rows they supersede with ``sign`` -1.

    New versions are as in :func:`get_latest_versions`. Retractions populate only ``retraction_cols``, so summing
    ``sign`` maintains running counts by those columns. An aggregation cannot access its previous value, so the state
    also holds the version, batch timestamp and ``retraction_cols`` of each candidate. Only a key's highest-version
    row in an Arrow batch is a candidate, so a hot key adds one entry per Arrow batch rather than one per row.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Keep the highest version per key in each Arrow batch to reduce skew before the shuffle."""
        for batch in batches:
            sort_indices = pc.array_sort_indices(batch["version"], order="descending")
            encoded_keys = (
                batch["key"]
                .dictionary_encode(null_encoding="encode")
                .indices.take(sort_indices)
            )
            _, first_indices = np.unique(encoded_keys.to_numpy(), return_index=True)
            yield batch.take(sort_indices.take(first_indices))

    versioned_df = stream_df.select(
        col(key).cast("string").alias("key"),
        version.cast("long").alias("version"),
        struct(*stream_df.columns).alias("row"),
    )
    # In a stream, current_timestamp() is the batch timestamp, which Spark logs and reuses on retry.
    batch_time = current_timestamp()
    candidates_df = versioned_df.mapInArrow(
        deduplicate_batches, versioned_df.schema
    ).withColumn("arrived", batch_time)
    entry = struct(
        "version",
        "arrived",
        struct(*[col("row")[name].alias(name) for name in retraction_cols]).alias(
            "row"
        ),
    )
    latest_df = candidates_df.groupBy("key").agg(
        F.max("version").alias("version"),
        max_by("row", struct("version")).alias("row"),
        collect_set(entry).alias("entries"),
    )
    previous_entry = array_max(
        F.filter("entries", lambda entry: entry.arrived != col("now"))
    )
    changed_df = latest_df.withColumn("now", batch_time).withColumn(
        "former", previous_entry
    )
    changed_df = changed_df.where("former IS NULL OR NOT version <=> former.version")

    def build_output_column(name: str) -> Column:
        previous_value = col("former.row")[name] if name in retraction_cols else None
        return (
            when(col("sign") == 1, col("row")[name])
            .otherwise(previous_value)
            .alias(name)
        )

    changelog_df = changed_df.withColumn(
        "sign", explode(expr("IF(former IS NULL, array(1), array(1, -1))"))
    )
    return changelog_df.select(*map(build_output_column, stream_df.columns), "sign")
