"""Group pairs into adjacency lists, so that each key is shuffled once rather than once per pair."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from polyloom.operators.joins import skew_join
from polyloom.plans.scratch import materialize, release_materialized

# High-cardinality members make Parquet fall back from dictionary to plain encoding, which Snappy compresses poorly.
ADJACENCY_WRITE_OPTIONS = {"compression": "zstd"}


def adjacency_lists(
    pairs: DataFrame, key: str, member: str, target_size: int
) -> DataFrame:
    """Return each non-null ``key`` with a numeric ``id``, its distinct ``members`` and their count, ``degree``.

    A hot key with more than ``target_size`` rows is ``split`` into disjoint lists of roughly that size. These
    share one ``id``, and their ``degree`` is the key's row count, including duplicate pairs.
    """
    counts = (
        pairs.groupBy(key)
        .agg(count("*").alias("degree"))
        .where(col("degree") > target_size)
    )
    hot_keys = materialize(
        counts.withColumn("id", -1 - monotonically_increasing_id()), "hot_keys"
    )
    salt = pmod(xxhash64(member), ceil(col("degree") / target_size)).alias("piece")
    grouped = skew_join(pairs.select(key, member), hot_keys, [key], "left").groupBy(
        key, "id", "degree", salt
    )
    lists = grouped.agg(collect_set(member).alias("members")).select(
        key,
        coalesce("id", monotonically_increasing_id()).alias("id"),
        "members",
        coalesce("degree", array_size("members")).alias("degree"),
        col("id").isNotNull().alias("split"),
    )
    materialized = materialize(lists, "adjacency_lists", ADJACENCY_WRITE_OPTIONS)
    release_materialized(hot_keys)
    return materialized
