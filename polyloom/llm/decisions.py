"""Join decisions computed on narrow rows back to the full documents, shuffling the text only once.

Ids may be null or duplicated, so the join key includes a hash of the whole row. Duplicate rows are
interchangeable, but each gets its own decision.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from polyloom.operators.joins import skew_join
from polyloom.plans.scratch import materialize_counting

_MAX_DECISIONS_PER_TASK = 256


def _columns_except(docs: DataFrame, *excluded: str) -> list[Column]:
    return [
        col(f"`{name.replace('`', '``')}`")
        for name in docs.columns
        if name not in excluded
    ]


def document_struct(docs: DataFrame) -> Column:
    """Pack all columns into a ``document`` struct, so their names cannot collide with an operator's own columns."""
    return struct(*_columns_except(docs)).alias("document")


def row_key(docs: DataFrame) -> Column:
    """Build the ``row_key`` struct from ``doc_id`` and a ``digest`` of all columns. The struct itself is never null."""
    metadata_json = to_json(struct(*_columns_except(docs, "text")))
    digest = xxhash64("text", isnull("text"), metadata_json)
    return struct(
        col("doc_id").cast("long").alias("doc_id"), digest.alias("digest")
    ).alias("row_key")


def _join_duplicate_documents(
    decisions_df: DataFrame, keyed_df: DataFrame
) -> DataFrame:
    """Deduplicate documents by ``row_key`` and join their decisions, reusing the deduplication's partitioning.

    Hot keys, which have too many decisions for one task, go through a separate skew join. Such keys are rare.
    """
    # Materialized keys have nullable fields. Cast up front, as an implicit cast in the join would reshuffle the text.
    cast_key = col("row_key").cast(decisions_df.schema["row_key"].dataType)
    deduplicated_df = keyed_df.withColumn("row_key", cast_key).dropDuplicates(
        ["row_key"]
    )
    is_hot_key = zeroifnull("_copies") > _MAX_DECISIONS_PER_TASK
    joined_df = deduplicated_df.join(decisions_df.where(~is_hot_key), "row_key")
    hot_decisions_df = decisions_df.where(is_hot_key)
    if hot_decisions_df.isEmpty():
        return joined_df
    hot_docs_df = deduplicated_df.join(
        hot_decisions_df.select("row_key").distinct(), "row_key", "left_semi"
    )
    return joined_df.unionByName(skew_join(hot_docs_df, hot_decisions_df, ["row_key"]))


def join_documents(decisions_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the full ``document`` struct to ``decisions_df``, which must have one ``row_key`` per row of ``docs``."""
    duplicate_keys_df = (
        decisions_df.groupBy("row_key")
        .agg(count("*").alias("_copies"))
        .where("_copies > 1")
    )
    flagged_df = skew_join(decisions_df, duplicate_keys_df, ["row_key"], "left")
    flagged_df, num_duplicates = materialize_counting(
        flagged_df, "decisions", "_copies IS NOT NULL"
    )
    keyed_df = docs.select(row_key(docs), document_struct(docs))
    joined_df = (
        _join_duplicate_documents(flagged_df, keyed_df)
        if num_duplicates
        else skew_join(keyed_df, flagged_df, ["row_key"])
    )
    return joined_df.drop("row_key", "_copies")
