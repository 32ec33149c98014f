"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory that also holds ``labels`` and
``benchmark``. Every stage preserves the document schema, except the last, which adds ``shard`` and ``slot``.
"""

from pyspark.sql import DataFrame, SparkSession

from polyloom.llm.decontamination import drop_leaks
from polyloom.llm.mixing import mix_documents
from polyloom.llm.quality import keep_good_documents
from polyloom.llm.queries import (
    MIX_PARAMS,
    QUALITY_THRESHOLD,
    NUM_SHARDS,
    SIMHASH_PARAMS,
    is_quality_holdout,
)
from polyloom.llm.sharding import shard_documents
from polyloom.llm.simhash import drop_near_duplicates
from polyloom.llm.tables import read_corpus_table
from polyloom.plans.scratch import materialize, release_materialized


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those whose text is null or has no words."""
    labels = read_corpus_table(spark, sf_dir, "labels").where(~is_quality_holdout())
    return keep_good_documents(docs, labels, QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id from each group of exact or near duplicates."""
    return drop_near_duplicates(docs, **SIMHASH_PARAMS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, regardless of id. Null text never matches."""
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to meet the target source weights. Null counts as its own source."""
    return mix_documents(docs, **MIX_PARAMS)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates and null text, a slot in a balanced shard. Duplicates stay together."""
    return shard_documents(docs, NUM_SHARDS)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs, previous_docs = materialize(stage(spark, docs, sf_dir), name), docs
        release_materialized(previous_docs)
    return docs
