"""Queries that run each operator on a corpus directory, using the same settings as the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, lower, lpad, sha2

from polyloom.llm.decontamination import find_leaks
from polyloom.llm.lm_scoring import score_with_attention
from polyloom.llm.mixing import plan_mix
from polyloom.llm.neighbours import NeighbourIndex
from polyloom.llm.quality import compute_document_statistics, fit_quality_model
from polyloom.llm.sharding import plan_shards
from polyloom.llm.simhash import cluster_near_duplicates
from polyloom.llm.substring_dedup import remove_repeated_passages
from polyloom.llm.tables import in_fold, read_corpus_table, text_or_empty
from polyloom.llm.token_counts import count_tokens
from polyloom.llm.token_store import TokenStore
from polyloom.llm.vocabularies import vocabulary_path
from polyloom.llm.words import extract_words
from polyloom.plans.scratch import new_scratch_path

PIECE_VOCABULARY = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 3}
MIX_PARAMS = {"weights": (3, 1, 2), "share": 1.5, "max_repeats": 2}
NUM_SHARDS = 8
QUALITY_THRESHOLD = 0.7


def is_quality_holdout() -> Column:
    """Return whether a row is in the 25% holdout set excluded from quality classifier training."""
    return in_fold(4, 2)


def _read_texts(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )


def token_counts(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Return each document's exact token count and whether it exceeds the context length ``limit``."""
    counts_df = count_tokens(
        _read_texts(spark, data_dir), vocabulary_path(PIECE_VOCABULARY)
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
        "n_chunks",
    )


def substring_dedup(spark: SparkSession, data_dir: str, window: int = 50) -> DataFrame:
    """Return, per document, the number of words duplicating an earlier document's passage and a hash of the rest."""
    kept_sha256 = sha2(array_join(extract_words(text_or_empty()), " "), 256).alias(
        "kept_sha256"
    )
    return remove_repeated_passages(_read_texts(spark, data_dir), window).select(
        "doc_id", "n_words", "n_removed", kept_sha256
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return cluster_near_duplicates(
        _read_texts(spark, data_dir), **SIMHASH_PARAMS
    ).select("row_key.doc_id", fingerprint_hex, "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the size of the corpus."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan_df = plan_mix(_read_texts(spark, data_dir, "source"), **MIX_PARAMS)
    return plan_df.select(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = NUM_SHARDS
) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by byte size, and identical texts are co-located."""
    law_col = lit("bytes").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    plan_df = plan_shards(_read_texts(spark, data_dir), num_shards)
    return plan_df.select(
        "row_key.doc_id",
        "size",
        "text_crc32",
        law_col,
        "shard",
        "slot",
        grown_shard_col,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log-probability under an attention model and a word-count model, holding out one seventh."""
    return score_with_attention(
        _read_texts(spark, data_dir), vocabulary_path(PIECE_VOCABULARY), in_fold(7, 2)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the matched item and the evidence."""
    return find_leaks(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    ).drop("digest")


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids, and read back each document's position, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    store = TokenStore.write(
        _read_texts(spark, data_dir),
        path,
        vocabulary_path(WORD_VOCABULARY),
        EOS_TOKEN_ID,
    )
    return store.documents().drop("ids")


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, recall: float = 0.97
) -> DataFrame:
    """Return the approximate top ``k`` neighbours by inner product for every twentieth embedding, excluding itself."""
    index = NeighbourIndex.build(read_corpus_table(spark, data_dir, "embeddings"))
    queries_df = index.vectors.where("vec_id % 20 = 0")
    return index.search(queries_df, k, index.depth_for_recall(queries_df, k, recall))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's calibrated probability of being high quality, from a model trained on 75% of the labels."""
    stats_df = compute_document_statistics(_read_texts(spark, data_dir))
    model = fit_quality_model(
        stats_df,
        read_corpus_table(spark, data_dir, "labels").where(~is_quality_holdout()),
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return model.scores(stats_df).select(
        "doc_id", is_quality_holdout().alias("held_out"), "score", predicted
    )
