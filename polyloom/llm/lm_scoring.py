"""Score texts with a self-attention language model trained on the corpus itself.

Words are ASCII-lowercased and encoded as subword ids. The model trains for one epoch, split into a few stages of
increasing size. In each stage, every task trains a replica on its own shard of the texts, and the replicas'
parameters are averaged (McDonald, Hall and Mann, 2010). Content hashes determine the stage, shard and training
order, so the model is independent of the input partitioning and of any held-out text.

Each text also gets a baseline score from a unigram model with add-one smoothing. The vocabulary grows with the
corpus, so only frequent words, whose number is bounded, are broadcast; rare words are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from polyloom.llm.attention import AttentionModel, Trainer
from polyloom.llm.ragged import Ragged, lengths_to_bounds
from polyloom.llm.tables import LARGE_ROW_WRITE_OPTIONS, select_id_and_text
from polyloom.llm.tasks import Columns, map_slices, sum_over_partitions
from polyloom.llm.vocabularies import Vocabulary
from polyloom.llm.words import dictionary_encode_words, lookup_word_indices, split_words
from polyloom.operators.joins import mark_join, skew_join
from polyloom.plans.scratch import materialize, release_materialized

# Bounds the broadcast size: at most N words can each have a relative frequency above 1/N.
_BROADCAST_WORDS = 1 << 20
_BROADCAST_WORD_BYTES = 32
_WORD_COUNTS = "word string, count long"
# Each distinct word is processed once per slice, so large slices amortize the cost.
_SLICE_BYTES = 10 << 20
# Factor by which the cumulative amount of training text grows with each stage.
_STAGE_GROWTH = 8
# Decay factor for class counts from earlier stages, which were collected with less accurate weights.
_COUNTS_KEPT = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters. Each replica trains on about ``replica_tokens`` tokens."""

    width: int = 8
    window: int = 12
    stride: int = 8
    stages: int = 3
    learning_rate: float = 0.12
    replica_tokens: int = 2_000_000
    seed: int = 0


def _token_id_dtype(vocabulary: Vocabulary) -> np.dtype:
    return np.min_scalar_type(vocabulary.encoder.size)


def _count_words(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield word counts, using the empty string as the end-of-text token."""
    counts = pc.value_counts(split_words(pc.ascii_lower(batch["text"]))[0])
    yield counts.field("values"), counts.field("counts")
    yield [""], [batch.num_rows]


def _encode_batch(
    vocabulary: Vocabulary, frequent: Broadcast, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield each text's subword ids, aggregates over its frequent words, and its remaining (rare) words."""
    distinct_words, codes = dictionary_encode_words(pc.ascii_lower(batch["text"]))
    ids = codes.substitute(vocabulary.word_encoder.encode(distinct_words)).ending_with(
        vocabulary.encoder.size
    )
    packed_ids = Ragged(
        ids.values.astype(_token_id_dtype(vocabulary)), ids.bounds
    ).to_binary()

    words, counts = frequent.value
    word_idx = lookup_word_indices(distinct_words, words)[codes.values]
    log_counts = codes.sums(np.append(np.log10(counts + 1.0), 0)[word_idx])
    n_frequent = codes.sums(word_idx >= 0).astype(np.int64)
    rare_words = pa.ListArray.from_arrays(
        lengths_to_bounds(codes.lengths - n_frequent),
        distinct_words.take(codes.values[word_idx < 0]),
    )
    yield batch["doc_id"], batch[
        "held_out"
    ], codes.lengths + 1, n_frequent, log_counts, rare_words, ids.lengths, packed_ids


def _train_replica(
    start: Broadcast,
    id_type: np.dtype,
    learning_rate: float,
    stage_tokens: int,
    parts: Iterator[pa.RecordBatch],
) -> np.ndarray | None:
    """Train one replica and return its class counts and weight delta, the latter scaled by its share of tokens."""
    trainer, n_tokens = None, 0
    for batch in parts:
        texts = Ragged.from_binary(batch["ids"], id_type)
        trainer = trainer or Trainer(start.value, learning_rate)
        trainer.learn(texts)
        n_tokens += len(texts.values)
    if trainer is None:
        return None
    trained = trainer.result()
    delta = trained.from_vector(
        (trained.to_vector() - start.value.to_vector()) * (n_tokens / stage_tokens)
    )
    return replace(delta, class_counts=trained.class_counts).to_vector()


def _train_model(
    texts: DataFrame, vocabulary: Vocabulary, config: TrainingConfig
) -> AttentionModel:
    """Train the model for one epoch over the ``ids`` column."""
    shape = config.width, config.window, config.stride
    model = AttentionModel.untrained(vocabulary.encoder.size + 1, *shape, config.seed)
    for stage, stage_tokens in sorted(
        texts.groupBy("stage").sum("n_subwords").collect()
    ):
        n_replicas = math.ceil(stage_tokens / config.replica_tokens)
        stage_df = texts.where(col("stage") == stage).select("draw", "ids")
        stage_df = stage_df.repartitionById(
            n_replicas, pmod(xxhash64("draw"), n_replicas).cast("int")
        )
        model_bc = texts.sparkSession.sparkContext.broadcast(model)
        learning_rate = config.learning_rate / 2**stage
        train_fn = partial(
            _train_replica,
            model_bc,
            _token_id_dtype(vocabulary),
            learning_rate,
            stage_tokens,
        )
        update = sum_over_partitions(
            stage_df.sortWithinPartitions("draw").select("ids"), train_fn, np.float32
        )
        model_bc.unpersist()
        decayed = replace(model, class_counts=model.class_counts * _COUNTS_KEPT)
        model = model.from_vector(decayed.to_vector() + update)
    return model


def _assign_training_stages(encoded: DataFrame, config: TrainingConfig) -> DataFrame:
    """Assign each row a training ``stage`` based on its pseudo-random ``draw`` hash.

    Duplicate rows share a hash. If together they would overload a replica, they are rehashed by row id to avoid skew.
    """
    key_stats = encoded.groupBy("draw").agg(
        F.sum("n_subwords").alias("tokens"), count("*").alias("rows")
    )
    hot_keys = materialize(
        key_stats.where(f"rows > 1 AND tokens > {config.replica_tokens}"),
        "crowded_draws",
    )
    new_hash = when(col("crowded"), xxhash64("row")).otherwise(col("draw"))
    rehashed = mark_join(encoded, hot_keys, ["draw"], "crowded").withColumn(
        "draw", new_hash
    )
    bucket = pmod("draw", _STAGE_GROWTH ** (config.stages - 1))
    is_after_stage = (
        (bucket >= _STAGE_GROWTH**stage).cast("int")
        for stage in range(config.stages - 1)
    )
    return rehashed.withColumn("stage", sum(is_after_stage, lit(0)))


def _score_batch(
    model: Broadcast, id_type: np.dtype, batch: pa.RecordBatch
) -> Iterator[Columns]:
    yield batch["row"], model.value.log10_probabilities(
        Ragged.from_binary(batch["ids"], id_type)
    )


def score_with_attention(
    docs: DataFrame,
    vocabulary_file: str,
    held_out: Column,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document, returning one row per input row.

    ``score`` is the model's log10 probability of the text's ``n_subwords`` ids, including the end-of-text token.
    ``base_score`` sums log10((c + 1) / (N + V + 1)) over the text's ``n_tokens`` tokens (its words plus end-of-text),
    where c is the token's training count, N (``train_tokens``) is the total count and V is the number of distinct
    training tokens. ``n_known`` is the number of the text's tokens with c > 0.

    A null text is treated as empty, so only its end-of-text token is scored. Rows with null or duplicate ids are
    processed normally, a null ``held_out`` is treated as false, and extra columns are ignored. With no training
    texts, the model is uniform over all ids.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.share(spark, vocabulary_file)
    texts = select_id_and_text(docs, coalesce(held_out, lit(False)).alias("held_out"))

    counts = map_slices(
        texts.where("NOT held_out").select("text"),
        _count_words,
        _WORD_COUNTS,
        _SLICE_BYTES,
    )
    counts = materialize(
        counts.groupBy("word").agg(F.sum("count").alias("count")), "word_counts"
    )
    totals = F.sum("count"), count("*"), F.sum(expr("if(word = '', count, 0)"))
    train_tokens, n_distinct, n_end_tokens = (
        total or 0 for total in counts.agg(*totals).first()
    )
    is_frequent = (col("count") > train_tokens / _BROADCAST_WORDS) & (
        octet_length("word") <= _BROADCAST_WORD_BYTES
    )
    frequent_counts = counts.where(is_frequent).toArrow()
    frequent_bc = spark.sparkContext.broadcast(
        (frequent_counts["word"].combine_chunks(), frequent_counts["count"].to_numpy())
    )

    schema = """doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, others array<string>,
        n_subwords long, ids binary"""
    key_cols = {
        "row": monotonically_increasing_id(),
        "draw": xxhash64(lit(config.seed), "doc_id", "ids"),
    }
    encoded = map_slices(
        texts, partial(_encode_batch, vocabulary, frequent_bc), schema, _SLICE_BYTES
    ).withColumns(key_cols)
    encoded = materialize(encoded, "encoded", LARGE_ROW_WRITE_OPTIONS)

    rare_words = encoded.select("row", explode("others").alias("word")).hint("merge")
    rare_aggs = count("*").alias("more_known"), F.sum(log10(col("count") + 1)).alias(
        "more_logs"
    )
    rare_stats = materialize(
        skew_join(rare_words, counts.where(~is_frequent), ["word"])
        .groupBy("row")
        .agg(*rare_aggs),
        "rare",
    )
    release_materialized(counts)

    model = _train_model(
        _assign_training_stages(encoded.where("NOT held_out"), config),
        vocabulary,
        config,
    )
    score_fn = partial(
        _score_batch, spark.sparkContext.broadcast(model), _token_id_dtype(vocabulary)
    )
    scores = map_slices(
        encoded.select("row", "ids"), score_fn, "row long, score double"
    )
    log_counts = col("log_counts") + zeroifnull("more_logs")
    scored = encoded.join(scores, "row").join(rare_stats, "row", "left")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_known") + zeroifnull("more_known") + int(n_end_tokens > 0)).alias(
            "n_known"
        ),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            log_counts
            + math.log10(n_end_tokens + 1)
            - col("n_tokens") * math.log10(train_tokens + n_distinct + 1)
        ).alias("base_score"),
        "score",
        "n_subwords",
    )
