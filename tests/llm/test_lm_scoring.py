import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from polyloom.llm import lm_scoring, queries
from polyloom.llm.attention import AttentionModel, Trainer
from polyloom.llm.lm_scoring import TrainingConfig, score_with_attention
from polyloom.llm.ragged import Ragged
from polyloom.llm.vocabularies import Vocabulary, vocabulary_path
from tests.llm.corpus import (
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_prose,
    read_sample_table,
    words,
)
from tests.support import data_dir, sort_rows

SMALL_TRAINING_CONFIG = TrainingConfig(stages=2, replica_tokens=40_000)


def make_random_model(vocab_size=7):
    """Build a random model in double precision, so finite differences approximate its gradients accurately."""
    rng = np.random.default_rng(1)
    shapes = [
        param.shape
        for param in AttentionModel.untrained(vocab_size, 4, 6, 4, 0).parameters()
    ]
    return AttentionModel(
        *(rng.normal(size=shape) for shape in shapes[:-1]),
        rng.uniform(1, 9, shapes[-1]),
    )


def reference_score(model, tokens):
    stride, window = model.position_bias.shape
    padded = [model.end_token] * (window - stride + 1) + tokens
    log_prob = 0.0
    for position, token in enumerate(tokens):
        row = position % stride
        context = model.embeddings[
            padded[position - row : position + window - stride + 1]
        ]
        attention = np.exp(
            context @ (context[-1] @ model.query_key)
            + model.position_bias[row, : len(context)]
        )
        class_weights = (
            context[-1] + attention / attention.sum() @ context @ model.value
        ) ** 2 + 1e-4
        counts = model.class_counts + 1e-3
        log_prob += math.log10(
            class_weights / class_weights.sum() @ (counts[token] / counts.sum(axis=0))
        )
    return log_prob


def score(spark, rows, partitions=3):
    vocab_path = vocabulary_path(queries.PIECE_VOCABULARY)
    return score_with_attention(
        documents(spark, rows, partitions),
        vocab_path,
        col("doc_id") % 5 == 1,
        SMALL_TRAINING_CONFIG,
    )


def test_windows_score_each_token_once_from_preceding_context():
    model = make_random_model()
    rng = np.random.default_rng(2)
    texts = [
        [*rng.integers(0, 6, length).tolist(), 6] for length in (0, 1, 3, 4, 7, 8, 5000)
    ]
    scores = model.log10_probabilities(Ragged.from_lists(texts, np.uint16))
    assert scores == pytest.approx(
        [reference_score(model, text) for text in texts], rel=1e-5
    )


def test_next_token_probabilities_sum_to_one():
    prefix = [3, 1, 4, 1, 5]
    scores = make_random_model().log10_probabilities(
        Ragged.from_lists([prefix, *([*prefix, t] for t in range(7))], np.uint16)
    )
    assert np.sum(10 ** (scores[1:] - scores[0])) == pytest.approx(1)


def test_gradients_match_finite_differences():
    model = make_random_model()
    tokens, mask, _ = next(
        model.windows(Ragged.from_lists([[0, 1, 2, 3, 1, 6], [5, 4, 6]], np.uint16))
    )

    def compute_log_likelihood():
        trace = model.forward(tokens, model.class_totals())
        return np.log(trace.numerator / trace.denominator)[mask].sum()

    input_grads, *dense_grads, _ = model.backward(
        model.forward(tokens, model.class_totals()), mask
    )
    embedding_grads = np.zeros_like(model.embeddings)
    np.add.at(embedding_grads, tokens[:-1], input_grads.transpose(1, 2, 0))
    for param, gradient in zip(model.parameters(), [embedding_grads, *dense_grads]):
        for index in np.ndindex(param.shape):
            baseline = compute_log_likelihood()
            param[index] += 1e-7
            assert (compute_log_likelihood() - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-3
            )
            param[index] -= 1e-7


def test_attention_learns_context_beyond_previous_token():
    """Two random tokens alternate, so the next token is only predictable from the token two positions before it."""
    rng = np.random.default_rng(3)
    texts = Ragged.from_lists(
        [rng.integers(0, 4, 2).tolist() * 20 + [4] for _ in range(20_000)], np.uint16
    )
    trainer = Trainer(AttentionModel.untrained(5, 8, 12, 8, 0), learning_rate=0.1)
    trainer.learn(texts)
    bits_per_token = (
        -trainer.result().log10_probabilities(texts).sum()
        / len(texts.values)
        / math.log10(2)
    )
    assert bits_per_token < 1


def test_base_scores_for_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_BROADCAST_WORDS", 500)
    rows = (
        make_edge_case_rows()
        + [(n, generate_prose(n, 60), "web") for n in range(60)]
        + [(70, generate_prose(70, 100), None)] * 300
    )
    split_rows = [
        (doc_id, doc_id is not None and doc_id > 0 and doc_id % 5 == 1, text)
        for doc_id, text, _ in rows
    ]
    split_rows = [
        (doc_id, held_out, [*words(lower_ascii(text)), None])
        for doc_id, held_out, text in split_rows
    ]
    counts = Counter(
        token for _, held_out, tokens in split_rows if not held_out for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens),)
        for doc_id, held_out, tokens in split_rows
    ]
    scored_rows = score(spark, rows).collect()
    assert sort_rows(row[:6] for row in scored_rows) == [
        pytest.approx(row) for row in sort_rows(expected)
    ]
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_model_is_independent_of_held_out_texts_and_partitioning(spark):
    rows = [(n, generate_prose(n, 300), "web") for n in range(150)]
    modified_rows = [
        (n, "something else" if n % 5 == 1 else text, source)
        for n, text, source in reversed(rows)
    ]
    original_scores, modified_scores = (
        dict(
            score(spark, *args)
            .where("NOT held_out")
            .select("doc_id", "score")
            .collect()
        )
        for args in ((rows, 2), (modified_rows, 5))
    )
    assert original_scores == pytest.approx(modified_scores, rel=1e-6)


def test_token_distribution_is_uniform_without_training_data(spark):
    assert score(spark, []).collect() == []
    (row,) = score(spark, [(1, "never seen", None)]).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0.0)
    assert row.score == pytest.approx(-row.n_subwords * math.log10(32_001), rel=1e-5)


def test_model_beats_subword_unigram_baseline_on_held_out_sample(spark):
    scored_rows = queries.language_model_scores(spark, data_dir("sf0.01")).collect()
    held_out_ids = {row.doc_id for row in scored_rows if row.held_out}
    encoder = Vocabulary.share(spark, vocabulary_path(queries.PIECE_VOCABULARY)).encoder
    counts = {False: Counter(), True: Counter()}
    for doc in read_sample_table("documents"):
        counts[doc["doc_id"] in held_out_ids].update(
            *encoder.encode([" ".join(words(lower_ascii(doc["text"])))])
        )
    train_total = counts[False].total()
    unigram_score = sum(
        n * math.log10(max(counts[False][token], 0.5) / train_total)
        for token, n in counts[True].items()
    )
    assert 0.1 < len(held_out_ids) / len(scored_rows) < 0.2
    assert sum(row.score for row in scored_rows if row.held_out) > 0.92 * unigram_score
