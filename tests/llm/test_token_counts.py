import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from polyloom.llm import queries
from polyloom.llm.token_counts import count_tokens
from polyloom.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    read_sample_table,
)
from tests.support import data_dir


def make_reference_counter(name):
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(
            model_file=vocabulary_path(name)
        )
        return lambda text: len(processor.encode(text or ""))
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def generate_chunk_boundary_text(seed):
    """Generate text whose chunk boundaries are likely to split a repeated run, special token or combining sequence."""
    rng = random.Random(seed)
    parts = [
        " ",
        "\n",
        "a",
        "ab",
        "-",
        "7",
        "'s",
        "é",
        "𓀀",
        "語",
        "<|endoftext|>",
        generate_prose(seed, 9),
    ]
    return "".join(rng.choice(parts) * rng.choice((1, 1, 2, 5, 41)) for _ in range(150))


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_counts_match_full_text_counts(spark, name):
    rows = make_edge_case_rows() + [
        (seed, generate_chunk_boundary_text(seed), "web") for seed in range(40)
    ]
    actual = count_tokens(
        documents(spark, rows), vocabulary_path(name), chunk_chars=401, overlap=128
    ).collect()
    count = make_reference_counter(name)
    assert Counter(row[:3] for row in actual) == Counter(
        (i, len((t or "").encode()), count(t)) for i, t, _ in rows
    )
    assert sum(row.n_chunks > 1 for row in actual) > 30


def test_overlap_widens_only_for_documents_with_misaligned_chunks(spark):
    plain_text = generate_prose(1, 2000)
    text_with_run = plain_text[:5000] + "=" * 701 + plain_text[5701:]
    docs_df = documents(spark, [(1, plain_text, None), (2, text_with_run, None)])
    plain_row, run_row = sorted(
        count_tokens(
            docs_df, vocabulary_path(queries.PIECE_VOCABULARY), 401, 128
        ).collect()
    )
    assert run_row.n_tokens == make_reference_counter(queries.PIECE_VOCABULARY)(
        text_with_run
    )
    assert 1 < run_row.n_chunks < plain_row.n_chunks / 4


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            documents(spark, []), vocabulary_path(queries.PIECE_VOCABULARY)
        ).collect()
        == []
    )


def test_rejects_chunk_size_smaller_than_two_overlaps(spark):
    with pytest.raises(ValueError, match="two overlaps"):
        count_tokens(
            documents(spark, []),
            vocabulary_path(queries.PIECE_VOCABULARY),
            chunk_chars=100,
            overlap=60,
        )


def test_sample_corpus_matches_reference_tokenizer(spark):
    count = make_reference_counter(queries.PIECE_VOCABULARY)
    sizes = [
        (doc["doc_id"], len(doc["text"].encode()), count(doc["text"]))
        for doc in read_sample_table("documents")
    ]
    actual = queries.token_counts(spark, data_dir("sf0.01")).collect()
    assert sorted(row[:4] for row in actual) == [
        (*size, size[2] > 4096) for size in sorted(sizes)
    ]
