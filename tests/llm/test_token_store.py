import itertools
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from polyloom.llm import queries, vocabularies
from polyloom.llm.re_pair import Grammar
from polyloom.llm.token_store import TokenStore
from polyloom.llm.vocabularies import Vocabulary, CachedWordEncoder, vocabulary_path
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    read_sample_table,
    words,
)
from tests.support import data_dir, make_df, collect_sorted


def make_reference_encoder(name):
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(name))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 40)),
        max_size=12,
    ),
    st.sampled_from([4, 49_408, 200_000]),
    st.data(),
)
def test_grammar_expands_any_range_to_original_tokens(runs, n_terminals, data):
    tokens = [
        n_terminals - 1 - token
        for phrase, repeats in runs
        for token in phrase * repeats
    ]
    grammar = Grammar.compress(np.array(tokens, np.int32), n_terminals)
    start = data.draw(st.integers(0, len(tokens)))
    for begin, stop in (
        (0, len(tokens)),
        (start, data.draw(st.integers(start, len(tokens)))),
    ):
        assert (
            grammar.expand(begin, stop, grammar.symbol_starts()).tolist()
            == tokens[begin:stop]
        )


def test_grammar_compresses_repeats_with_nested_rules():
    phrase = np.random.default_rng(0).integers(0, 1000, 200)
    grammar = Grammar.compress(
        np.concatenate([np.tile(phrase, 100), np.full(50_000, 7)]), 1000
    )
    assert len(grammar.sequence) < 100 and len(grammar.rules) < 300


def test_word_encoding_is_unchanged_after_cache_eviction(spark, monkeypatch):
    monkeypatch.setattr(vocabularies, "_REMEMBERED_BYTES", 3000)
    encoder = Vocabulary.share(spark, vocabulary_path(queries.WORD_VOCABULARY)).encoder
    cached_encoder = CachedWordEncoder(encoder)
    for seed in range(12):
        unique_words = sorted(
            {*words(generate_prose(seed, 150)), "ÞÿßÀ", "x^y", "ΟΔΟΣ", "µª"}
        )
        assert [
            ids.tolist() for ids in cached_encoder.encode(pa.array(unique_words))
        ] == encoder.encode(unique_words)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_and_support_range_reads(spark, tmp_path, name):
    rows = make_edge_case_rows() + [
        (n * 37 % 101, f" {generate_prose(n % 40, 90)}\ńit 's.,'t a.'s", "web")
        for n in range(101)
    ]
    path = str(tmp_path / "store")
    TokenStore.write(
        documents(spark, rows), path, vocabulary_path(name), end_id=1, shard_tokens=1500
    )
    store = TokenStore.open(spark, path)
    encode = make_reference_encoder(name)
    stored = sorted(store.documents().collect(), key=lambda doc: doc.start)
    assert Counter((doc.doc_id, *doc.ids) for doc in stored) == Counter(
        (row[0], *encode(row[1])) for row in rows
    )
    assert [doc.doc_id for doc in stored] == [None] * 3 + sorted(
        row[0] for row in rows if row[0] is not None
    )
    assert [*(doc.start for doc in stored), store.n_tokens] == [
        0,
        *itertools.accumulate(len(d.ids) for d in stored),
    ]

    tokens = [token for doc in stored for token in doc.ids]
    ranges = [
        (-5, 3),
        (0, 1),
        (700, 9000),
        (30_000, 30_017),
        (len(tokens) - 4, len(tokens) + 9),
    ]
    ranges_df = make_df(
        spark,
        "start long, stop long",
        [*ranges, (0, 1), (8, 8), (None, 4), (10**9, 10**9 + 1)],
    )
    assert collect_sorted(store.read_ranges(ranges_df)) == [
        (a, b, tokens[max(a, 0) : b]) for a, b in ranges
    ]


def test_empty_input_creates_empty_store_that_is_not_overwritten(spark, tmp_path):
    write_args = (
        documents(spark, []),
        str(tmp_path / "store"),
        vocabulary_path(queries.WORD_VOCABULARY),
        1,
    )
    store = TokenStore.write(*write_args)
    assert (store.n_tokens, store.documents().collect()) == (0, [])
    with pytest.raises(FileExistsError):
        TokenStore.write(*write_args)


def test_sample_corpus_round_trips(spark):
    encode = make_reference_encoder(queries.WORD_VOCABULARY)
    expected = []
    start = 0
    for doc in sorted(
        read_sample_table("documents", "sf0.001"), key=lambda doc: doc["doc_id"]
    ):
        ids = encode(doc["text"])
        expected.append(
            (
                doc["doc_id"],
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        start += len(ids)
    assert (
        collect_sorted(queries.token_store_round_trip(spark, data_dir("sf0.001")))
        == expected
    )
