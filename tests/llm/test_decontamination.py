import math
from collections import Counter

import numpy as np
import pytest

from polyloom.llm import queries
from polyloom.llm.decontamination import drop_leaks, find_leaks
from polyloom.llm.ragged import Ragged
from polyloom.llm.wand import Bm25Index
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    check_passthrough_and_count_rows,
    generate_prose,
    read_sample_table,
    words,
)
from tests.support import data_dir, make_df, collect_sorted

ITEMS_SCHEMA = "item_id long, text string"


def reference_bm25_scores(entries, query):
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    mean_length = sum(map(len, entries)) / len(entries)
    for entry in entries:
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        weights = {
            term: math.log(
                1 + (len(entries) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            * tf
            * 2.2
            / (tf + length_norm)
            for term, tf in Counter(entry).items()
        }
        yield sum(weights.get(term, 0) for term in set(query)) / sum(weights.values())


def embed_in_prose(text, seed, before=100):
    return f"{generate_prose(1000 + seed, before)} {text} {generate_prose(2000 + seed, 100)}"


@pytest.mark.parametrize("block_size", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.11, 0.43, 0.97])
def test_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    texts = [(rng.zipf(1.3, rng.integers(1, 25)) % 60).tolist() for _ in range(190)]
    entries = [list(range(60)), *texts[:150]]
    search_queries = [[], [-1], *texts[140:]]
    expected = [
        (query_id, entry_id, pytest.approx(score))
        for query_id, query in enumerate(search_queries)
        for entry_id, score in enumerate(reference_bm25_scores(entries, query))
        if score >= threshold
    ]
    index = Bm25Index(Ragged.from_lists(entries, np.int32), 60, block_size)
    assert (
        list(index.search(Ragged.from_lists(search_queries, np.int32), threshold))
        == expected
        != []
    )


@pytest.mark.parametrize("shard_bytes", [3000, 1 << 20], ids=["sharded", "whole"])
def test_finds_leaks_at_any_offset_and_ignores_vocabulary_overlap(spark, shard_bytes):
    items = [
        (n, generate_prose(500 + n, 400 if n == 0 else 20 + n * 3)) for n in range(15)
    ]
    rows = [
        (n, embed_in_prose(items[n % 15][1], n, before=n), "web") for n in range(140)
    ]
    edited_words = words(items[9][1])
    edited_words[15] = edited_words[30] = "other"
    rows += [
        (200, embed_in_prose(items[3][1].upper().replace(".", " !\n"), 1), "web"),
        (201, embed_in_prose(" ".join(edited_words), 2), "web"),
        (300, embed_in_prose(" ".join(sorted(words(items[5][1]))), 3), "web"),
        (301, embed_in_prose(" ".join(words(items[6][1])[:7]), 4), "web"),
    ]
    leaks_df = find_leaks(
        documents(spark, rows),
        make_df(spark, ITEMS_SCHEMA, items),
        shard_bytes=shard_bytes,
    )
    assert collect_sorted(leaks_df, "doc_id", "item_id") == [
        *((n, n % 15) for n in range(140)),
        (200, 3),
        (201, 9),
    ]


def test_question_and_answer_are_verified_separately(spark):
    # These benchmark items are synthetic.
    short_qa = "Which moon of Zorbla has glass rivers?", "Little Quenneth"
    long_qa = (
        "How many copper kettles did the ferryman of Ostrel carry across the salt marsh each winter?",
        "Nineteen",
    )
    items_df = make_df(
        spark,
        "item_id long, question string, answer string",
        [(1, *short_qa), (2, *long_qa), (3, None, None)],
    )
    texts = [
        f"{short_qa[0]} Answer: {short_qa[1]}.",
        short_qa[0],
        short_qa[1],
        long_qa[0],
        long_qa[1],
    ]
    leaks_df = find_leaks(
        documents(
            spark, [(n, embed_in_prose(text, n), None) for n, text in enumerate(texts)]
        ),
        items_df,
    )
    assert collect_sorted(
        leaks_df, "doc_id", "item_id", "question_overlap", "answer_overlap"
    ) == [(0, 1, 1, 1), (3, 2, 1, 0)]


def test_edge_case_rows_are_filtered_by_text_not_id(spark):
    item_text = generate_prose(77, 30)
    items_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [
            (None, item_text),
            (None, item_text),
            (1, None),
            (2, ""),
            (3, "?!"),
            (4, "One"),
        ],
    )
    contaminated_rows = [
        (9006, embed_in_prose(item_text, 1), "web"),
        (None, item_text, None),
        (None, item_text, None),
        (5, embed_in_prose(item_text, 2, 40_000), ""),
    ]
    assert check_passthrough_and_count_rows(
        drop_leaks(
            documents(spark, make_edge_case_rows() + contaminated_rows), items_df
        )
    ) == Counter(make_edge_case_rows())


def test_no_documents_or_no_items(spark):
    assert (
        drop_leaks(
            documents(spark, []),
            make_df(spark, ITEMS_SCHEMA, [(1, generate_prose(1, 20))]),
        ).collect()
        == []
    )
    assert check_passthrough_and_count_rows(
        drop_leaks(
            documents(spark, make_edge_case_rows()), make_df(spark, ITEMS_SCHEMA, [])
        )
    ) == Counter(make_edge_case_rows())


def test_sample_corpus(spark):
    items = [
        (item["item_id"], item["text"].casefold())
        for item in read_sample_table("benchmark")
    ]
    texts = [
        (doc["doc_id"], doc["text"].casefold())
        for doc in read_sample_table("documents")
    ]
    expected = sorted(
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item_text in items
        if item_text in text
    )
    assert (
        collect_sorted(
            queries.benchmark_leaks(spark, data_dir("sf0.01")), "doc_id", "item_id"
        )
        == expected
        != []
    )
