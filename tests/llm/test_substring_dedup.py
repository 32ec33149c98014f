import random
from collections import Counter

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from polyloom.llm import check_sql, queries
from polyloom.llm.substring_dedup import remove_repeated_passages
from polyloom.llm.suffix_automaton import SuffixAutomaton
from polyloom.sources.tables import table_path
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    check_passthrough_and_count_rows,
    generate_prose,
    words,
)
from tests.support import data_dir, sort_rows, collect_sorted

SHORT_WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


def brute_force_dedup(rows, window):
    first_doc_by_ngram = {}
    for doc_id, text, _ in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        tokens = words(text)
        for start in range(len(tokens) - window + 1):
            first_doc_by_ngram.setdefault(tuple(tokens[start : start + window]), doc_id)
    for doc_id, text, _ in rows:
        tokens = words(text)
        starts = range(len(tokens) - window + 1) if doc_id is not None else []
        removed_positions = {
            i + offset
            for i in starts
            if first_doc_by_ngram[tuple(tokens[i : i + window])] < doc_id
            for offset in range(window)
        }
        yield doc_id, len(tokens), len(removed_positions), tuple(
            word for i, word in enumerate(tokens) if i not in removed_positions
        )


def outcome(result_df):
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(words(row.text)))
        for row in result_df.collect()
    )


@settings(deadline=None, database=None)
@given(st.lists(SHORT_WORD_LISTS, max_size=4), SHORT_WORD_LISTS, st.integers(0, 4))
def test_matching_statistics_count_only_earlier_documents(
    passages, query, query_doc_id
):
    earlier_texts = [b"".join(passage) for passage in passages[:query_doc_id]]
    expected = [
        max(
            n
            for n in range(stop + 1)
            if not n
            or any(b"".join(query[stop - n : stop]) in text for text in earlier_texts)
        )
        for stop in range(1, len(query) + 1)
    ]
    assert (
        list(
            SuffixAutomaton(enumerate(passages)).matching_statistics(
                query, query_doc_id
            )
        )
        == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 30], ids=["joined", "broadcast"])
def test_removes_overlapping_repeats_across_many_shards(spark, broadcast_bytes):
    """With a three-word vocabulary, most anchors first occur in a document that does not contain the full window."""
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("abc", (5, 3, 1), k=rng.randrange(70))) for _ in range(120)
    ]
    rows = [
        (rng.randrange(90), text, None) for text in [*texts, "a " * 9000, "a b " * 300]
    ]
    result_df = remove_repeated_passages(
        documents(spark, rows), 9, shard_words=500, broadcast_bytes=broadcast_bytes
    )
    assert outcome(result_df) == Counter(brute_force_dedup(rows, 9))


def test_deduplicates_edge_case_rows_and_widely_shared_passage(spark):
    shared_passage = generate_prose(7, 55)
    rows = make_edge_case_rows() + [
        (
            n,
            f"{generate_prose(100 + n, 30)}\n{shared_passage}\t{generate_prose(200 + n, 20)}",
            "web",
        )
        for n in range(40)
    ]
    rows.append(
        (9999, generate_prose(-1, 30_000).replace("Ta ", "Changed ", 25), "books")
    )
    assert outcome(remove_repeated_passages(documents(spark, rows))) == Counter(
        brute_force_dedup(rows, 50)
    )


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c", None),
        (2, "c d e", None),
        (3, "x\n a  b c d\te y\nb c", None),
        (4, None, None),
    ]
    result_df = remove_repeated_passages(documents(spark, rows), window=3).cache()
    assert collect_sorted(result_df, "doc_id", "text", "removed_spans") == [
        (1, "a b c", []),
        (2, "c d e", []),
        (3, "x\n y\nb c", [(1, 6)]),
        (4, None, []),
    ]
    assert (
        check_passthrough_and_count_rows(result_df, replaced=("n_words",)).total() == 4
    )


def test_no_documents(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_sample_corpus_matches_sql(spark):
    corpus_dir = data_dir("sf0.001")
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(corpus_dir, "documents")).create_view(
            "documents"
        )
        expected = sort_rows(connection.sql(check_sql.SUBSTRING_DEDUP_SQL).fetchall())
    assert collect_sorted(queries.substring_dedup(spark, corpus_dir)) == expected
    assert any(removed for _, _, removed, _ in expected)
