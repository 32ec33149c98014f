"""Detect benchmark items in training documents: retrieve candidates with BM25, then verify question and answer.

The items are indexed and broadcast, and every document passage is used as a query, so the corpus is scanned but
never shuffled. Passages overlap by 50%, and long items are indexed in chunks of at most half a passage, so every
occurrence of a chunk is fully contained in some passage. Case, punctuation and whitespace are ignored throughout.

BM25 ignores word order, so each candidate item is verified by matching its word n-grams against the text around
the passage. The overlap of a question or answer is the fraction of its words covered by matching n-grams.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, octet_length, xxhash64

from polyloom.llm.decisions import document_struct
from polyloom.llm.prefix_sums import with_prefix_sums
from polyloom.llm.ragged import Ragged, lengths_to_bounds, concat_ranges
from polyloom.llm.tables import select_id_and_text, text_or_empty
from polyloom.llm.tasks import Columns, rows_to_columns, map_slices
from polyloom.llm.wand import Bm25Index
from polyloom.llm.words import dictionary_encode_words, lookup_word_indices, split_words
from polyloom.operators.joins import skew_join, union_all
from polyloom.plans.scratch import materialize

_LEAKS_SCHEMA = """doc_id long, digest long, item_id long, bm25 double, question_overlap double, answer_overlap double,
    shared_words int"""
_SENTENCE_END = re.compile(r"[.?!]\s+|\n")
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a benchmark item as leaked.

    A passage of ``2 * stride`` words must retrieve the item with at least ``min_bm25`` times the item's self-score.
    Both the question and the answer must then reach ``min_overlap``, measured with n-grams of ``run_words`` words.
    Either part alone is sufficient if it reaches that overlap with at least ``lone_part_words`` matching words, which
    is too many to be a coincidence. Matches with fewer than ``min_words`` words in total are ignored; otherwise a
    short item such as "Yes." would flag much of the corpus.
    """

    min_bm25: float = 0.45
    stride: int = 64
    run_words: int = 4
    min_overlap: float = 0.5
    lone_part_words: int = 13
    min_words: int = 5


def _fold(texts: pa.Array) -> pa.Array:
    """Case-fold the texts and replace everything except letters, combining marks and digits with spaces."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\p{L}\p{M}\p{N}]+", " "
    )
    # Sharp s and final sigma do not round-trip through upper case, so normalize them explicitly.
    return pc.replace_substring(pc.replace_substring(normalized, "ß", "ss"), "ς", "σ")


def _split_off_last_sentence(text: str) -> tuple[str, str]:
    last_word_start = max(
        (word.start() for word in re.finditer(r"[^\W_]+", text)), default=0
    )
    split_at = max(
        (match.end() for match in _SENTENCE_END.finditer(text, 0, last_word_start)),
        default=len(text),
    )
    return text[:split_at], text[split_at:]


class _BenchmarkIndex:
    """A shard of benchmark items encoded as term ids, with a BM25 index over their chunks."""

    def __init__(self, items: list[tuple[int | None, str, str]], rule: LeakRule):
        self.rule = rule
        self.ids = [item_id for item_id, _, _ in items]
        self.terms, parts = dictionary_encode_words(
            _fold(pa.array([part for item in items for part in item[1:]], pa.string()))
        )
        self.words = Ragged(parts.values, parts.bounds[::2])
        self.question_words = parts.lengths[::2]

        n_chunks = -(-self.words.lengths // rule.stride)
        self.item_of_piece = item_idx = np.repeat(np.arange(len(items)), n_chunks)
        starts = (
            self.words.bounds[item_idx]
            + concat_ranges(0 * n_chunks, n_chunks)
            * self.words.lengths[item_idx]
            // n_chunks[item_idx]
        )
        chunks = Ragged(parts.values, np.append(starts, len(parts.values)))
        self.index = Bm25Index(chunks, len(self.terms)) if len(chunks) else None

    def verify(
        self, item_idx: int, context: np.ndarray
    ) -> tuple[int, float | None, float | None] | None:
        """Return the shared word count and the question and answer overlaps, or None if the item is not leaked.

        The overlap of an empty question or answer is None.
        """
        item_words = self.words[item_idx].tolist()
        context_words = context.tolist()
        question_length = int(self.question_words[item_idx])
        shared_counts, overlaps = [], []
        for part in (item_words[:question_length], item_words[question_length:]):
            n = min(self.rule.run_words, len(part))
            ngrams = set(zip(*(context_words[shift:] for shift in range(n))))
            match_starts = (
                start
                for start in range(len(part))
                if tuple(part[start : start + n]) in ngrams
            )
            shared_counts.append(
                len({pos for start in match_starts for pos in range(start, start + n)})
            )
            overlaps.append(shared_counts[-1] / len(part) if part else None)
        meets_overlap = [
            overlap is None or overlap >= self.rule.min_overlap for overlap in overlaps
        ]
        has_long_match = any(
            met and count >= self.rule.lone_part_words
            for met, count in zip(meets_overlap, shared_counts)
        )
        return (
            (sum(shared_counts), *overlaps)
            if (all(meets_overlap) or has_long_match)
            and sum(shared_counts) >= self.rule.min_words
            else None
        )


def _scan(shared_items: Broadcast, batch: pa.RecordBatch) -> Iterator[Columns]:
    benchmark: _BenchmarkIndex = shared_items.value
    stride = benchmark.rule.stride
    distinct_words, codes = dictionary_encode_words(batch["text"])
    terms, term_bounds = split_words(_fold(distinct_words))
    texts = codes.substitute(
        Ragged(lookup_word_indices(terms, benchmark.terms), term_bounds)
    )

    n_passages = np.maximum(-(-texts.lengths // stride) - 1, 1)
    doc_indices = np.repeat(np.arange(len(texts)), n_passages)
    offsets = concat_ranges(np.zeros_like(n_passages), n_passages) * stride
    lengths = np.minimum(texts.lengths[doc_indices] - offsets, 2 * stride)
    passages = Ragged(
        texts.values[concat_ranges(texts.bounds[doc_indices] + offsets, lengths)],
        lengths_to_bounds(lengths),
    )

    best_matches: dict[tuple[int, int], tuple] = {}
    for passage, chunk, score in benchmark.index.search(
        passages, benchmark.rule.min_bm25
    ):
        doc, item, offset = (
            int(doc_indices[passage]),
            int(benchmark.item_of_piece[chunk]),
            offsets[passage],
        )
        margin = len(benchmark.words[item])
        if overlap_stats := benchmark.verify(
            item, texts[doc][max(offset - margin, 0) : offset + 2 * stride + margin]
        ):
            candidate = overlap_stats[0], min(score, 1.0), *overlap_stats[1:]
            best_matches[doc, item] = max(
                candidate, best_matches.get((doc, item), candidate)
            )
    keys = list(zip(batch["doc_id"].to_pylist(), batch["digest"].to_pylist()))
    return rows_to_columns(
        [
            (*keys[doc], benchmark.ids[item], *scores, n_shared)
            for (doc, item), (n_shared, *scores) in best_matches.items()
        ]
    )


def _iter_benchmark_shards(
    benchmark: DataFrame, shard_bytes: int
) -> Iterator[list[tuple[int | None, str, str]]]:
    """Yield shards of deduplicated (id, question, answer) items, each at most ``shard_bytes`` plus one item."""
    text_cols = ["text"] if "text" in benchmark.columns else ["question", "answer"]
    texts = [coalesce(col(name), lit("")).alias(name) for name in text_cols]
    items = benchmark.select(
        col("item_id").cast("long").alias("item_id"), *texts
    ).distinct()
    item_bytes = octet_length(concat(*text_cols)).cast("long") + 8
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    shards = [items]
    if total_bytes > shard_bytes:
        with_offsets = materialize(
            with_prefix_sums(items, [], items.columns, before=item_bytes), "items"
        )
        starts = range(0, total_bytes, shard_bytes)
        shards = [
            with_offsets.where(
                col("before").between(start, start + shard_bytes - 1)
            ).drop("before")
            for start in starts
        ]
    for shard in shards:
        rows = sorted(
            map(tuple, shard.collect()),
            key=lambda row: (row[0] is None, row[0] or 0, row[1:]),
        )
        yield (
            rows
            if len(text_cols) == 2
            else [(item_id, *_split_off_last_sentence(text)) for item_id, text in rows]
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Return one row for each pair of a document row and a benchmark item leaked in it.

    The output has ``doc_id``, the text's ``digest``, ``item_id``, and the best match's ``bm25``, ``question_overlap``,
    ``answer_overlap`` and ``shared_words``. ``benchmark`` needs an ``item_id`` and either ``question`` and ``answer``
    columns or a ``text`` column. If a ``text`` has several sentences, the last one is treated as the answer. An empty
    question or answer has a null overlap.

    Texts are never truncated. Documents and items that are null or contain no words never match. Duplicate items
    count once, null ids are preserved, extra columns are ignored, and an empty input gives an empty result.

    Each index holds about ``shard_bytes`` of items. Larger benchmarks are sharded, with one corpus scan per shard.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs, xxhash64(text_or_empty()).alias("digest"))
    leak_dfs = [spark.createDataFrame([], _LEAKS_SCHEMA).limit(0)]
    for shard in _iter_benchmark_shards(benchmark, shard_bytes):
        if (shard_index := _BenchmarkIndex(shard, rule)).index:
            index_bc = spark.sparkContext.broadcast(shard_index)
            leak_dfs.append(
                materialize(
                    map_slices(
                        texts, partial(_scan, index_bc), _LEAKS_SCHEMA, _SLICE_BYTES
                    ),
                    "leaks",
                )
            )
            index_bc.unpersist()
    return union_all(leak_dfs)


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents whose own text is flagged by :func:`find_leaks`, preserving all columns."""
    join_keys = ["doc_id", "digest"]
    keyed_docs = select_id_and_text(
        docs, xxhash64(text_or_empty()).alias("digest"), document_struct(docs)
    ).drop("text")
    leaks = find_leaks(docs, benchmark, rule).select(join_keys).distinct()
    return skew_join(
        keyed_docs, leaks, join_keys, "left_anti", nulls_match=True
    ).select("document.*")
