"""Exact substring deduplication: remove long passages found in an earlier document, using suffix automata.

Passages are grouped into reference shards of bounded size, a suffix automaton is built for each shard, and text is
streamed through the automata to compute matching statistics. Matches of at least one window are removed.

Matching all text against all automata would be quadratic, so text is routed by *anchor*: the minimum hash of a
window's word n-grams (a minimizer), which is the same for identical windows. The first occurrence of an anchor
goes into a reference shard, and its other occurrences are matched against that shard's automaton. Text whose anchor
appears in no other document is never shuffled. Hashes are only used for routing; removal requires an exact match.

A window missing from the first occurrence may still be duplicated among later ones. All of its copies fail to
match, so they are retried in the next pass, where the anchor is the hash of the whole window and its first
occurrence is therefore the correct reference.
"""

import itertools
import math
import pickle
import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    floor,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from polyloom.llm.decisions import document_struct
from polyloom.llm.ragged import concat_ranges, find_true_runs
from polyloom.llm.suffix_automaton import SuffixAutomaton
from polyloom.llm.tables import (
    LARGE_ROW_WRITE_OPTIONS,
    select_id_and_text,
    text_or_empty,
)
from polyloom.llm.tasks import (
    Columns,
    rows_to_columns,
    arrow_struct_udf,
    group_into_blocks,
    map_groups,
    map_slices,
)
from polyloom.llm.words import WORD_PATTERN, dictionary_encode_words
from polyloom.operators.joins import skew_join, union_all
from polyloom.plans.barriers import disable_broadcast
from polyloom.plans.scratch import (
    materialize,
    materialize_counting,
    materialize_with_sum,
    release_materialized,
)

# A passage is a section of a document's text starting at word index ``offset``.
_PASSAGE_KEY = ["doc_id", "digest", "offset"]
_PASSAGE_SCHEMA = "doc_id long, digest long, offset int"
_SPANS_TYPE = "array<struct<start int, stop int>>"

# Roles of an anchor occurrence: the first one, another with the same doc_id, or one with a larger doc_id.
_REFERENCE, _SAME_DOCUMENT, _LATER = range(3)

# Long documents are routed in chunks of this many windows, so that a single document cannot skew a shard.
_WINDOWS_PER_PASSAGE = 4096
_BLOCK_BYTES = 2 << 20
_HASH_BASE = 0x9E3779B97F4A7C15
_WORD_BYTES_RE = re.compile(WORD_PATTERN.encode())


def _hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram of ``length`` words by combining the hashes of two shorter n-grams that cover it."""
    hashes, covered = word_hashes, 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = (hashes[:-step] * _HASH_BASE + hashes[step:]) * _HASH_BASE
        hashes ^= hashes >> 29
        covered += step
    return hashes


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_anchors(
    window: int, anchor_words: int, seed: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield the ``[start, stop)`` range of each run of consecutive windows with the same anchor."""
    unique_words, codes = dictionary_encode_words(batch["text"])
    hashes = (
        xxh3_64_intdigest(word, seed)
        for word in unique_words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(hashes, np.uint64, len(unique_words))[codes.values]
    window_counts = np.maximum(codes.lengths - window + 1, 0)
    minima = _sliding_minimum(
        _hash_ngrams(word_hashes, anchor_words), window - anchor_words + 1
    )
    anchors = minima[concat_ranges(codes.bounds[:-1], window_counts)].view(np.int64)
    window_indices = concat_ranges(np.zeros_like(window_counts), window_counts)
    run_starts = np.flatnonzero(
        (window_indices % _WINDOWS_PER_PASSAGE == 0) | (anchors != np.roll(anchors, 1))
    )
    keys = batch.select(_PASSAGE_KEY).take(
        np.repeat(np.arange(len(window_counts)), window_counts)[run_starts]
    )
    starts = keys["offset"].to_numpy() + window_indices[run_starts]
    yield *keys.columns, anchors[run_starts], starts, starts + np.diff(
        run_starts, append=len(anchors)
    )


def _route_passages(
    passages: DataFrame, window: int, anchor_words: int, seed: int
) -> tuple[DataFrame, int]:
    """Return the passages that share an anchor with another document, and their count.

    Each entry in ``runs`` has a ``role`` and a routing key, ``home``, that determines its reference shard.
    """
    schema = f"{_PASSAGE_SCHEMA}, anchor long, start int, stop int"
    runs = materialize(
        map_slices(
            passages, partial(_find_anchors, window, anchor_words, seed), schema
        ),
        "anchors",
    )
    position = struct("doc_id", "digest", "start")
    anchor_stats = runs.groupBy("anchor").agg(
        F.min(position).alias("first"), F.max("doc_id").alias("last_doc")
    )
    shared = skew_join(runs, anchor_stats.where("first.doc_id < last_doc"), ["anchor"])
    role = (
        when(position == col("first"), _REFERENCE)
        .when(col("doc_id") == col("first.doc_id"), _SAME_DOCUMENT)
        .otherwise(_LATER)
    )
    routing_key = xxhash64(
        "first.doc_id", "first.digest", floor(col("first.start") / _WINDOWS_PER_PASSAGE)
    )
    run = struct(routing_key.alias("home"), role.alias("role"), "start", "stop")
    routes, count = materialize_counting(
        shared.groupBy(*_PASSAGE_KEY).agg(collect_set(run).alias("runs")), "routes"
    )
    release_materialized(runs)
    return routes, count


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged


def _extract_excerpts(window: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Extract the words covered by each contiguous range of windows with the same routing key and role."""
    excerpts = []
    for passage in batch.to_pylist():
        words = passage["text"].encode().split()
        offset = passage["offset"]
        runs = sorted(tuple(run.values()) for run in passage["runs"])
        for route, route_runs in itertools.groupby(runs, key=lambda run: run[:2]):
            for start, stop in _merge_spans(run[2:] for run in route_runs):
                excerpt = words[start - offset : stop - offset + window - 1]
                excerpts.append(
                    (
                        passage["doc_id"],
                        passage["digest"],
                        start,
                        *route,
                        len(excerpt),
                        b" ".join(excerpt),
                    )
                )
    return rows_to_columns(excerpts)


def _build_automaton(shard: pa.Table) -> Iterator[Columns]:
    passages = sorted(zip(shard["doc_id"].to_pylist(), shard["text"].to_pylist()))
    automaton = SuffixAutomaton(
        (doc_id, text.encode().split()) for doc_id, text in passages
    )
    yield [shard["shard"][0].as_py()], [pickle.dumps(automaton)]


def _match_excerpts(window: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield matched spans with a null ``text``, and ranges of unmatched windows with their text."""
    for serialized, block in zip(batch["automaton"], batch["block"]):
        automaton = pickle.loads(serialized.as_buffer())
        results = []
        for excerpt in block.as_py():
            doc_id, digest, offset = (excerpt[name] for name in _PASSAGE_KEY)
            words = excerpt["text"].encode().split()
            is_later = excerpt["role"] == _LATER
            lengths = automaton.matching_statistics(
                words, before=doc_id if is_later else doc_id + 1
            )
            matched = np.fromiter(lengths, np.int32, len(words))[window - 1 :] >= window
            for start, stop in find_true_runs(matched) if is_later else []:
                results.append(
                    (doc_id, digest, offset + start, offset + stop + window - 1, None)
                )
            for start, stop in find_true_runs(~matched):
                results.append(
                    (
                        doc_id,
                        digest,
                        offset + start,
                        None,
                        b" ".join(words[start : stop + window - 1]),
                    )
                )
        yield from rows_to_columns(results)


def _match_passages(
    routed: DataFrame, window: int, shard_words: int, broadcast_bytes: int
) -> tuple[DataFrame, int]:
    """Build the automata and match the routed text against them. Return the results and the unmatched range count."""
    schema = f"{_PASSAGE_SCHEMA}, home long, role int, n_words int, text string"
    is_reference = col("role") == _REFERENCE
    excerpts = map_slices(routed, partial(_extract_excerpts, window), schema).distinct()
    excerpts, n_words = materialize_with_sum(
        excerpts, "excerpts", when(is_reference, col("n_words"))
    )
    sharded = excerpts.withColumn(
        "shard", pmod("home", math.ceil(n_words / shard_words))
    ).drop("home", "n_words")

    automata = map_groups(
        sharded.where(is_reference),
        ["shard"],
        _build_automaton,
        "shard long, automaton binary",
    )
    automata, n_bytes = materialize_with_sum(
        automata, "automata", F.length("automaton"), LARGE_ROW_WRITE_OPTIONS
    )
    blocks = group_into_blocks(
        sharded.where(~is_reference), "shard", octet_length("text"), _BLOCK_BYTES
    )
    # Above the broadcast threshold, each automaton is shuffled only to the tasks that process its shard's blocks.
    hinted_automata = (
        broadcast(automata)
        if n_bytes <= broadcast_bytes
        else disable_broadcast(automata)
    )
    joined = skew_join(blocks, hinted_automata, ["shard"])
    matches = map_slices(
        joined,
        partial(_match_excerpts, window),
        f"{_PASSAGE_SCHEMA}, stop int, text string",
    )
    result = materialize_counting(matches, "matches", "text IS NOT NULL")
    release_materialized(excerpts, automata)
    return result


def _find_duplicate_spans(
    texts: DataFrame, window: int, shard_words: int, broadcast_bytes: int
) -> DataFrame:
    """Return the word ``spans`` duplicated from an earlier document, per ``doc_id`` and ``digest``. They may overlap."""
    passages = texts.where("doc_id IS NOT NULL").withColumn("offset", lit(0))
    matches = [passages.limit(0).withColumn("stop", lit(0))]
    for seed in itertools.count():
        routes, n_routed = _route_passages(
            passages, window, window if seed else math.ceil(window / 2), seed
        )
        if not n_routed:
            break
        results, n_unmatched = _match_passages(
            skew_join(passages, routes, _PASSAGE_KEY),
            window,
            shard_words,
            broadcast_bytes,
        )
        release_materialized(routes)
        matches.append(results.where("text IS NULL"))
        if not n_unmatched:
            break
        passages = results.where("text IS NOT NULL").drop("stop")
    spans = collect_set(struct(col("offset").alias("start"), "stop")).alias("spans")
    return union_all(matches).groupBy("doc_id", "digest").agg(spans)


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove each span of words along with its trailing whitespace."""
    starts = [*(word.start() for word in _WORD_BYTES_RE.finditer(text)), len(text)]
    bounds = [
        0,
        *(starts[word_index] for span in spans for word_index in span),
        len(text),
    ]
    return b"".join(text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))


def _remove_spans_batch(batch: pa.RecordBatch) -> Columns:
    results = []
    for text, raw_spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
        spans = _merge_spans((span["start"], span["stop"]) for span in raw_spans or [])
        deduped_text = _remove_spans(text, spans) if spans else text
        results.append(
            (
                deduped_text,
                len((text or b"").split()),
                sum(stop - start for start, stop in spans),
                spans,
            )
        )
    return next(rows_to_columns(results))


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    shard_words: int = 32_768,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Remove every sequence of at least ``window`` words that also appears in a document with a smaller ``doc_id``.

    Every input row is returned with the deduplicated ``text``, its original ``n_words``, ``n_removed``, and the
    maximal ``removed_spans`` as zero-based, half-open word ranges. These overwrite existing columns of the same
    name. Duplicates are detected on the input text by exact word comparison. Null and short texts are unchanged.
    Rows with the same id are not deduplicated against each other, and rows with a null id are excluded from
    matching. Texts are never truncated, and an empty input produces an empty result.

    A reference shard holds about ``shard_words`` words. The automata are broadcast if their total size is at most
    ``broadcast_bytes``; otherwise a shuffle join is used. Neither setting affects the result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    digest = xxhash64(text_or_empty()).alias("digest")
    spans = _find_duplicate_spans(
        select_id_and_text(docs, digest), window, shard_words, broadcast_bytes
    )
    keyed = select_id_and_text(docs, digest, document_struct(docs)).drop("text")
    schema = f"text string, n_words long, n_removed long, removed_spans {_SPANS_TYPE}"
    text = col("document.text").cast("binary")
    deduped = arrow_struct_udf(
        docs.sparkSession, _remove_spans_batch, schema, text=text, spans=col("spans")
    )
    joined = skew_join(keyed, spans, ["doc_id", "digest"], "left").select(
        "document", deduped.alias("cut")
    )
    result = col("document")
    for name in ("text", "n_words", "n_removed", "removed_spans"):
        result = result.withField(name, col("cut")[name])
    return joined.select(result.alias("result")).select("result.*")
