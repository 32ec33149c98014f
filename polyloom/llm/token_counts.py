"""Compute exact token counts for texts of any length by aligning overlapping chunks.

A long text is split into overlapping chunks, which are tokenized with offsets in separate tasks. Tokens near a
chunk boundary may be wrong, so adjacent chunks are spliced at a token that both contain at the same offsets. For
byte-pair encoding (BPE), such a splice point is provably stable:

* A token sequence is the encoding of its text if and only if each adjacent pair is the encoding of its own text.
  After splicing at a shared token, every adjacent pair comes from a single chunk's encoding, so this holds.
* If a pre-tokenizer splits the text first, the shared token must start a pre-token in both chunks. The split
  carries no state between pre-tokens, and merges never cross a pre-token boundary.

If adjacent chunks share no such token, for example inside a long run of one letter, the text is re-chunked with a
larger overlap. In the worst case it is encoded as a single chunk.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    lead,
    lit,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    when,
    zeroifnull,
)

from polyloom.llm.tables import (
    LARGE_ROW_WRITE_OPTIONS,
    select_id_and_text,
    text_or_empty,
)
from polyloom.llm.tasks import Columns, rows_to_columns, map_slices
from polyloom.llm.vocabularies import Vocabulary
from polyloom.operators.joins import semi_join, union_all
from polyloom.plans.barriers import spread
from polyloom.plans.scratch import (
    materialize_counting,
    materialize_with_sum,
    release_materialized,
)

# A chunk boundary can split a special token or a sequence normalised as a unit, so tokens in this margin are ignored.
_BOUNDARY_MARGIN_CHARS = 32
_CHUNK_GROWTH_FACTOR = 8
_UNCHUNKED_SLICE_BYTES = 1 << 20


def _count_unchunked(
    vocabulary: Vocabulary, batch: pa.RecordBatch
) -> Iterator[Columns]:
    yield batch["doc_id"], batch["n_bytes"], list(
        map(len, vocabulary.encoder.encode(batch["text"].to_pylist()))
    )


def _split_into_chunks(
    chunk_chars: int, overlap: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    for doc in batch.to_pylist():
        text = doc["text"]
        starts = range(0, max(len(text) - overlap, 1), chunk_chars - overlap)
        doc_fields = doc["row"], doc["doc_id"], doc["n_bytes"]
        yield from rows_to_columns(
            [
                (*doc_fields, start, text[start : start + chunk_chars])
                for start in starts
            ]
        )


def _encode_chunks(
    vocabulary: Vocabulary, overlap: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield each chunk's token count and how many tokens it would drop at each splice point in either overlap."""
    counts, heads, tails = [], [], []
    for offset, text in zip(batch["start"].to_pylist(), batch["text"].to_pylist()):
        count, splice_points = vocabulary.encoder.landmarks(text)
        head, tail = {}, {}
        head_stop = overlap - _BOUNDARY_MARGIN_CHARS
        tail_start = len(text) - overlap + _BOUNDARY_MARGIN_CHARS
        for token_index, start, stop, token in splice_points:
            if stop <= head_stop and start >= _BOUNDARY_MARGIN_CHARS:
                head[f"{offset + start} {offset + stop} {token}"] = token_index
            elif start >= tail_start and stop <= len(text) - _BOUNDARY_MARGIN_CHARS:
                tail[f"{offset + start} {offset + stop} {token}"] = count - token_index
        counts.append(count)
        heads.append(head)
        tails.append(tail)
    yield batch["row"], batch["doc_id"], batch["n_bytes"], batch[
        "start"
    ], counts, heads, tails


def _count_in_chunks(
    texts: DataFrame, vocabulary: Vocabulary, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return the spliced token count per ``row``, or null if any pair of adjacent chunks failed to align."""
    base_schema = "row long, doc_id long, n_bytes long, start long"
    chunks = spread(
        map_slices(
            texts,
            partial(_split_into_chunks, chunk_chars, overlap),
            f"{base_schema}, text string",
        ),
        "row",
        "start",
    )
    encoded = map_slices(
        chunks,
        partial(_encode_chunks, vocabulary, overlap),
        f"{base_schema}, tokens long, head map<string, int>, tail map<string, int>",
    )
    chunk_pairs = encoded.withColumn(
        "next", lead("head").over(Window.partitionBy("row").orderBy("start"))
    )
    splice_key = array_min(array_intersect(map_keys("tail"), map_keys("next")))
    chunk_pairs = chunk_pairs.withColumn(
        "lost", col("tail")[splice_key] + col("next")[splice_key]
    )
    spliced_count = F.sum(col("tokens") - zeroifnull("lost"))
    return chunk_pairs.groupBy("row", "doc_id", "n_bytes").agg(
        when(F.count("lost") == F.count("next"), spliced_count).alias("n_tokens"),
        F.count("*").alias("n_chunks"),
    )


def count_tokens(
    docs: DataFrame, vocabulary_file: str, chunk_chars: int = 32_768, overlap: int = 256
) -> DataFrame:
    """Count tokens, returning one row per document with ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks``.

    The count matches the tokenizer library's result for the full text, without adding special tokens. A null text
    is treated as empty. Rows with a null or duplicate id are counted like any other, extra columns are ignored,
    and an empty input produces an empty result.
    """
    if not 0 < 2 * overlap <= chunk_chars:
        raise ValueError("A chunk must hold two overlaps of positive length")
    vocabulary = Vocabulary.share(docs.sparkSession, vocabulary_file)
    texts = select_id_and_text(
        docs, octet_length(text_or_empty()).cast("long").alias("n_bytes")
    )
    is_long = col("n_bytes") > chunk_chars
    schema = "doc_id long, n_bytes long, n_tokens long"
    short_counts = map_slices(
        texts.where(~is_long),
        partial(_count_unchunked, vocabulary),
        schema,
        _UNCHUNKED_SLICE_BYTES,
    )
    results = [short_counts.withColumn("n_chunks", lit(1).cast("long"))]

    with_row_id = texts.where(is_long).withColumn("row", monotonically_increasing_id())
    long_texts, n_pending = materialize_with_sum(
        with_row_id, "long_texts", lit(1), LARGE_ROW_WRITE_OPTIONS
    )
    pending = long_texts
    while n_pending:
        counts = _count_in_chunks(pending, vocabulary, chunk_chars, overlap)
        counts, n_pending = materialize_counting(
            counts, "spliced_counts", "n_tokens IS NULL"
        )
        results.append(counts.where("n_tokens IS NOT NULL").drop("row"))
        pending = semi_join(long_texts, counts.where("n_tokens IS NULL"), ["row"])
        overlap *= _CHUNK_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, 4 * overlap)
    release_materialized(long_texts)
    return union_all(results)
