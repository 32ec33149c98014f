"""Store a corpus as a single stream of token ids, in Re-Pair compressed shards that support random access.

The store is a Parquet directory, so Spark's commit protocol protects it against executor loss on any file system.
Each row is a shard of whole documents, with these little-endian arrays as binary columns:

* ``rules``: the two symbols of each nonterminal, and ``sequence``: the compressed stream. Symbols are 16-bit, or
  32-bit for large vocabularies. Symbols below ``terminals`` are token ids.
* ``expansion_lengths``: the number of tokens each nonterminal expands to, as 32-bit integers.

``doc_ids`` and ``doc_lengths`` list the shard's documents. A shard starts ``offset`` tokens into its ``part``, the
partition that wrote it. ``_manifest.json`` is written last and records where each partition starts in the stream.
"""

import itertools
import json
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from polyloom.functions.numbers import list_literal
from polyloom.llm.ragged import Ragged, lengths_to_bounds
from polyloom.llm.re_pair import Grammar, symbol_dtype
from polyloom.llm.tables import LARGE_ROW_WRITE_OPTIONS, select_id_and_text
from polyloom.llm.tasks import (
    Columns,
    rows_to_columns,
    group_into_blocks,
    map_partitions,
    map_slices,
)
from polyloom.llm.vocabularies import Vocabulary
from polyloom.llm.words import dictionary_encode_words, separate_punctuation
from polyloom.operators.joins import skew_join
from polyloom.plans.barriers import disable_broadcast, get_target_task_count
from polyloom.plans.scratch import materialize
from polyloom.sources import files
from polyloom.sources.outputs import write_table

_SHARD_SCHEMA = """offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, terminals int, rules binary,
    expansion_lengths binary, sequence binary"""
_MANIFEST_FILE = "_manifest.json"
# Bucket size, in tokens, for the range join between requests and shards.
_TOKENS_PER_BUCKET = 1 << 20
# Each slice scans the entire word cache, so use large slices to amortise the cost.
_SLICE_BYTES = 10 << 20


def _encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> Ragged:
    if vocabulary.encoder.words_stand_alone:
        unique_words, codes = dictionary_encode_words(separate_punctuation(texts))
        return codes.substitute(vocabulary.word_encoder.encode(unique_words))
    return Ragged.from_lists(vocabulary.encoder.encode(texts.to_pylist()), np.int32)


def _group_into_shards(
    batches: Iterable[tuple[list, Ragged]], shard_tokens: int
) -> Iterator[tuple[list, Ragged]]:
    """Group whole documents into shards, closing each once it reaches ``shard_tokens``. The last may be smaller."""
    doc_ids, ids = [], Ragged.from_lists([], np.int32)
    for batch_doc_ids, batch_token_ids in batches:
        doc_ids = doc_ids + batch_doc_ids
        ids = ids.followed_by(batch_token_ids)
        while (n_docs := np.searchsorted(ids.bounds, shard_tokens)) <= len(ids):
            end = ids.bounds[n_docs]
            yield doc_ids[:n_docs], Ragged(ids.values[:end], ids.bounds[: n_docs + 1])
            doc_ids = doc_ids[n_docs:]
            ids = Ragged(ids.values[end:], ids.bounds[n_docs:] - end)
    if doc_ids:
        yield doc_ids, ids


def _compress_partition(
    vocabulary: Vocabulary,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    n_terminals = max(vocabulary.encoder.size, end_id + 1)
    offset = 0
    encoded = (
        (
            batch["doc_id"].to_pylist(),
            _encode_texts(vocabulary, batch["text"]).ending_with(end_id),
        )
        for batch in batches
    )
    for doc_ids, ids in _group_into_shards(encoded, shard_tokens):
        grammar = Grammar.compress(ids.values, n_terminals)
        arrays = (
            grammar.rules.tobytes(),
            grammar.lengths.tobytes(),
            grammar.sequence.tobytes(),
        )
        yield from rows_to_columns(
            [(offset, len(ids.values), doc_ids, ids.lengths, n_terminals, *arrays)]
        )
        offset += len(ids.values)


def _load_grammar(shard: dict) -> Grammar:
    dtype = symbol_dtype(shard["terminals"])
    rules = np.frombuffer(shard["rules"], dtype).reshape(-1, 2)
    sequence = np.frombuffer(shard["sequence"], dtype)
    return Grammar(
        shard["terminals"],
        rules,
        np.frombuffer(shard["expansion_lengths"], "<u4"),
        sequence,
    )


def _decode_documents(batch: pa.RecordBatch) -> Iterator[Columns]:
    for shard in batch.to_pylist():
        grammar = _load_grammar(shard)
        ids = Ragged(
            grammar.expand(0, shard["n_tokens"], grammar.symbol_starts()),
            lengths_to_bounds(shard["doc_lengths"]),
        )
        checksums = [zlib.crc32(document.astype("<u4")) for document in ids]
        id_lists = pa.ListArray.from_arrays(ids.bounds, ids.values)
        yield shard["doc_ids"], shard["first"] + ids.bounds[
            :-1
        ], ids.lengths, checksums, id_lists


def _decode_ranges(batch: pa.RecordBatch) -> Iterator[Columns]:
    for shard in batch.to_pylist():
        grammar = _load_grammar(shard)
        shard_start = shard["first"]
        segments = []
        symbol_starts = grammar.symbol_starts()
        for request in shard["block"]:
            start = max(request["start"] - shard_start, 0)
            stop = min(request["stop"] - shard_start, shard["n_tokens"])
            segments.append(
                (
                    request["start"],
                    request["stop"],
                    shard_start,
                    grammar.expand(start, stop, symbol_starts),
                )
            )
        yield from rows_to_columns(segments)


def _explode_range_buckets(start: Column, stop: Column) -> Column:
    return explode(
        F.sequence(
            floor(start / _TOKENS_PER_BUCKET), floor((stop - 1) / _TOKENS_PER_BUCKET)
        )
    )


@dataclass(frozen=True)
class TokenStore:
    """A persisted token store: its ``shards``, each with its stream offset in ``first``, and its total token count."""

    shards: DataFrame
    n_tokens: int

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        vocabulary_file: str,
        end_id: int,
        shard_tokens: int = 1 << 21,
    ) -> "TokenStore":
        """Tokenize each full text, append ``end_id``, and write to a new directory in ascending ``doc_id`` order.

        A null text is treated as empty and stored as just the end id. Null ids sort first, rows with the same id
        are ordered by text hash, and duplicate rows are kept. Documents are never split, so a shard may exceed
        ``shard_tokens`` by one document. Extra columns are ignored, and an empty input produces an empty store.
        """
        if end_id < 0 or shard_tokens < 1:
            raise ValueError(
                "The end id may not be negative, and a shard must hold at least one token"
            )
        spark = docs.sparkSession
        compress = partial(
            _compress_partition,
            Vocabulary.share(spark, vocabulary_file),
            end_id,
            shard_tokens,
        )
        # Break ties on the input partition id, so that heavily duplicated rows can be spread across tasks.
        texts = select_id_and_text(
            docs, spark_partition_id().alias("origin")
        ).withColumn("digest", xxhash64("text"))
        sort_keys = ["doc_id", "digest", "origin"]
        ordered = texts.repartitionByRange(
            get_target_task_count(spark), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        shards = map_partitions(
            ordered.select("doc_id", "text"), compress, _SHARD_SCHEMA, _SLICE_BYTES
        )
        written = write_table(
            shards.withColumn("part", spark_partition_id()),
            path,
            options=LARGE_ROW_WRITE_OPTIONS,
        )

        totals = dict(written.groupBy("part").sum("n_tokens").collect())
        lengths = (
            totals.get(partition_id, 0)
            for partition_id in range(max(totals, default=0) + 1)
        )
        manifest = {
            "part_starts": list(itertools.accumulate(lengths, initial=0)),
            "end_id": end_id,
        }
        files.write_text(spark, f"{path}/{_MANIFEST_FILE}", json.dumps(manifest))
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        """Open a store created by a successful :meth:`write`."""
        partition_starts = json.loads(
            files.read_text(spark, f"{path}/{_MANIFEST_FILE}")
        )["part_starts"]
        shards = spark.read.schema(f"{_SHARD_SCHEMA}, part int").parquet(
            files.escape_glob(path)
        )
        shard_start = list_literal(partition_starts, "array<bigint>")[
            col("part")
        ] + col("offset")
        return cls(
            shards.withColumn("first", shard_start).drop("part", "offset"),
            partition_starts[-1],
        )

    def documents(self) -> DataFrame:
        """Decode all documents into ``doc_id``, ``start`` (stream offset), ``n_tokens``, ``ids_crc32`` and ``ids``.

        The checksum is computed over the ids as little-endian unsigned 32-bit integers.
        """
        schema = (
            "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"
        )
        return map_slices(self.shards, _decode_documents, schema)

    def read_ranges(self, requests: DataFrame) -> DataFrame:
        """Return the ``ids`` of each distinct ``[start, stop)`` range, expanding only the symbols that cover it.

        Ranges may span documents and shards, and are clipped to the stream. Null or empty ranges produce no row.
        """
        start = greatest("start", lit(0))
        stop = least("stop", lit(self.n_tokens))
        ranges = (
            requests.selectExpr("bigint(start) AS start", "bigint(stop) AS stop")
            .dropna()
            .where(start < stop)
        )
        ranges = ranges.withColumn("stretch", _explode_range_buckets(start, stop))
        shard_end = col("first") + col("n_tokens")
        shard_buckets = self.shards.select(
            "first",
            "n_tokens",
            _explode_range_buckets(col("first"), shard_end).alias("stretch"),
        )
        overlaps = skew_join(
            ranges,
            shard_buckets,
            ["stretch"],
            residual=(start < shard_end) & (stop > col("first")),
        )
        overlaps = materialize(
            overlaps.select("first", "start", "stop").distinct(), "requests"
        )

        grammars = disable_broadcast(self.shards.drop("doc_ids", "doc_lengths"))
        joined = skew_join(
            group_into_blocks(overlaps, "first", stop - start, _TOKENS_PER_BUCKET),
            grammars,
            ["first"],
        )
        segments = map_slices(
            joined, _decode_ranges, "start long, stop long, first long, ids array<int>"
        )
        sorted_segments = array_sort(collect_list(struct("first", "ids")))
        return segments.groupBy("start", "stop").agg(
            flatten(sorted_segments["ids"]).alias("ids")
        )
