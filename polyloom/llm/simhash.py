"""Near-duplicate detection with SimHash (Charikar, 2002) and meet-in-the-middle ball hashing.

Two fingerprints within the Hamming radius share a variant halfway between them. Each distinct fingerprint
therefore emits all variants within half the radius. Variants are bucketed, and collisions yield candidate pairs.

An odd radius ``2m + 1`` does not split evenly, so one side must flip an extra bit. Of ``2m + 1`` differing bits,
one fingerprint has at least ``m + 1`` set. Variants with more than ``m`` flips therefore only need to clear bits,
which misses no pairs and needs a quarter of the variants: about 570 instead of 2,081 for a radius of 3.

Variants are never shuffled. A fingerprint's variants fall into a few dozen buckets, so the fingerprint is
replicated to each of them and that bucket's variants are generated locally.

Only fingerprints close to a variant can emit it, so no variant becomes a hot key, regardless of the corpus. Every
bit contributes to the bucket id, so near duplicates are also distributed across many buckets.
"""

import itertools
import math
from collections.abc import Iterator
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    isnull,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh64_intdigest

from polyloom.llm.decisions import row_key, join_documents
from polyloom.llm.ragged import (
    Ragged,
    lengths_to_bounds,
    concat_ranges,
    find_run_bounds,
)
from polyloom.llm.tables import text_or_empty
from polyloom.llm.tasks import Columns, arrow_struct_udf, map_groups, map_slices
from polyloom.llm.words import split_words
from polyloom.operators.components import connected_components
from polyloom.operators.joins import skew_join
from polyloom.plans.barriers import spread, get_target_task_count
from polyloom.plans.scratch import (
    materialize,
    materialize_counting,
    release_materialized,
)

MAX_DISTANCE = 6

_BITS = 64
_HASH_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_SCRAMBLE = np.uint64(0x9E3779B97F4A7C15)

# Store each variant with the index of its flip mask, which takes less space than the source fingerprint.
_EMITTED = np.dtype([("variant", "<u8"), ("mask", "<u2")])
_VARIANTS_PER_BUCKET = 1 << 19
_BUCKETS_PER_TASK = 16
_MASKS_PER_STEP = 1 << 22
# The popcount of a group of six or more bits is roughly uniform modulo 4.
_WEIGHT_BASE = 4


def _hash_shingles(texts: pa.Array, shingle_words: int) -> Ragged:
    words, bounds = split_words(pc.ascii_lower(texts))
    joined = (
        pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0]
        .as_buffer()
        .to_pybytes()
    )
    word_starts = lengths_to_bounds(pc.binary_length(words).to_numpy() + 1)
    word_counts = np.diff(bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_starts = concat_ranges(bounds[:-1], shingle_counts)
    shingle_stops = np.minimum(
        shingle_starts + shingle_words, np.repeat(bounds[1:], shingle_counts)
    )
    spans = zip(
        memoryview(word_starts[shingle_starts]),
        memoryview(word_starts[shingle_stops] - 1),
    )
    hashes = (xxh64_intdigest(joined[start:stop], _HASH_SEED) for start, stop in spans)
    return Ragged(
        np.fromiter(hashes, "<u8", len(shingle_starts)),
        lengths_to_bounds(shingle_counts),
    )


def _compute_fingerprints(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    hashes = _hash_shingles(batch["text"], shingle_words)
    histogram_offsets = hashes.owners() * 256
    bit_counts = [
        np.bincount(histogram_offsets + byte, minlength=len(hashes) * 256).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.values.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > hashes.lengths[:, None]
    return [np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()]


@cache
def _build_flip_masks(max_distance: int) -> tuple[np.ndarray, int]:
    """Return all masks of up to ``ceil(max_distance / 2)`` bits, sorted by popcount, and the number of inner masks.

    Inner masks are those with at most ``max_distance // 2`` bits set.
    """
    bits = [1 << position for position in range(_BITS)]
    flip_counts = range((max_distance + 1) // 2 + 1)
    masks = np.array(
        [
            sum(flipped_bits)
            for n in flip_counts
            for flipped_bits in itertools.combinations(bits, n)
        ],
        np.uint64,
    )
    return masks, int(np.sum(np.bitwise_count(masks) <= max_distance // 2))


def _expected_variant_count(max_distance: int) -> float:
    """Return the average number of variants emitted per fingerprint."""
    masks, num_inner_masks = _build_flip_masks(max_distance)
    return num_inner_masks + (len(masks) - num_inner_masks) / 2 ** (
        max_distance // 2 + 1
    )


def _compute_bucket_ids(values: np.ndarray, buckets: int) -> np.ndarray:
    """Return the weighted sum of each value's set bits, modulo ``buckets``.

    Bits are split into just enough groups, weighted 1, 4, 16 and so on, to cover every bucket. Setting any bit in a
    group shifts the bucket id by the same offset, so a fingerprint's variants fall into only a few buckets.
    """
    num_groups = max(math.ceil(math.log(buckets, _WEIGHT_BASE)), 1)
    group_masks = np.array(
        [
            sum(1 << bit for bit in range(first_bit, _BITS, num_groups))
            for first_bit in range(num_groups)
        ],
        np.uint64,
    )
    weights = _WEIGHT_BASE ** np.arange(num_groups)
    return (np.bitwise_count(values[:, None] & group_masks) @ weights) % buckets


def _iter_submasks(mask: int) -> Iterator[int]:
    return map(
        sum,
        itertools.product(*[(0, 1 << bit) for bit in range(_BITS) if mask >> bit & 1]),
    )


@lru_cache(maxsize=1)
def _group_masks_by_offset(
    max_distance: int, buckets: int
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each fingerprint-to-variant bucket offset to its mask indices and the bits each mask clears."""
    masks, num_inner_masks = _build_flip_masks(max_distance)
    submask_lists = [
        list(_iter_submasks(mask)) if i < num_inner_masks else [mask]
        for i, mask in enumerate(masks.tolist())
    ]
    submasks = Ragged.from_lists(submask_lists, np.uint64)
    mask_indices = submasks.owners()
    cleared_bits = submasks.values
    offsets = (
        _compute_bucket_ids(masks[mask_indices] ^ cleared_bits, buckets)
        - _compute_bucket_ids(cleared_bits, buckets)
    ) % buckets
    return {
        offset: (mask_indices[offsets == offset], cleared_bits[offsets == offset])
        for offset in np.unique(offsets).tolist()
    }


def _route_to_buckets(
    max_distance: int, buckets: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield bucket ids, each with the list of fingerprints whose variants can fall into that bucket."""
    offsets = np.array(list(_group_masks_by_offset(max_distance, buckets)))
    fingerprints = batch["fingerprint"].to_numpy()
    for chunk in np.array_split(
        fingerprints, math.ceil(len(fingerprints) * len(offsets) / _VARIANTS_PER_BUCKET)
    ):
        bucket_ids = (
            _compute_bucket_ids(chunk.view(np.uint64), buckets)[:, None] + offsets
        ).ravel() % buckets
        order = np.argsort(bucket_ids)
        bounds = find_run_bounds(bucket_ids[order])
        yield bucket_ids[order[bounds[:-1]]], pa.ListArray.from_arrays(
            bounds, chunk[order // len(offsets)]
        )


def _emit_variants(
    max_distance: int, buckets: int, bucket: int, fingerprints: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the fingerprints' variants that fall into ``bucket``, in chunks of bounded size."""
    masks, _ = _build_flip_masks(max_distance)
    offsets = (bucket - _compute_bucket_ids(fingerprints, buckets)) % buckets
    for offset, (mask_indices, cleared_bits) in _group_masks_by_offset(
        max_distance, buckets
    ).items():
        source_fingerprints = fingerprints[offsets == offset]
        flip_masks = masks[mask_indices]
        chunk_size = math.ceil(_MASKS_PER_STEP / len(flip_masks))
        for start in range(0, len(source_fingerprints), chunk_size):
            chunk = source_fingerprints[start : start + chunk_size]
            source_indices, flip_indices = np.nonzero(
                (chunk[:, None] & flip_masks) == cleared_bits
            )
            emitted = np.empty(len(source_indices), _EMITTED)
            emitted["variant"], emitted["mask"] = (
                chunk[source_indices] ^ flip_masks[flip_indices],
                mask_indices[flip_indices],
            )
            yield emitted


def _collisions(max_distance: int, emitted: np.ndarray) -> Iterator[Columns]:
    """Pair the fingerprints that share a variant with the fingerprint nearest to that variant.

    If any two of them are within the radius via this variant, the nearest is within half the radius of the variant
    and thus within the radius of all the others. This star graph gives the same connectivity as emitting all pairs.
    """
    masks, num_inner_masks = _build_flip_masks(max_distance)
    order = np.argsort(emitted["variant"])
    variant_counts = np.diff(find_run_bounds(emitted["variant"][order]))
    colliding = emitted[order[np.repeat(variant_counts > 1, variant_counts)]]
    colliding = colliding[np.lexsort((colliding["mask"], colliding["variant"]))]
    bounds = find_run_bounds(colliding["variant"])
    nearest_indices = np.repeat(bounds[:-1], np.diff(bounds))
    fingerprints = (colliding["variant"] ^ masks[colliding["mask"]]).view(np.int64)
    pairs = np.column_stack([fingerprints, fingerprints[nearest_indices]])
    pairs = pairs[
        (colliding["mask"][nearest_indices] < num_inner_masks)
        & (pairs[:, 0] != pairs[:, 1])
    ]
    yield list(np.unique(np.sort(pairs, axis=1), axis=0).T)


def _find_bucket_collisions(
    max_distance: int, buckets: int, group: pa.Table
) -> Iterator[Columns]:
    """Yield the collisions among one bucket's variants. Oversized buckets are hash-split into normal-sized parts."""
    fingerprints = pc.list_flatten(group["fingerprints"]).to_numpy().view(np.uint64)
    estimated_variants = (
        len(fingerprints)
        * _expected_variant_count(max_distance)
        / len(_group_masks_by_offset(max_distance, buckets))
    )
    num_parts = max(round(estimated_variants / _VARIANTS_PER_BUCKET), 1)
    for part in range(num_parts):
        emitted = _emit_variants(
            max_distance, buckets, group["bucket"][0].as_py(), fingerprints
        )
        if num_parts > 1:
            emitted = [
                chunk[((chunk["variant"] * _SCRAMBLE) >> 32) * num_parts >> 32 == part]
                for chunk in emitted
            ]
        yield from _collisions(max_distance, np.concatenate(list(emitted)))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, rows: int
) -> DataFrame:
    """Return verified ``src``, ``dst`` edges that connect any two ``fingerprint`` values within ``max_distance``.

    Not every such pair gets a direct edge, but each is connected by a path. ``rows`` is the input row count, used
    to choose the number of buckets.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The distance must be from 0 to {MAX_DISTANCE} bits; larger balls are too big to emit"
        )
    min_buckets = math.ceil(
        rows * _expected_variant_count(max_distance) / _VARIANTS_PER_BUCKET
    )
    num_tasks = max(
        get_target_task_count(fingerprints.sparkSession),
        min_buckets // _BUCKETS_PER_TASK,
    )
    buckets = num_tasks * max(math.ceil(min_buckets / num_tasks), 1)

    distinct_df = spread(fingerprints.select("fingerprint").distinct())
    route_batch = partial(_route_to_buckets, max_distance, buckets)
    bucketed_df = map_slices(
        distinct_df, route_batch, "bucket long, fingerprints array<long>"
    ).repartition(num_tasks, "bucket")
    candidates_df = map_groups(
        bucketed_df,
        ["bucket"],
        partial(_find_bucket_collisions, max_distance, buckets),
        "src long, dst long",
    )
    return candidates_df.distinct().where(
        bit_count(col("src").bitwiseXOR(col("dst"))) <= max_distance
    )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``row_key``, ``fingerprint`` (signed), ``component_id`` and ``is_first`` for each input row.

    ASCII letters are lowercased. A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the
    text's shingles. A text shorter than a shingle counts as one shingle. Null texts and texts without words have
    fingerprint 0 and are clustered like any other. Clusters are the connected components formed by linking
    fingerprints within Hamming distance ``max_distance``.

    ``component_id`` is the cluster's smallest ``doc_id``, and is null only if all its ids are. Exactly one row per
    cluster has ``is_first`` set, even with duplicate rows. Texts are never truncated, extra columns affect only
    ``row_key``, and empty input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    fingerprint_struct = arrow_struct_udf(
        docs.sparkSession,
        partial(_compute_fingerprints, shingle_words),
        "fingerprint long",
        text=text_or_empty(),
    )
    fingerprints_df = docs.select(
        row_key(docs), fingerprint_struct["fingerprint"].alias("fingerprint")
    )
    fingerprints_df, num_rows = materialize_counting(
        fingerprints_df.withColumn("row", monotonically_increasing_id()), "fingerprints"
    )

    components_df = connected_components(
        link_fingerprints(fingerprints_df, max_distance, num_rows)
    )
    component_lookup_df = components_df.select(
        col("node").alias("fingerprint"), "component"
    )
    members_df = skew_join(
        fingerprints_df, component_lookup_df, ["fingerprint"], "left"
    )
    members_df = materialize(
        members_df.withColumn("component", coalesce("component", "fingerprint")),
        "classes",
    )
    release_materialized(fingerprints_df)

    sort_key = struct(isnull("row_key.doc_id"), "row_key", "row")
    representatives_df = members_df.groupBy("component").agg(
        F.min(sort_key).alias("first")
    )
    return skew_join(members_df, representatives_df, ["component"]).select(
        "row_key",
        "fingerprint",
        col("first.row_key.doc_id").alias("component_id"),
        (col("row") == col("first.row")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row with the smallest id from each :func:`cluster_near_duplicates` cluster, with all its columns."""
    clusters_df = cluster_near_duplicates(docs, shingle_words, max_distance).select(
        "row_key", "is_first"
    )
    return join_documents(clusters_df, docs).where("is_first").select("document.*")
