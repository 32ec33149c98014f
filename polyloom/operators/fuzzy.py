"""An exact similarity join on edit distance.

Each string is split into equal segments. ``d`` edits affect at most ``d`` of them, so all other segments appear
unchanged in any string within that distance, offset by the preceding edits. For every possible edit layout,
each side therefore emits a signature of the segments that remain after excluding ``d`` of them.

Many strings may share a signature, such as names with the same long surname, so signatures are refined using
the excluded segments. If those are within ``d`` edits, deleting at most ``d`` characters from each makes them
equal. Only strings that share both a signature and a deletion variant are compared. There are no false negatives.
"""

import itertools
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    flatten,
    left,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    substr,
    transform,
    xxhash64,
)

from polyloom.functions.numbers import list_literal
from polyloom.operators.joins import skew_join, union_all
from polyloom.plans.barriers import disable_broadcast, spread
from polyloom.plans.scratch import materialize

NUM_SEGMENTS = 8
# Similar strings have similar prefixes, so truncating the excluded segments to this length loses no matches.
_SIGNATURE_CHARS = 16


def _enumerate_edit_layouts(
    max_distance: int, growths: Sequence[int]
) -> list[tuple[tuple[int, int], ...]]:
    """List every distribution of edits over segments, each as ``max_distance`` ``(segment, length delta)`` pairs."""
    layouts = set()
    single_edits = itertools.product(range(NUM_SEGMENTS), growths)
    for edits in itertools.combinations_with_replacement(single_edits, max_distance):
        segment_deltas = Counter()
        for segment, delta in edits:
            segment_deltas[segment] += delta
        padding = [
            (segment, 0)
            for segment in range(NUM_SEGMENTS)
            if segment not in segment_deltas
        ]
        layouts.add(tuple(sorted([*segment_deltas.items(), *padding][:max_distance])))
    return sorted(layouts)


def _build_signatures(
    df: DataFrame, max_distance: int, growths: Sequence[int]
) -> DataFrame:
    """Hash the unedited segments per string and layout, using the segment boundaries from before the edits.

    ``_rest`` holds a prefix of the concatenated excluded segments.
    """
    (text_col,) = df.columns
    layouts = list_literal(
        _enumerate_edit_layouts(max_distance, growths), "array<array<array<int>>>"
    )
    edited_segments = [col("_layout")[index][0] for index in range(max_distance)]
    length_deltas = [col("_layout")[index][1] for index in range(max_distance)]
    offsets = list(itertools.accumulate(length_deltas, initial=lit(0)))
    original_length = col("_length") - offsets[-1]

    def segment_start(segment: Column) -> Column:
        return (segment * original_length / NUM_SEGMENTS).cast("int")

    starts = [lit(0), *[segment_start(segment + 1) for segment in edited_segments]]
    ends = [*[segment_start(segment) for segment in edited_segments], original_length]
    unedited_parts = [
        substr(text_col, start + offset + 1, end - start)
        for start, end, offset in zip(starts, ends, offsets)
    ]
    with_length_df = spread(df.dropna().distinct()).withColumn(
        "_length", length(text_col)
    )
    signature = xxhash64(original_length, *edited_segments, *unedited_parts).alias(
        "_signature"
    )
    excluded_bounds = zip(ends, offsets, starts[1:], offsets[1:])
    excluded_parts = [
        substr(text_col, end + before + 1, start + after - end - before)
        for end, before, start, after in excluded_bounds
    ]
    excluded_prefix = left(concat(*excluded_parts), lit(_SIGNATURE_CHARS)).alias(
        "_rest"
    )
    return with_length_df.withColumn("_layout", explode(layouts)).select(
        text_col, signature, excluded_prefix
    )


def _expand_deletion_variants(signatures_df: DataFrame, max_distance: int) -> DataFrame:
    """Rehash each signature with every variant of ``_rest`` that has up to ``max_distance`` characters deleted."""

    def generate_deletions(text: Column) -> Column:
        return transform(
            sequence(lit(1), length(text) + 1),
            lambda pos: overlay(text, lit(""), pos, 1),
        )

    variants = array("_rest")
    for _ in range(max_distance):
        variants = array_distinct(flatten(transform(variants, generate_deletions)))
    variants_df = spread(signatures_df.distinct()).withColumn(
        "_rest", explode(variants)
    )
    return disable_broadcast(
        variants_df.withColumn("_signature", xxhash64("_signature", "_rest")).drop(
            "_rest"
        )
    )


def close_pairs(
    probe_df: DataFrame, target_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return all distinct probe-target pairs within ``max_distance`` edits, with their ``distance``.

    Each input must have a single string column, and the column names must differ. Probes emit about
    ``3 ** max_distance`` times more hashes than targets, so pass the smaller side as ``probe_df``.
    """
    if not 0 < max_distance <= NUM_SEGMENTS // 2:
        raise ValueError(f"max_distance must be between 1 and {NUM_SEGMENTS // 2}")
    (probe_col,), (target_col,) = probe_df.columns, target_df.columns
    signature_dfs = _build_signatures(
        probe_df, max_distance, growths=(-1, 0, 1)
    ), _build_signatures(target_df, max_distance, growths=(0,))
    tagged_df = union_all(
        df.select("_signature", lit(side).alias("side"))
        for side, df in enumerate(signature_dfs)
    )
    shared_df = (
        tagged_df.groupBy("_signature")
        .agg((F.min("side") < F.max("side")).alias("both"))
        .where("both")
    )
    shared_df = materialize(shared_df.drop("both"), "shared_signatures")
    variant_dfs = [
        _expand_deletion_variants(
            skew_join(df, shared_df, ["_signature"], "left_semi"), max_distance
        )
        for df in signature_dfs
    ]
    candidates_df = skew_join(*variant_dfs, ["_signature"])
    distance = levenshtein(probe_col, target_col, max_distance).alias("distance")
    return (
        candidates_df.select(probe_col, target_col, distance)
        .where("distance >= 0")
        .distinct()
    )
