"""Mix sources to target weights by systematic sampling (Madow, 1949), using only built-in DataFrame functions.

Each document maps to an interval whose length is its expected number of copies. A source's intervals are
concatenated from a single random offset, and a document is sampled once for every integer its interval crosses.
Its copy count is therefore the expected value rounded down or up, and rounding errors cancel instead of
accumulating: with documents sorted by size, a source deviates from its target by less than its largest document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from polyloom.llm.decisions import row_key, join_documents
from polyloom.llm.prefix_sums import with_prefix_sums
from polyloom.llm.tables import text_or_empty
from polyloom.llm.words import extract_words
from polyloom.operators.joins import skew_join
from polyloom.plans.scratch import (
    materialize,
    materialize_with_sum,
    release_materialized,
)

Weights = Mapping[str | None, float] | Sequence[float]

# Decimal sums are exact, so they do not depend on how rows are partitioned.
_EXACT_DECIMAL_TYPE = "decimal(16, 9)"
_OFFSET_STEPS = 10**9


def with_systematic_sample_counts(
    df: DataFrame,
    expected_copies: Column,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    seed: int,
) -> DataFrame:
    """Add a ``copies`` column by rounding ``expected_copies`` with systematic sampling within each group."""
    length = expected_copies.cast(_EXACT_DECIMAL_TYPE)
    offset = (pmod(xxhash64(lit(seed), *group_by), _OFFSET_STEPS) / _OFFSET_STEPS).cast(
        _EXACT_DECIMAL_TYPE
    )
    start = offset + col("_before").cast("decimal(30, 9)")
    copies = (floor(start + length) - floor(start)).cast("int")
    return (
        with_prefix_sums(df, group_by, order_by, _before=length)
        .withColumn("copies", copies)
        .drop("_before")
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = with_prefix_sums(sources, [], [asc_nulls_last("source")], rank=lit(1))
    weight_array = array(*(lit(float(weight)) for weight in weights))
    return ranked.withColumn("weight", weight_array[col("rank") % len(weights)]).drop(
        "rank"
    )


def _allocate_budget(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's cap (water-filling).

    Each target is ``min(cap, weight * level)`` for a common level. Sources saturate in ascending order of
    ``cap / weight``. For each source, assuming that all earlier sources are saturated gives a lower bound on the
    level. One of these assumptions holds, so the level is the maximum of the bounds.
    """
    cap = col("source_size") * float(max_repeats)
    order_by = [(cap / col("weight")).desc(), "source"]
    weighted = sources.where("weight > 0")
    cumulative = with_prefix_sums(
        weighted, [], order_by, open_size=col("source_size"), open_weight=col("weight")
    )
    total_size = weighted.agg(F.sum("source_size")).first()[0] or 0
    saturated_size = total_size - col("open_size") - col("source_size")
    lower_bound = (budget - saturated_size * float(max_repeats)) / (
        col("open_weight") + col("weight")
    )
    level = cumulative.agg(F.max(lower_bound)).first()[0] or 0.0
    return sources.withColumn("target", least(cap, col("weight") * level))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in the mix. Sizes and targets are measured in words.

    A budget of ``share`` times the corpus size is split across sources in proportion to their weights, with each
    target capped at ``max_repeats`` times its source's size. ``weights`` is either a mapping from source name to
    weight (unlisted sources get 0) or a sequence that is cycled over the sources in code point order, nulls last.

    Returns one row per input row, with its ``row_key``, ``source``, ``size`` and ``copies``, and its source's
    ``source_size``, ``weight`` and ``target``. A null source forms its own group, a null text has size 0, and a
    source with no words is never sampled. Duplicate rows and null ids are sampled normally. The result is
    deterministic for a given input and seed, regardless of partitioning, because ties in size are broken by a hash
    of the whole row. Documents are never split or truncated. An empty input gives an empty result.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, share, max_repeats) < 0:
        raise ValueError(
            "There must be weights, and no weight, share or repeat limit may be negative"
        )
    size = F.size(extract_words(text_or_empty())).cast("long").alias("size")
    doc_sizes, total_size = materialize_with_sum(
        docs.select(row_key(docs), "source", size), "sizes", "size"
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(_with_weights(sources, weights), "sources")
    with_targets = skew_join(
        doc_sizes,
        _allocate_budget(sources, share * total_size, max_repeats),
        ["source"],
        nulls_match=True,
    )
    expected_copies = zeroifnull(try_divide("target", "source_size"))
    order_by = ["size", xxhash64(lit(seed), "row_key"), "row_key"]
    plan = with_systematic_sample_counts(
        with_targets, expected_copies, ["source"], order_by, seed
    )
    release_materialized(doc_sizes, sources)
    return plan


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat each document by its copy count from :func:`plan_mix`, preserving all columns."""
    plan = plan_mix(docs, weights, share, max_repeats, seed).select("row_key", "copies")
    sampled = join_documents(plan, docs).where("copies > 0")
    return sampled.select("document", explode(sequence(lit(1), "copies"))).select(
        "document.*"
    )
