"""Match text against wildcard patterns stored in a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    explode,
    explode_outer,
    length,
    like,
    lit,
    regexp_extract_all,
    replace,
    sequence,
    struct,
    substr,
    when,
)

from polyloom.operators.groups import earliest_by
from polyloom.operators.joins import anti_join, skew_join
from polyloom.plans.barriers import disable_broadcast
from polyloom.plans.scratch import materialize

# Up to this many patterns per key, testing each pattern directly is cheaper than exploding the text into substrings.
DIRECT_PATTERNS = 32


def _occurs_in(text: Column, pattern: Column) -> Column:
    """Check whether ``pattern`` occurs in ``text``. ``LIKE`` compiles a regex per row, so only wildcard patterns use it."""
    escaped = replace(pattern, lit("\\"), lit("\\\\"))
    like_match = like(text, concat(lit("%"), escaped, lit("%")))
    return when(pattern.contains("%") | pattern.contains("_"), like_match).otherwise(
        text.contains(pattern)
    )


def _with_pattern_anchors(patterns: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_anchor``, the literal segment of each ``_pattern`` shared by the fewest patterns with the same key.

    A pattern without wildcards is its own anchor. For keys with few patterns, every anchor is the empty string.
    """
    hot_keys = (
        patterns.groupBy(*keys)
        .agg(count("*").alias("_many"))
        .where(col("_many") > DIRECT_PATTERNS)
    )
    literal_segments = array_distinct(regexp_extract_all("_pattern", lit("[^%_]+"), 0))
    segments = skew_join(patterns, hot_keys, keys, "left")
    segments = segments.withColumn(
        "_anchor", explode_outer(when(col("_many").isNotNull(), literal_segments))
    )
    segments = materialize(segments.drop("_many"), "pattern_runs")

    anchor_counts = segments.groupBy(*keys, "_anchor").agg(count("*").alias("_holders"))
    sort_key = struct("_holders", -length("_anchor"), "_anchor")
    best_anchors = earliest_by(
        skew_join(segments, anchor_counts, [*keys, "_anchor"]),
        [*keys, "_pattern"],
        sort_key,
    )
    return best_anchors.drop("_holders").unionByName(
        segments.where("_anchor IS NULL").withColumn("_anchor", lit(""))
    )


def anti_join_on_pattern(
    rows: DataFrame,
    patterns: DataFrame,
    keys: Sequence[str],
    *,
    text: Column,
    pattern: Column
) -> DataFrame:
    """Return the rows whose ``text`` contains no match for any ``pattern`` with the same key.

    In a pattern, ``%`` matches any sequence of characters, ``_`` matches one character, and everything else is
    literal. Nulls never match.

    A pattern can only match a text that contains all of its literal segments. For keys with many patterns,
    one segment is added to the join key and matched against the text's substrings of the same length,
    so such a key costs roughly O(texts + patterns) instead of O(texts * patterns).
    """
    rows = rows.withColumn("_text", text)
    anchored = _with_pattern_anchors(
        patterns.select(*keys, pattern.alias("_pattern")).dropna().distinct(), keys
    )

    anchor_lengths = anchored.select(
        *keys, length("_anchor").alias("_width")
    ).distinct()
    last_start = when(col("_width") == 0, 1).otherwise(
        length("_text") - col("_width") + 1
    )
    substrings = (
        skew_join(
            rows.select(*keys, "_text").distinct(),
            anchor_lengths,
            keys,
            residual=last_start >= 1,
        )
        .withColumn("_start", explode(sequence(lit(1), last_start)))
        .select(*keys, "_text", substr("_text", "_start", "_width").alias("_anchor"))
    )
    is_match = _occurs_in(col("_text"), col("_pattern"))
    matched = skew_join(
        disable_broadcast(substrings), anchored, [*keys, "_anchor"], residual=is_match
    )
    return anti_join(rows, matched, [*keys, "_text"]).drop("_text")
