"""Match records to knowledge base entities and enrich them with the matched entities' properties."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    struct,
    when,
)

from polyloom.functions.dates import extract_year
from polyloom.functions.names import name_key
from polyloom.functions.text import join_sorted
from polyloom.operators.joins import skew_join
from polyloom.plans.barriers import with_column_no_pushdown
from polyloom.plans.scratch import materialize


def reconcile(
    df: DataFrame, entities: DataFrame, *, key: str, birth_date: str
) -> DataFrame:
    """Match rows to entities by name key, adding ``status``, ``entity`` and ``candidate_count``.

    ``entities`` has one row per ``entity`` and ``name``, with an array of ``birth_years``. A row's candidates
    are the entities with the same key, narrowed to those with the same birth year if there are any. The status
    is ``unmatched``, ``matched`` or ``ambiguous`` for zero, one or several candidates, and ``entity`` is set
    only for a match.

    Candidates are aggregated per key and per key and year before the join, so common names cause no fan-out.
    """
    keyed_entities = with_column_no_pushdown(entities, key, name_key("name")).where(
        col(key) != ""
    )
    # A null year represents all entities with the key, so a single aggregation produces both counts.
    years = explode(array_append(coalesce("birth_years", array()), None)).alias("_year")
    summary = struct(F.count("*").alias("count"), F.min("entity").alias("entity"))
    blocks = (
        keyed_entities.select(key, "entity", years)
        .distinct()
        .groupBy(key, "_year")
        .agg(summary.alias("_block"))
    )
    blocks = materialize(blocks, "entity_blocks")

    key_blocks = blocks.where("_year IS NULL").select(
        key, col("_block").alias("_by_key")
    )
    with_year = df.withColumn("_year", extract_year(birth_date))
    joined = skew_join(
        skew_join(with_year, key_blocks, [key], "left"), blocks, [key, "_year"], "left"
    )

    candidates = coalesce("_block", "_by_key")
    count = coalesce(candidates["count"], lit(0))
    return joined.select(
        *df.columns,
        when(count == 0, "unmatched")
        .when(count == 1, "matched")
        .otherwise("ambiguous")
        .alias("status"),
        when(count == 1, candidates["entity"]).alias("entity"),
        count.alias("candidate_count"),
    )


def add_properties(
    df: DataFrame, claims: DataFrame, key: str, properties: Mapping[str, str]
) -> DataFrame:
    """For each ``column: property``, add the entity's distinct values as a sorted list, or null if it has none.

    ``claims`` has columns ``entity``, ``property`` and ``value``; ``key`` is the entity column of ``df``.
    """
    relevant_claims = claims.where(col("property").isin(*properties.values()))
    agg_exprs = [
        join_sorted(
            collect_set(when(col("property") == property_name, col("value")))
        ).alias(column)
        for column, property_name in properties.items()
    ]
    return skew_join(
        df,
        relevant_claims.groupBy(col("entity").alias(key)).agg(*agg_exprs),
        [key],
        "left",
    )
