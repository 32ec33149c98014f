"""Extract human entities and their claims from the graph as flat tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, replace, when

from polyloom.functions.dates import extract_year
from polyloom.jobs.graph.profiles import LANGUAGE
from polyloom.operators.joins import semi_join, skew_join, union_all
from polyloom.operators.patterns import Graph

# Maps each enrichment column to its property ID in the knowledge base.
PROPERTIES = {
    "educated_at": "P69",
    "employer": "P108",
    "academic_degree": "P512",
    "award_received": "P166",
    "field_of_work": "P101",
    "influenced_by": "P737",
}


def humans(graph: Graph) -> DataFrame:
    """Return every ``entity`` of type human."""
    return graph.subjects("claim:P31", "ent:Q5").toDF("entity")


def get_named_humans(graph: Graph) -> DataFrame:
    """Return one row per human ``entity`` and English ``name``, with the set of its four-digit ``birth_years``."""
    years = (
        graph.edges("claim:P569")
        .groupBy("s")
        .agg(collect_set(extract_year("o")))
        .toDF("entity", "birth_years")
    )
    names = skew_join(
        graph.texts("voc:label", LANGUAGE).toDF("entity", "name").distinct(),
        humans(graph),
        ["entity"],
    )
    return skew_join(names, years, ["entity"], "left")


def get_match_attributes(
    graph: Graph, person_ids: DataFrame, birth_predicate: str
) -> DataFrame:
    """Return fuzzy matching attributes for the given IDs: a row per ``name`` (any language) and per ``birth_date``."""
    (id_column,) = person_ids.columns
    names = graph.texts("voc:label")
    dates = graph.edges(birth_predicate).select("s", "o")
    return semi_join(
        union_all([names.toDF(id_column, "name"), dates.toDF(id_column, "birth_date")]),
        person_ids,
        [id_column],
    )


def get_human_match_attributes(graph: Graph) -> DataFrame:
    """Return the result of :func:`get_match_attributes` for every human ``entity``."""
    return get_match_attributes(graph, humans(graph), "claim:P569")


def claims(graph: Graph) -> DataFrame:
    """Return the ``entity``, ``property`` and display ``value`` of every claim for a property in ``PROPERTIES``.

    An IRI value is replaced by its lexicographically smallest English label, if it has one.
    """
    edges = graph.edges(
        *[f"claim:{property_id}" for property_id in PROPERTIES.values()]
    )
    labels = (
        graph.texts("voc:label", LANGUAGE)
        .groupBy("s")
        .agg(F.min("o"))
        .toDF("o", "label")
    )
    return skew_join(edges, labels, ["o"], "left").select(
        col("s").alias("entity"),
        replace("p", lit(graph.iri("claim:"))).alias("property"),
        coalesce(when(col("o_kind") == "iri", col("label")), "o").alias("value"),
    )
