"""Lookups and boolean (ASK) queries. Resources are passed as full or prefixed IRIs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from polyloom.jobs.graph.profiles import LANGUAGE, optional_text
from polyloom.operators.joins import skew_join, union_all
from polyloom.operators.patterns import (
    ANY,
    Graph,
    filter_by_language,
    number,
    optional,
    filter_by,
)

CREATOR_COLUMNS = ["creator", "birth_date", "birth_place"]

# Labelled people born in a place with a population of at least 100,000, with optional place and country labels.
BORN_IN_CITY_PATTERN = (
    ("?place", "ont:populationTotal", "?population"),
    filter_by(lambda population: number(population) >= 100_000, "?population"),
    optional_text("?place", "voc:label", "?place_name"),
    optional(
        ("?place", "ont:country", "?country"),
        optional_text("?country", "voc:label", "?country_name"),
    ),
    ("?person", "ont:birthPlace", "?place"),
    ("?person", "voc:label", "?name"),
    filter_by_language("?name", LANGUAGE),
)


def get_authors_and_languages(graph: Graph, resource: str) -> DataFrame:
    """Return every combination of ``author`` and supported ``language`` for the resource."""
    return graph.select(
        ["author", "language"],
        (resource, "ont:author", "?author"),
        (resource, "prop:language", "?language"),
    )


def get_languages_by_homepage(
    graph: Graph, homepage: str, resource_type: str
) -> DataFrame:
    """Return each ``resource`` with the given homepage and type, with one row per supported ``language``."""
    return graph.select(
        ["resource", "language"],
        ("?resource", "voc:homepage", homepage),
        ("?resource", "ont:type", resource_type),
        ("?resource", "prop:language", "?language"),
    )


def get_products_by_author(graph: Graph, author: str) -> DataFrame:
    """Return each ``product`` by the given author."""
    return graph.select(["product"], ("?product", "ont:author", author))


def get_creators(graph: Graph) -> DataFrame:
    """Return each creator with every combination of their birth dates and birthplaces. Both are required."""
    return graph.select(
        CREATOR_COLUMNS,
        (ANY, "ont:creator", "?creator"),
        ("?creator", "ont:birthDate", "?birth_date"),
        ("?creator", "ont:birthPlace", "?birth_place"),
    )


def has_types(graph: Graph, resource: str, types: Sequence[str]) -> DataFrame:
    """Return one row per ``asked_type``, with ``holds`` indicating whether the resource has that type."""
    return union_all(
        graph.ask((resource, "ont:type", iri)).select(
            lit(iri).alias("asked_type"), "holds"
        )
        for iri in map(graph.iri, types)
    )


def has_smaller_population(graph: Graph, place: str, other: str) -> DataFrame:
    """Return one row whose ``holds`` is true if any population of ``place`` is below any population of ``other``.

    Comparing the minimum for ``place`` with the maximum for ``other`` is equivalent and avoids a cross join.
    """
    place, other = graph.iri(place), graph.iri(other)
    populations = graph.numbers("ont:populationTotal").where(
        col("s").isin(place, other)
    )
    place_min = F.min(when(col("s") == place, col("exact")))
    other_max = F.max(when(col("s") == other, col("exact")))
    return populations.agg((place_min < other_max).eqNullSafe(True).alias("holds"))


def find_places_larger_than_country(graph: Graph) -> DataFrame:
    """Return the places whose maximum recorded population exceeds the minimum of a country they belong to."""
    population_ranges = (
        graph.numbers("ont:populationTotal")
        .groupBy("s")
        .agg(F.min("number"), F.max("number"))
    )
    places = population_ranges.select("s", "max(number)").toDF(
        "place", "place_population"
    )
    countries = population_ranges.select("s", "min(number)").toDF(
        "country", "country_population"
    )
    place_countries = graph.links("ont:country").toDF("place", "country").distinct()
    joined_df = skew_join(
        skew_join(place_countries, places, ["place"]), countries, ["country"]
    )
    return joined_df.where("place_population > country_population")
