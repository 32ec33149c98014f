"""Entry points for the graph jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from polyloom.jobs.graph import networks, profiles, questions
from polyloom.jobs.graph.catalogue import QuestionConfig, load_and_answer
from polyloom.jobs.graph.store import (
    PREFIXES,
    compute_predicate_stats,
    read_graph,
    store_graph,
)
from polyloom.operators.patterns import parse_query_parts
from polyloom.operators.ranking import paginate, get_pages_at_offsets
from polyloom.plans.scratch import create_scratch_output, new_scratch_path
from polyloom.sources.quoted_csv import round_trip_csv

PHYSICS_CATEGORY = QuestionConfig.category


def triple_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store the triples, then return statistics per predicate."""
    return compute_predicate_stats(
        store_graph(read_graph(spark, data_dir), new_scratch_path(spark, "graph"))
    )


def graph_questions_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the graph once, then run all predefined queries against it and export the results."""
    return load_and_answer(
        spark, data_dir, create_scratch_output(spark, "graph_questions")
    )


def graph_pattern_match(
    spark: SparkSession,
    data_dir: str,
    pattern: Sequence = questions.BORN_IN_CITY_PATTERN,
    prefixes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the distinct matches of a graph pattern as strings. The default finds people born in populous places."""
    return read_graph(spark, data_dir, {**PREFIXES, **(prefixes or {})}).select(
        None, *parse_query_parts(pattern)
    )


def category_profiles(
    spark: SparkSession, data_dir: str, category: str = PHYSICS_CATEGORY
) -> DataFrame:
    """Export all member profiles of a category as CSV, including incomplete ones, and return them sorted."""
    output = create_scratch_output(spark, "profiles")
    return profiles.sort_by_label(
        profiles.export_profiles(read_graph(spark, data_dir), category, output)
    )


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each category, report how many members would be dropped if every profile attribute were required."""
    return profiles.compute_profile_coverage(read_graph(spark, data_dir))


def abstract_csv_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all abstracts losslessly through quoted CSV and return the rows read back."""
    literals = (
        read_graph(spark, data_dir).edges("ont:abstract").where("o_kind = 'literal'")
    )
    abstracts = literals.selectExpr(
        "s AS resource", "o_lang AS language", "o AS abstract"
    ).distinct()
    return round_trip_csv(abstracts, new_scratch_path(spark, "abstracts"))


def resource_authors_languages(
    spark: SparkSession, data_dir: str, resource: str = QuestionConfig.product
) -> DataFrame:
    """Return every combination of a resource's authors and languages."""
    return questions.get_authors_and_languages(read_graph(spark, data_dir), resource)


def resource_by_homepage(
    spark: SparkSession,
    data_dir: str,
    homepage: str = QuestionConfig.homepage,
    resource_type: str = QuestionConfig.product_type,
) -> DataFrame:
    """Find a resource by its homepage and type, and list its languages."""
    return questions.get_languages_by_homepage(
        read_graph(spark, data_dir), homepage, resource_type
    )


def products_of_author(
    spark: SparkSession, data_dir: str, author: str = QuestionConfig.author
) -> DataFrame:
    """Return the products by the given author."""
    return questions.get_products_by_author(read_graph(spark, data_dir), author)


def creators_page(
    spark: SparkSession,
    data_dir: str,
    size: int = QuestionConfig.page_size,
    offsets: Sequence[int] = QuestionConfig.page_offsets,
) -> DataFrame:
    """Return the pages at the given offsets from the sorted list of creators and their birth details."""
    return get_pages_at_offsets(
        questions.get_creators(read_graph(spark, data_dir)),
        questions.CREATOR_COLUMNS,
        size,
        offsets,
    )


def creators_all_pages(spark: SparkSession, data_dir: str, size: int = 6) -> DataFrame:
    """Paginate the full sorted list of creators."""
    return paginate(
        questions.get_creators(read_graph(spark, data_dir)),
        questions.CREATOR_COLUMNS,
        size,
    )


def ask_fact_holds(
    spark: SparkSession,
    data_dir: str,
    resource: str = QuestionConfig.typed_resource,
    types: Sequence[str] = QuestionConfig.types,
) -> DataFrame:
    """For each of the given types, check whether the resource has that type."""
    return questions.has_types(read_graph(spark, data_dir), resource, types)


def ask_smaller_population(
    spark: SparkSession,
    data_dir: str,
    place: str = QuestionConfig.smaller_place,
    other: str = QuestionConfig.larger_place,
) -> DataFrame:
    """Check whether ``place`` has a smaller population than ``other``."""
    return questions.has_smaller_population(read_graph(spark, data_dir), place, other)


def places_larger_than_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places with a larger recorded population than their country, which indicates bad data."""
    return questions.find_places_larger_than_country(read_graph(spark, data_dir))


def category_tree_members(
    spark: SparkSession, data_dir: str, root: str = PHYSICS_CATEGORY
) -> DataFrame:
    """Return all members of a category and its subcategories at any depth."""
    return networks.get_category_tree_members(read_graph(spark, data_dir), root)


def same_as_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a canonical ID to each connected component of resources linked by ``voc:sameAs``."""
    return networks.find_identity_clusters(read_graph(spark, data_dir))


def influence_lineage(
    spark: SparkSession, data_dir: str, origin: str = "ent:Q11"
) -> DataFrame:
    """Return all entities directly or transitively influenced by ``origin``."""
    return networks.influenced_by(read_graph(spark, data_dir), origin)


def influence_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score entities by PageRank over influenced-by edges."""
    return networks.compute_influence_scores(
        read_graph(spark, data_dir), iterations, damping
    )
