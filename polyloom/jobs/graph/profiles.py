"""Profiles of the people in a category."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, count_if, expr, lit

from polyloom.functions.numbers import percent
from polyloom.operators.joins import semi_join, skew_join, union_all
from polyloom.operators.patterns import (
    Graph,
    OptionalGroup,
    filter_by_language,
    optional,
)
from polyloom.plans.scratch import materialize
from polyloom.sources.outputs import OutputFolder
from polyloom.sources.quoted_csv import round_trip_csv

LANGUAGE = "en"
PROFILE_COLUMNS = [
    "person",
    "person_label",
    "birth_date",
    "birth_place_label",
    "country_label",
    "abstract",
]


def optional_text(subject: str, predicate: str, variable: str) -> OptionalGroup:
    """Build an optional pattern that binds ``variable`` to the subject's English literal for ``predicate``."""
    return optional(
        (subject, predicate, variable), filter_by_language(variable, LANGUAGE)
    )


def _extract_profile_subgraph(
    graph: Graph, category: str, include_abstracts: bool
) -> Graph:
    """Extract the subgraph needed for a category's member profiles, filtering before deduplicating."""
    is_english = (col("o_kind") == "literal") & (col("o_lang") == LANGUAGE)

    def get_triples(
        subjects: DataFrame,
        text_predicates: Sequence[str],
        other_predicates: Sequence[str] = (),
    ) -> DataFrame:
        condition = is_english | col("p").isin(
            [graph.iri(name) for name in other_predicates]
        )
        return semi_join(
            graph.edges(*text_predicates, *other_predicates).where(condition),
            subjects.toDF("s"),
            ["s"],
        )

    def materialize_graph(*dfs: DataFrame) -> Graph:
        return Graph(materialize(union_all(dfs).distinct(), "facts"), graph.prefixes)

    memberships = graph.edges("voc:subject").where(
        (col("o") == graph.iri(category)) & (col("o_kind") == "iri")
    )
    text_predicates = (
        ["voc:label", "ont:abstract"] if include_abstracts else ["voc:label"]
    )
    person_graph = materialize_graph(
        memberships,
        get_triples(
            memberships.select("s"),
            text_predicates,
            ["ont:birthDate", "ont:birthPlace"],
        ),
    )
    places = person_graph.links("ont:birthPlace").select("dst")
    country_edges = get_triples(places, [], ["ont:country"])
    place_graph = materialize_graph(
        country_edges,
        get_triples(places.union(country_edges.select("o")), ["voc:label"]),
    )
    return Graph(
        person_graph.triples.unionByName(place_graph.triples),
        graph.prefixes,
        deduplicated=True,
    )


def get_member_profiles(
    graph: Graph, category: str, columns: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Return the distinct profile ``columns`` for every member of a category.

    Missing attributes are null, and multi-valued attributes produce multiple rows.
    """
    country_group = optional(
        ("?place", "ont:country", "?country"),
        optional_text("?country", "voc:label", "?country_label"),
    )
    birthplace_group = optional(
        ("?person", "ont:birthPlace", "?place"),
        optional_text("?place", "voc:label", "?birth_place_label"),
        country_group,
    )
    # Abstracts are by far the largest values, so join them last to minimize shuffled data.
    groups_by_column = {
        "person_label": optional_text("?person", "voc:label", "?person_label"),
        "birth_date": optional(("?person", "ont:birthDate", "?birth_date")),
        "birth_place_label": birthplace_group,
        "country_label": birthplace_group,
        "abstract": optional_text("?person", "ont:abstract", "?abstract"),
    }
    selected_groups = dict.fromkeys(
        group for column, group in groups_by_column.items() if column in columns
    )
    subgraph = _extract_profile_subgraph(graph, category, "abstract" in columns)
    return subgraph.select(
        columns, ("?person", "voc:subject", category), *selected_groups
    )


def sort_by_label(profiles: DataFrame) -> DataFrame:
    """Sort by label, nulls first. Break ties by ``person`` so that null labels do not skew a single partition."""
    return profiles.orderBy(asc_nulls_first("person_label"), "person")


def export_profiles(graph: Graph, category: str, output: OutputFolder) -> DataFrame:
    """Write a category's profiles to ``profiles`` as sorted CSV and return the rows read back from it."""
    profiles = sort_by_label(get_member_profiles(graph, category))
    return round_trip_csv(profiles, output.path("profiles"), replace=output.replace)


def compute_profile_coverage(graph: Graph) -> DataFrame:
    """For each category, count the members with each profile attribute and the percentage missing at least one."""
    labelled_resources = graph.texts("voc:label", LANGUAGE).selectExpr("s AS dst")
    places_with_country = semi_join(
        graph.links("ont:country"), labelled_resources, ["dst"]
    ).selectExpr("src AS dst")
    labelled_places = semi_join(places_with_country, labelled_resources, ["dst"])
    subjects_by_flag = {
        "with_label": labelled_resources,
        "with_abstract": graph.texts("ont:abstract", LANGUAGE).select("s"),
        "with_birth_date": graph.edges("ont:birthDate").select("s"),
        "with_place": semi_join(
            graph.links("ont:birthPlace"), labelled_places, ["dst"]
        ).select("src"),
    }
    flag_rows = union_all(
        df.toDF("member").withColumn(flag, lit(True))
        for flag, df in subjects_by_flag.items()
    )
    member_flags = flag_rows.groupBy("member").agg(
        *[F.max(flag).alias(flag) for flag in subjects_by_flag]
    )

    members = graph.links("voc:subject").toDF("member", "category").distinct()
    counts = (
        skew_join(members, member_flags, ["member"], "left")
        .groupBy("category")
        .agg(
            count("*").alias("members"),
            *[count(flag).alias(flag) for flag in subjects_by_flag],
            count_if(expr(" AND ".join(subjects_by_flag))).alias("complete"),
        )
    )
    return counts.withColumn(
        "pct_lost", percent(col("members") - col("complete"), col("members"))
    )
