"""Entry points for the laureate jobs. ``code`` is a prize category code such as ``phy``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from polyloom.jobs.graph.store import read_graph
from polyloom.jobs.laureates import dataset, entities, linkage, matching, pages
from polyloom.jobs.laureates.dataset import (
    ALL_BIRTHPLACES,
    BIRTH_DATE,
    FIRST_MATCH,
    FULL_NAME,
    JOIN_KEY,
    RECONCILE,
)
from polyloom.operators.joins import semi_join, union_all
from polyloom.operators.reconcile import add_properties
from polyloom.plans.history import (
    Step,
    expression_step,
    load_history,
    apply_and_save_steps,
    replay_history,
    save_history,
)
from polyloom.plans.scratch import materialize, create_scratch_output
from polyloom.sources.tables import read_table

# One (source column, output column, SQL expression) tuple per step. ``value`` refers to the source column.
LIFE_SPAN_EXPRESSIONS = (
    (
        "given_name",
        "full_name",
        r"btrim(concat_ws(' ', value, family_name), ' \t\n\u000B\u000C\r')",
    ),
    ("birth_date", "birth_year", "int(regexp_substr(value, '^[0-9]{4}'))"),
    ("death_date", "year_span", "int(regexp_substr(value, '^[0-9]{4}')) - birth_year"),
)


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.read_records(read_table(spark, data_dir, "laureate_pages"))


def _run_cleaning_steps(
    spark: SparkSession, data_dir: str, code: str, *steps: Step
) -> DataFrame:
    return dataset.clean_category(
        _read_records(spark, data_dir), read_graph(spark, data_dir), code, steps
    )


def _get_names_by_source(
    spark: SparkSession, data_dir: str, code: str
) -> dict[str, DataFrame]:
    return {
        "api": linkage.get_api_names(_read_records(spark, data_dir), code),
        "graph": linkage.get_graph_names(
            read_graph(spark, data_dir), dataset.get_graph_category(code)
        ),
    }


def laureate_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the saved API responses, quarantine invalid records, and return one row per laureate."""
    api_pages = read_table(spark, data_dir, "laureate_pages")
    return pages.import_laureates(
        api_pages, create_scratch_output(spark, "laureates")
    ).drop("prizes")


def laureates_of_category(
    spark: SparkSession, data_dir: str, code: str = "phy"
) -> DataFrame:
    """Return the laureates with a prize in the given category."""
    return pages.filter_by_category(_read_records(spark, data_dir), code)


def laureate_prize_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten laureates into one row per prize and affiliation."""
    return pages.explode_prize_affiliations(_read_records(spark, data_dir))


def name_join_keys(spark: SparkSession, data_dir: str, code: str = "phy") -> DataFrame:
    """Return a category's names from both the API and the graph, with their join keys."""
    names_by_source = _get_names_by_source(spark, data_dir, code)
    return union_all(
        names.select(lit(source).alias("source"), "*")
        for source, names in names_by_source.items()
    )


def linkage_match_rates(
    spark: SparkSession, data_dir: str, code: str = "phy"
) -> DataFrame:
    """Compare laureate match rates by raw name and by join key."""
    return linkage.compute_match_rates(**_get_names_by_source(spark, data_dir, code))


def fuzzy_name_matches(
    spark: SparkSession, data_dir: str, code: str = "phy", max_distance: int = 2
) -> DataFrame:
    """Return the closest person in the graph, by edit distance, for each laureate with no exact key match."""
    return linkage.find_fuzzy_matches(
        **_get_names_by_source(spark, data_dir, code), max_distance=max_distance
    )


def name_key_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name keys shared by multiple people, for which a first-match lookup is ambiguous."""
    return linkage.find_key_collisions(
        linkage.get_graph_names(read_graph(spark, data_dir))
    )


def laureate_first_match(
    spark: SparkSession, data_dir: str, code: str = "phy"
) -> DataFrame:
    """Return each laureate with five attributes of the first profile that matches their name key."""
    matched = _run_cleaning_steps(
        spark, data_dir, code, FULL_NAME, JOIN_KEY, FIRST_MATCH
    )
    return matched.drop("given_name", "family_name")


def laureate_all_birthplaces(
    spark: SparkSession, data_dir: str, code: str = "phy"
) -> DataFrame:
    """Return each laureate with the distinct birthplaces of all profiles that match their name key."""
    matched = _run_cleaning_steps(
        spark, data_dir, code, FULL_NAME, JOIN_KEY, ALL_BIRTHPLACES
    )
    return matched.select("laureate_id", "match_count", "all_birth_places")


def laureate_reconcile(
    spark: SparkSession, data_dir: str, code: str = "phy"
) -> DataFrame:
    """Resolve each laureate to a human entity by name key, disambiguating by birth year."""
    reconciled = _run_cleaning_steps(
        spark, data_dir, code, FULL_NAME, JOIN_KEY, BIRTH_DATE, RECONCILE
    )
    return reconciled.select("laureate_id", "status", "entity", "candidate_count")


def entity_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every human entity with its education, employers, degrees, awards, fields of work and influences."""
    graph = read_graph(spark, data_dir)
    return add_properties(
        entities.humans(graph), entities.claims(graph), "entity", entities.PROPERTIES
    )


def laureate_dataset_build(
    spark: SparkSession, data_dir: str, code: str = "phy"
) -> DataFrame:
    """Ingest, link, reconcile and enrich one category's laureates, and export them with the step history."""
    api_pages = read_table(spark, data_dir, "laureate_pages")
    graph = read_graph(spark, data_dir)
    return dataset.build_dataset(
        api_pages, graph, code, create_scratch_output(spark, "laureate_dataset")
    )


def cleaning_history_replay(
    spark: SparkSession,
    data_dir: str,
    recorded_on: str = "phy",
    replayed_on: str = "che",
) -> DataFrame:
    """Clean one category and save the step history, then replay that history on another category."""
    output = create_scratch_output(spark, "cleaning")
    steps = [FULL_NAME, JOIN_KEY, BIRTH_DATE]
    output.write_table(
        "cleaned", _run_cleaning_steps(spark, data_dir, recorded_on, *steps)
    )
    save_history(spark, output.path("history.json"), steps)
    return _run_cleaning_steps(
        spark, data_dir, replayed_on, *load_history(spark, output.path("history.json"))
    )


def expression_history_replay(
    spark: SparkSession,
    data_dir: str,
    expressions: Sequence[Sequence[str]] = LIFE_SPAN_EXPRESSIONS,
    code: str = "phy",
) -> DataFrame:
    """Derive columns from custom SQL expressions for one category, then replay the saved history on all laureates."""
    records = materialize(_read_records(spark, data_dir), "records")
    output = create_scratch_output(spark, "expressions")
    laureates = pages.current(
        records, "given_name", "family_name", "birth_date", "death_date"
    )
    category_laureates = semi_join(
        laureates, pages.filter_by_category(records, code), ["laureate_id"]
    )
    apply_and_save_steps(
        category_laureates, [expression_step(*step) for step in expressions], output
    )
    return replay_history(laureates, output.path("history.json"))


def reconcile_candidate_ranking(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Return the top ``n`` scored candidate entities per laureate for manual review."""
    return matching.candidate_lists(
        _read_records(spark, data_dir), read_graph(spark, data_dir), n
    )


def learned_entity_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match people in the graph to entities with a trained model, holding out IRIs that end in 0 or 5."""
    matches, _ = matching.train_and_match(
        read_graph(spark, data_dir), create_scratch_output(spark, "entity_matches")
    )
    return matches


def entity_matcher_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentages of held-out people that the trained model matches correctly and incorrectly."""
    graph = read_graph(spark, data_dir)
    output = create_scratch_output(spark, "entity_matches")
    _, evaluation = matching.train_and_match(graph, output)
    return evaluation
