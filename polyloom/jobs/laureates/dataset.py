"""Pipeline steps that link, reconcile and enrich laureates, and the end-to-end dataset build."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from polyloom.jobs.graph.profiles import (
    PROFILE_COLUMNS,
    export_profiles,
    get_member_profiles,
)
from polyloom.jobs.laureates import entities, pages
from polyloom.operators.lookups import get_sort_prefix
from polyloom.operators.patterns import Graph
from polyloom.plans.history import Step, apply_steps, save_history
from polyloom.plans.parallel import run_concurrently
from polyloom.sources.outputs import OutputFolder

# Profiles are unordered, so an explicit sort order makes the first match deterministic.
MATCH_ORDER = [
    "person_label",
    "person",
    "birth_date",
    "birth_place_label",
    "country_label",
    "abstract",
]
PROFILE_ATTRIBUTES = [
    "birth_date",
    "birth_place_label",
    "country_label",
    "person",
    "abstract",
]
_PROFILE_LOOKUP_PARAMS = {
    "table": "profiles",
    "name_column": "person_label",
    "order": MATCH_ORDER,
}

FULL_NAME = Step(
    "full_name", "given_name", {"column": "full_name", "family_name": "family_name"}
)
JOIN_KEY = Step("name_key", "full_name", {"column": "join_key"})
BIRTH_DATE = Step(
    "first_match", "join_key", {**_PROFILE_LOOKUP_PARAMS, "columns": ["birth_date"]}
)
FIRST_MATCH = Step(
    "first_match", "join_key", {**_PROFILE_LOOKUP_PARAMS, "columns": PROFILE_ATTRIBUTES}
)
ALL_BIRTHPLACES = Step(
    "all_matches",
    "join_key",
    {
        **_PROFILE_LOOKUP_PARAMS,
        "column": "birth_place_label",
        "name": "all_birth_places",
    },
)
RECONCILE = Step(
    "reconcile", "join_key", {"table": "humans", "birth_date": "birth_date"}
)
ENRICH = Step(
    "add_properties", "entity", {"table": "claims", "properties": entities.PROPERTIES}
)

# Common names produce very long birthplace lists, so run that step last to avoid shuffling them again.
DATASET_STEPS = [FULL_NAME, JOIN_KEY, FIRST_MATCH, RECONCILE, ENRICH, ALL_BIRTHPLACES]
DATASET_COLUMNS = [
    "laureate_id",
    "full_name",
    "join_key",
    *PROFILE_ATTRIBUTES,
    "all_birth_places",
    "status",
    "entity",
    *entities.PROPERTIES,
]


def get_graph_category(code: str) -> str:
    """Return the graph category for a prize category code."""
    return f"cat:Laureates_in_{pages.get_category_name(code)}"


def _get_required_profile_columns(steps: Sequence[Step]) -> list[str]:
    """Return the profile columns the steps need. ``first_match`` needs only the sort prefix that decides its result."""
    required_columns = set()
    for step in steps:
        if (arguments := step.arguments).get("table") == "profiles":
            if step.operation != "first_match":
                return PROFILE_COLUMNS
            required_columns.update(
                get_sort_prefix(
                    arguments["order"],
                    [*arguments["columns"], arguments["name_column"]],
                )
            )
    return [column for column in PROFILE_COLUMNS if column in required_columns]


def clean_category(
    records: DataFrame,
    graph: Graph,
    code: str,
    steps: Sequence[Step],
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Apply cleaning steps to the IDs and names of the laureates in one category.

    Steps can reference the lookup tables ``profiles``, ``humans`` and ``claims``. By default, ``profiles`` holds
    the category's profiles from the graph.
    """
    category = get_graph_category(code)
    columns = _get_required_profile_columns(steps)
    table_loaders = {
        "profiles": lambda: (
            get_member_profiles(graph, category, columns)
            if profiles is None
            else profiles
        ),
        "humans": lambda: entities.get_named_humans(graph),
        "claims": lambda: entities.claims(graph),
    }
    required_tables = {
        step.arguments["table"] for step in steps if "table" in step.arguments
    }
    laureates = pages.filter_by_category(records, code).drop("category_prizes")
    return apply_steps(
        laureates, steps, {name: table_loaders[name]() for name in required_tables}
    )


def build_dataset(
    api_pages: DataFrame, graph: Graph, code: str, output: OutputFolder
) -> DataFrame:
    """Build the enriched dataset for one category and return the exported table.

    Writes ``profiles`` (CSV), ``quarantine``, ``dataset`` (Parquet) and ``history.json`` to ``output``.
    """
    spark = api_pages.sparkSession
    category = get_graph_category(code)
    profiles, records = run_concurrently(
        spark,
        [
            lambda: export_profiles(graph, category, output),
            lambda: pages.parse_and_quarantine(api_pages, output),
        ],
    )
    enriched = clean_category(records, graph, code, DATASET_STEPS, profiles)
    dataset = output.write_table("dataset", enriched.select(DATASET_COLUMNS))
    save_history(spark, output.path("history.json"), DATASET_STEPS)
    return dataset
