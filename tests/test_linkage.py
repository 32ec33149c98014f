"""Tests for lookups, fuzzy joins, reconciliation and step histories. All people in the test data are fictional."""

import json
import random

import pytest

from polyloom.jobs.graph.store import read_graph
from polyloom.jobs.laureates import dataset, pages
from polyloom.jobs.laureates.entities import get_match_attributes
from polyloom.operators.candidates import Blocks, rank_candidates
from polyloom.operators.fuzzy import close_pairs
from polyloom.operators.lookups import lookup_all, lookup_first
from polyloom.operators.patterns import Graph
from polyloom.operators.reconcile import reconcile
from polyloom.plans.history import (
    Step,
    apply_steps,
    expression_step,
    load_history,
    apply_and_save_steps,
    replay_history,
    save_history,
)
from polyloom.sources.outputs import OutputFolder
from polyloom.sources.tables import read_table
from tests.support import make_df, collect_sorted

ENTITIES_SCHEMA = "entity string, name string, birth_date string"
RECORDS_SCHEMA = "record string, name string, birth_date string"


@pytest.fixture
def keyed(spark):
    return make_df(spark, "key string", [("a",), ("b",), ("c",), ("",), (None,)])


@pytest.fixture
def matches(spark):
    rows = [
        ("a", 1, None),
        ("a", 2, "York"),
        ("a", 3, "Ely"),
        ("a", 4, "York"),
        ("a", None, "Bath"),
    ]
    return make_df(
        spark,
        "key string, rank int, town string",
        [*rows, ("b", 1, None), ("", 1, "Rye")],
    )


def test_lookup_first_returns_first_match_even_with_null_value(keyed, matches):
    result = lookup_first(
        keyed, matches, "key", columns=["rank", "town"], order=["rank"]
    )
    unmatched = [(None, None, None), ("", None, None)]
    assert collect_sorted(result) == [
        *unmatched,
        ("a", 1, None),
        ("b", 1, None),
        ("c", None, None),
    ]


def test_lookup_all_lists_matches_in_order_of_first_appearance(keyed, matches):
    result = lookup_all(
        keyed, matches, "key", column="town", order=["rank"], name="towns"
    )
    unmatched = [(None, 0, None), ("", 0, None)]
    assert collect_sorted(result) == [
        *unmatched,
        ("a", 5, "York; Ely; Bath"),
        ("b", 1, ""),
        ("c", 0, None),
    ]


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_close_pairs_matches_brute_force(spark, max_distance):
    rng = random.Random(max_distance)

    def mutate(text):
        for _ in range(rng.randint(0, 4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "x", "😀"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    targets = {
        "".join(rng.choices("abc 😀", k=length))
        for length in [*range(20), *range(20), 60, 150]
    }
    probes = {mutate(text) for text in sorted(targets) for _ in range(8)}
    distances = [
        (probe, target, edit_distance(probe, target))
        for probe in probes
        for target in targets
    ]
    input_dfs = make_df(spark, "probe string", zip(probes)), make_df(
        spark, "target string", zip(targets)
    )
    assert collect_sorted(close_pairs(*input_dfs, max_distance)) == sorted(
        d for d in distances if d[2] <= max_distance
    )


def test_reconcile_disambiguates_same_name_by_birth_year(spark):
    entity_rows = [
        ("Q1", "Ana Rey", [1900, 1901]),
        ("Q1", "Rey, Ana", [1900, 1901]),
        ("Q2", "Ana Rey", [1950]),
    ]
    entity_rows += [("Q3", "Bo Lind", None), ("Q4", "123", [1900])]
    entities_df = make_df(
        spark, "entity string, name string, birth_years array<int>", entity_rows
    )
    people_rows = [
        ("ana rey", "1900-00-00"),
        ("ana rey", "1999"),
        ("ana rey", "c. 1950"),
        ("bo lind", "1900"),
    ]
    people_df = make_df(spark, "key string, born string", [*people_rows, ("", "1900")])
    assert collect_sorted(
        reconcile(people_df, entities_df, key="key", birth_date="born")
    ) == [
        ("", "1900", "unmatched", None, 0),
        ("ana rey", "1900-00-00", "matched", "Q1", 1),
        ("ana rey", "1999", "ambiguous", None, 2),
        ("ana rey", "c. 1950", "ambiguous", None, 2),
        ("bo lind", "1900", "matched", "Q3", 1),
    ]


def test_entity_with_many_birth_dates_is_scored_on_matching_date(spark):
    birth_dates = {
        "Q1": ["1901-01-01"],
        "Q2": [f"{year}-05-06" for year in range(1500, 2000)],
    }
    triples = [(s, "voc:label", "Ana Rey", "literal", "es", "") for s in birth_dates]
    triples += [
        (s, "born", day, "literal", "", "")
        for s in birth_dates
        for day in birth_dates[s]
    ]
    attributes_df = get_match_attributes(
        Graph(make_df(spark, "triples", triples)),
        make_df(spark, "entity string", zip(birth_dates)),
        "born",
    )
    ranked_df = rank_candidates(
        make_df(spark, RECORDS_SCHEMA, [("R", "Ana Rey", "1900-05-06")]),
        attributes_df,
        5,
    )
    assert collect_sorted(ranked_df, "place", "entity", "score") == [
        (1, "Q2", 100),
        (2, "Q1", 80),
    ]


def test_known_link_is_used_for_training_regardless_of_position_in_block(spark):
    entities = [
        (f"Q{n}", "Ana Rey", "1900-05-06" if n < 4 else "1950-01-01")
        for n in range(1, 6)
    ]
    blocks = Blocks.of(
        make_df(spark, RECORDS_SCHEMA, [("R", "Ana Rey", "1900-05-06")]),
        make_df(spark, ENTITIES_SCHEMA, entities),
    )
    training_df = blocks.with_links(
        blocks.graded(), make_df(spark, "record string, entity string", [("R", "Q3")])
    )
    assert collect_sorted(training_df, "birth_match", "tied", "links") == [
        ("different", 5, 0),
        ("same_day", 3, 1),
    ]


def test_candidates_are_scored_by_name_and_birth_date(spark):
    entities = [
        ("Q1", "Olmina, Vera", "1900-05-06"),
        ("Q2", "Вера Т. Ольмина", "1900-07-07"),
        ("Q3", "V. Olmina", "1900-05-06"),
        ("Q4", "Vera Olmena", "1901"),
        ("Q5", "Ida Olmina", "1900-05-06"),
        ("Q6", "Vera Olmina", None),
        ("Q7", "Vera Olmina", "1950-05-06"),
        ("Q8", "Ida Olmina", "1900-05-07"),
    ]
    records_df = make_df(spark, RECORDS_SCHEMA, [("R", "Vera Olmina", "1900-05-06")])
    ranked_df = rank_candidates(
        records_df, make_df(spark, ENTITIES_SCHEMA, entities), 10
    )
    assert collect_sorted(
        ranked_df, "place", "entity", "score", "name_match", "birth_match"
    ) == [
        (1, "Q1", 100, "same_name", "same_day"),
        (2, "Q2", 85, "same_key", "same_year"),
        (3, "Q3", 75, "initial", "same_day"),
        (4, "Q6", 70, "same_name", "unknown"),
        (5, "Q4", 65, "one_edit", "next_year"),
        (6, "Q7", 60, "same_name", "different"),
        (7, "Q5", 55, "one_word", "same_day"),
    ]


def test_top_n_candidates_are_prefix_of_full_ranking(spark):
    rng = random.Random(11)
    names = ["Ana Rey", "Ana B. Rey", "Ana Ray", "A. Rey", "Bo Rey", None]
    birth_dates = ["1900-01-01", "1900-02-02", "1901-01-01", "1950-01-01", None]

    def make_people_df(schema, count):
        rows = [
            (f"{i // 2:03}", rng.choice(names), rng.choice(birth_dates))
            for i in range(count)
        ]
        return make_df(spark, schema, rows)

    records_df = make_people_df(RECORDS_SCHEMA, 30)
    entities_df = make_people_df(ENTITIES_SCHEMA, 80)
    top_n, full_ranking = (
        collect_sorted(
            rank_candidates(records_df, entities_df, n),
            "record",
            "place",
            "entity",
            "score",
        )
        for n in (3, 999)
    )
    assert len(full_ranking) > 5 * len(top_n)
    assert top_n == [row for row in full_ranking if row[1] <= 3]


def test_saved_steps_replay_and_insert_columns_after_source_column(spark, tmp_path):
    steps = [
        Step("full_name", "given", {"column": "name", "family_name": "family"}),
        Step("name_key", "name", {"column": "key"}),
        Step(
            "expression",
            "id",
            {"column": "tag", "sql": "concat(upper(family), '·', value + 1)"},
        ),
    ]
    path = tmp_path / "history.json"
    save_history(spark, str(path), steps)
    assert [step["operation"] for step in json.loads(path.read_text())] == [
        step.operation for step in steps
    ]

    df = make_df(spark, "id int, given string, family string", [(1, "Zoë", "Marlow")])
    result = apply_steps(df, load_history(spark, str(path)), {})
    assert result.columns == ["id", "tag", "given", "name", "key", "family"]
    assert collect_sorted(result) == [
        (1, "MARLOW·2", "Zoë", "Zoë Marlow", "marlow zoe", "Marlow")
    ]

    with pytest.raises(ValueError, match="Unknown operation"):
        apply_steps(df, [Step("guess", "id", {})], {})


def test_replay_reflects_edits_to_history_file(spark, tmp_path):
    df = make_df(spark, "n int, m int", [(2, 5)])
    path = tmp_path / "history.json"
    result = apply_and_save_steps(
        df, [expression_step("n", "result", "value + m")], OutputFolder(str(tmp_path))
    )
    assert collect_sorted(result) == [(2, 7, 5)]
    path.write_text(path.read_text().replace("value + m", "value * m * 10"))
    assert collect_sorted(replay_history(df, str(path))) == [(2, 100, 5)]


def test_malformed_array_element_does_not_drop_valid_elements(spark):
    # A deliberately malformed record. Its last prize is a JSON-encoded string, not an object.
    physics = {"category": {"en": "Physics"}}
    prizes = [
        {**physics, "affiliations": [7, {"name": {"en": "Ely"}}]},
        "x",
        json.dumps(physics),
    ]
    body = json.dumps(
        {"laureates": [{"id": "1", "prizes": prizes, "givenName": {"en": "Ana"}}]}
    )
    records_df = pages.read_records(
        make_df(spark, "page_id bigint, body string", [(1, body)])
    )
    assert collect_sorted(records_df, "prize_count") == [(3,)]
    assert collect_sorted(pages.filter_by_category(records_df, "phy")) == [
        ("1", "Ana", None, 1)
    ]
    assert collect_sorted(
        pages.explode_prize_affiliations(records_df),
        "prize_no",
        "affiliation_no",
        "category",
        "affiliation",
    ) == [
        (1, 1, "Physics", None),
        (1, 2, "Physics", "Ely"),
        (2, None, None, None),
        (3, None, None, None),
    ]


def test_dataset_can_be_rebuilt_from_history(spark, odd_dir, tmp_path):
    responses_df = read_table(spark, odd_dir, "laureate_pages")
    graph = read_graph(spark, odd_dir)
    dataset_df = dataset.build_dataset(
        responses_df, graph, "che", OutputFolder(str(tmp_path))
    )
    assert {"profiles", "quarantine", "dataset", "history.json"} <= {
        path.name for path in tmp_path.iterdir()
    }

    steps = load_history(spark, str(tmp_path / "history.json"))
    replayed_df = dataset.clean_category(
        pages.read_records(responses_df), graph, "che", steps
    )
    assert (
        collect_sorted(replayed_df, *dataset_df.columns)
        == collect_sorted(dataset_df)
        != []
    )


def test_invalid_responses_and_records_are_quarantined(spark, tmp_path):
    # Deliberately malformed responses.
    truncated_body = '{"laureates": [{"id": "9"}, {"id": "1'
    parsable_body = '{"laureates": [{"id": "1", "gender": "old"}, {"gender": "x"}, {"id": "1", "prizes": [{}]}]}'
    responses_df = make_df(
        spark,
        "page_id bigint, body string",
        [(1, parsable_body), (2, truncated_body), (3, None)],
    )
    laureates_df = pages.import_laureates(responses_df, OutputFolder(str(tmp_path)))
    assert collect_sorted(
        laureates_df, "laureate_id", "gender", "prizes.awardYear"
    ) == [("1", None, [None])]
    assert collect_sorted(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        (1, 1, "missing_id", '{"gender":"x"}'),
        (2, None, "unusable_response", truncated_body),
        (3, None, "unusable_response", None),
    ]
    with pytest.raises(ValueError, match="Unknown category"):
        pages.filter_by_category(laureates_df, "art")
