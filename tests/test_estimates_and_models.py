"""Tests for results with no exact SQL equivalent: error bounds of estimates and model quality on held-out data."""

import bisect
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col

from polyloom.jobs.audience import check_sql as audience_sql
from polyloom.jobs.audience import queries as audience
from polyloom.jobs.audience.recommendations import recommend_performers
from polyloom.jobs.graph.store import read_graph
from polyloom.jobs.laureates import queries as laureates
from polyloom.jobs.laureates.check_sql import (
    KNOWN_LINKS,
    LAUREATE_IMPORT,
    LAUREATE_RECONCILE,
)
from polyloom.jobs.laureates.matching import train_and_match
from polyloom.operators import recommend
from polyloom.operators.patterns import Graph
from polyloom.sources.outputs import OutputFolder
from polyloom.sources.tables import read_table
from tests.support import connect_duckdb, data_dir, sort_rows, collect_sorted

CUTOFF_DATE = date(2022, 1, 1)


def ask(folder, sql):
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def test_reach_estimate_is_close_to_exact_count(spark, folder):
    exact_counts = {row[:2]: row[2] for row in ask(folder, audience_sql.EXACT_REACH)}
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted(audience.audience_reach_estimate(spark, folder))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.04)


def test_age_quantiles_are_within_rank_error_bound(spark, folder):
    ages = dict(ask(folder, audience_sql.AUDIENCE_AGES))
    rows = collect_sorted(audience.audience_age_quantiles(spark, folder))
    assert {row[:2] for row in rows} == {
        (performer, len(values)) for performer, values in ages.items()
    }
    for performer, count, *quantiles in rows:
        for fraction, age in zip([0.1, 0.5, 0.9], quantiles, strict=True):
            assert age in ages[performer]
            assert bisect.bisect_left(ages[performer], age) <= (fraction + 0.01) * count
            assert (
                bisect.bisect_right(ages[performer], age) >= (fraction - 0.01) * count
            )


def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    spark, folder, odd_dir, tmp_path, monkeypatch
):
    # Use a tiny block size so that typical clients span multiple blocks; normally only the most active do.
    monkeypatch.setattr(recommend, "BLOCK_SIZE", 4)
    attendances_df = read_table(spark, folder, "attendances")
    train = defaultdict(set)
    holdout = defaultdict(set)
    tickets_df = attendances_df.select("client", "performer", "concert_date").dropna()
    for client, performer, concert_date in tickets_df.collect():
        (train if concert_date < CUTOFF_DATE else holdout)[client].add(performer)
    audience_sizes = Counter(
        performer for performers in train.values() for performer in performers
    )
    popularity_ranking = sorted(
        audience_sizes, key=lambda performer: (-audience_sizes[performer], performer)
    )

    recs_df, evaluation_df = recommend_performers(
        attendances_df, CUTOFF_DATE, 5, OutputFolder(str(tmp_path))
    )
    client_recs = defaultdict(list)
    for row in recs_df.orderBy("place").collect():
        client_recs[row.client].append(row)
    assert set(client_recs) <= set(train)

    n_evaluated = model_hits = baseline_hits = 0
    for client, seen in train.items():
        unseen = [
            performer for performer in popularity_ranking if performer not in seen
        ]
        recommended = {row.performer for row in client_recs[client]}
        scores = [row.score for row in client_recs[client]]
        assert [row.place for row in client_recs[client]] == [1, 2, 3, 4, 5][
            : len(unseen)
        ]
        assert (
            len(recommended) == len(scores)
            and recommended <= set(unseen)
            and scores == sorted(scores)[::-1]
        )
        n_evaluated += bool(holdout[client] & set(unseen))
        model_hits += bool(holdout[client] & recommended)
        baseline_hits += bool(holdout[client] & set(unseen[:5]))
    assert collect_sorted(evaluation_df) == [(n_evaluated, model_hits, baseline_hits)]
    assert folder == odd_dir or model_hits > 2 * baseline_hits


def test_matcher_predicts_held_out_links_without_label_leakage(spark, tmp_path):
    folder = data_dir("sf0.01")
    graph = read_graph(spark, folder)
    output = OutputFolder(str(tmp_path), replace=True)
    matches_df, evaluation_df = train_and_match(graph, output)
    matches = {row.person: row for row in matches_df.collect()}
    assert all(
        row.held_out == row.person.endswith(("0", "5")) for row in matches.values()
    )
    assert all(
        row.score is None if row.entity is None else 0 < row.score <= 1
        for row in matches.values()
    )

    labels = {
        person: entity
        for person, entity in ask(folder, KNOWN_LINKS)
        if matches[person].held_out
    }
    outcomes = Counter(
        matches[person].entity == labels[person]
        for person in labels
        if matches[person].entity
    )
    n_evaluated = len(labels)
    correct_pct = 100 * outcomes[True] / len(labels)
    wrong_pct = 100 * outcomes[False] / len(labels)
    assert n_evaluated >= 40 and correct_pct >= 90 and wrong_pct <= 7
    assert [float(value) for value in evaluation_df.first()] == pytest.approx(
        [n_evaluated, correct_pct, wrong_pct], abs=0.01
    )

    is_held_out_link = (col("p") == graph.iri("voc:sameAs")) & col("s").rlike("[05]$")
    masked_matches_df, _ = train_and_match(
        Graph(graph.triples.where(~is_held_out_link), graph.prefixes), output
    )
    assert collect_sorted(masked_matches_df, "person", "entity") == sort_rows(
        row[:2] for row in matches.values()
    )


def test_matcher_returns_one_row_per_person_even_without_training_data(
    spark, odd_dir, tmp_path
):
    graph = read_graph(spark, odd_dir)
    people = collect_sorted(graph.edges("voc:subject").select("s").distinct())
    assert (
        collect_sorted(laureates.learned_entity_matcher(spark, odd_dir), "person")
        == people
    )

    unlinked_graph = Graph(
        graph.triples.where(col("p") != graph.iri("voc:sameAs")), graph.prefixes
    )
    matches_df, evaluation_df = train_and_match(
        unlinked_graph, OutputFolder(str(tmp_path))
    )
    assert collect_sorted(matches_df, "person", "entity", "score") == [
        (person, None, None) for (person,) in people
    ]
    assert collect_sorted(evaluation_df) == [(0, None, None)]


def test_candidate_ranking_covers_all_laureates_and_usually_ranks_reconciled_entity_first(
    spark,
):
    folder = data_dir("sf0.01")
    candidates = defaultdict(list)
    for row in (
        laureates.reconcile_candidate_ranking(spark, folder).orderBy("place").collect()
    ):
        candidates[row.laureate_id].append(row.entity)
    assert set(candidates) == {row[0] for row in ask(folder, LAUREATE_IMPORT)}

    matched = {
        row[0]: row[2] for row in ask(folder, LAUREATE_RECONCILE) if row[1] == "matched"
    }
    assert sum(
        candidates[laureate][0] == entity for laureate, entity in matched.items()
    ) > 0.9 * len(matched)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (audience.audience_reach_estimate, []),
        (audience.audience_age_quantiles, []),
        (audience.performer_recommendations, []),
        (audience.recommendation_hits, [(0, 0, 0)]),
        (laureates.reconcile_candidate_ranking, []),
        (laureates.entity_matcher_accuracy, [(0, None, None)]),
    ],
)
def test_empty_tables(spark, empty_dir, query, expected):
    assert collect_sorted(query(spark, empty_dir)) == expected
