"""Fuzzy matching to human entities: ranked candidates for manual review, and a matcher trained on known links."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from polyloom.functions.names import full_name
from polyloom.functions.numbers import percent
from polyloom.jobs.laureates import entities, pages
from polyloom.operators.candidates import Blocks, rank_candidates
from polyloom.operators.joins import semi_join, skew_join
from polyloom.operators.matcher import Matcher
from polyloom.operators.patterns import Graph
from polyloom.plans.scratch import materialize
from polyloom.sources.outputs import OutputFolder

_log = logging.getLogger(__name__)


def candidate_lists(records: DataFrame, graph: Graph, n: int) -> DataFrame:
    """Return the top ``n`` candidate humans per laureate, with a score out of 100 and the name and birth match levels.

    ``tied`` counts the entities that match at least at those levels. A laureate with no candidates keeps one row
    with nulls, so the output also shows who needs a manual lookup.
    """
    latest_records = pages.current(records, "given_name", "family_name", "birth_date")
    match_attributes = latest_records.select(
        "laureate_id", full_name("given_name", "family_name"), "birth_date"
    )
    laureates = materialize(
        match_attributes.toDF("record", "name", "birth_date"), "laureates"
    )
    ranked = rank_candidates(laureates, entities.get_human_match_attributes(graph), n)
    return laureates.join(ranked, "record", "left").selectExpr(
        "record AS laureate_id",
        "name",
        "place",
        "entity",
        "score",
        "name_match",
        "birth_match",
        "tied",
    )


def _evaluate_matches(matches: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row with the count of held-out people with a known link and the correct and incorrect match rates."""
    held_out_matches = skew_join(
        links.toDF("person", "linked"), matches.where("held_out"), ["person"]
    )
    per_person = held_out_matches.groupBy("person").agg(
        F.max(col("entity") == col("linked")).alias("right")
    )
    return per_person.agg(
        count("*").alias("held_out_people"),
        percent(count_if("right"), count("*")).alias("pct_right"),
        percent(count_if(~col("right")), count("*")).alias("pct_wrong"),
    )


def train_and_match(
    graph: Graph,
    output: OutputFolder,
    held_out_pattern: str = r"[05]\z",
    threshold: float = 0.3,
) -> tuple[DataFrame, DataFrame]:
    """Train a matcher, match every category member to a human, and write and return the matches and their evaluation.

    The model uses only labels and birth dates. People whose IRI matches ``held_out_pattern`` are held out:
    their identity links are used only for evaluation. A match needs a confidence strictly above ``threshold``.
    """
    is_held_out = col("person").rlike(held_out_pattern)
    people = graph.edges("voc:subject").selectExpr("s AS person").distinct()
    links = semi_join(
        graph.links("voc:sameAs").toDF("person", "entity"),
        entities.humans(graph),
        ["entity"],
    )
    links = materialize(links.distinct(), "known_links")

    match_attributes = entities.get_match_attributes(
        graph, people.toDF("record"), "ont:birthDate"
    )
    blocks = Blocks.of(match_attributes, entities.get_human_match_attributes(graph))
    candidates = materialize(blocks.graded(), "candidates")
    matcher = Matcher.train(
        blocks.with_links(
            candidates, links.where(~is_held_out).toDF("record", "entity")
        )
    )

    best_matches = matcher.best_matches(candidates, threshold).withColumnRenamed(
        "record", "person"
    )
    matches = people.join(best_matches, "person", "left").withColumn(
        "held_out", is_held_out
    )
    matches = output.write_table("matches", matches)
    evaluation = output.write_table("evaluation", _evaluate_matches(matches, links))
    _log.info("Entity matches: %s", evaluation.first())
    return matches, evaluation
