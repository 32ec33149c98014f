"""Test graph pattern matching on examples, and graph algorithms against brute-force Python implementations."""

import itertools
import json
import random
from collections import Counter

import pytest

from polyloom.operators import traversal
from polyloom.operators.centrality import page_rank
from polyloom.operators.components import connected_components
from polyloom.operators.patterns import (
    ANY,
    Graph,
    Literal,
    parse_query_parts,
    filter_by_language,
    number,
    optional,
    filter_by,
)
from tests.support import make_df, sort_rows, collect_sorted

EDGES_SCHEMA = "src int, dst int"


@pytest.fixture
def graph(spark):
    links = [
        ("ann", "born", "ely"),
        ("ann", "born", "ely"),
        ("bob", "born", "rye"),
        ("ely", "in", "land"),
    ]
    links += [("ann", "knows", "bob"), ("bob", "knows", "bob"), ("cy", "knows", "ann")]
    literals = [
        ("ann", "label", "Ann", "en", ""),
        ("bob", "label", "Roberto", "es", ""),
        ("land", "label", "Land", "en", ""),
        ("cy", "born", "urn:ely", "", ""),
        ("ann", "age", "9", "", "xsd:integer"),
        ("bob", "age", "1e1", "", "xsd:double"),
        ("cy", "age", "young", "", "xsd:integer"),
    ]
    triples = [(f"urn:{s}", f"urn:{p}", f"urn:{o}", "iri", "", "") for s, p, o in links]
    triples += [
        (f"urn:{s}", f"urn:{p}", o, "literal", lang, datatype)
        for s, p, o, lang, datatype in literals
    ]
    return Graph(make_df(spark, "triples", triples), {"x": "urn:"})


def test_literal_never_matches_iri(graph):
    assert collect_sorted(graph.select(["who"], ("?who", "x:born", "x:ely"))) == [
        ("urn:ann",)
    ]
    assert collect_sorted(
        graph.select(["who"], ("?who", "x:born", Literal("urn:ely")))
    ) == [("urn:cy",)]
    assert graph.match(("?who", "x:born", "?town"), ("?town", "x:in", ANY)).count() == 1


def test_filter_inside_optional_group_keeps_outer_rows(graph):
    optional_name = optional(
        ("?who", "x:label", "?name"), filter_by_language("?name", "en")
    )
    result_df = graph.select(None, ("?who", "x:knows", ANY), optional_name)
    assert collect_sorted(result_df) == [
        ("urn:ann", "Ann"),
        ("urn:bob", None),
        ("urn:cy", None),
    ]


def test_optional_group_matches_all_or_nothing(graph):
    people = ("?who", "x:knows", ANY)
    born = ("?who", "x:born", "?town")
    located = ("?town", "x:in", "?land")
    single_group_df = graph.select(["town", "land"], people, optional(born, located))
    assert collect_sorted(single_group_df) == [(None, None), ("urn:ely", "urn:land")]
    nested_df = graph.select(
        ["town", "land"], people, optional(born, optional(located))
    )
    assert collect_sorted(nested_df) == [
        ("urn:ely", None),
        ("urn:ely", "urn:land"),
        ("urn:rye", None),
    ]


def test_filters_compare_numbers_by_value_and_can_reference_outer_variables(graph):
    is_older = filter_by(
        lambda own, other: number(own) < number(other), "?own", "?other"
    )
    older_friend = optional(
        ("?who", "x:knows", "?friend"), ("?friend", "x:age", "?other"), is_older
    )
    result_df = graph.select(["who", "friend"], ("?who", "x:age", "?own"), older_friend)
    assert collect_sorted(result_df) == [
        ("urn:ann", "urn:bob"),
        ("urn:bob", None),
        ("urn:cy", None),
    ]


def test_variables_can_repeat_and_bind_predicates(graph):
    assert collect_sorted(graph.select(None, ("?who", "?how", "?who"))) == [
        ("urn:bob", "urn:knows")
    ]


def test_result_is_independent_of_connected_pattern_order(graph):
    patterns = [
        ("?x", "x:born", "?X"),
        ("?X", "x:in", "?land"),
        ("?land", "x:label", "?name"),
    ]
    for permutation in itertools.permutations(patterns):
        assert collect_sorted(graph.select(["x", "X", "name"], *permutation)) == [
            ("urn:ann", "urn:ely", "Land")
        ]


def test_parses_pattern_from_json(graph):
    pattern_json = """[["?who", "x:age", "?age"], {"number": ["?age", ">=", 9]},
        {"optional": [["?who", "x:label", "?name"], {"language": ["?name", "es"]}]}]"""
    result_df = graph.select(None, *parse_query_parts(json.loads(pattern_json)))
    assert collect_sorted(result_df) == [
        ("urn:ann", "9", None),
        ("urn:bob", "1e1", "Roberto"),
    ]
    with pytest.raises(ValueError, match="Cannot read"):
        parse_query_parts([{"number": ["?age", "~", 9]}])


def test_joins_patterns_with_same_constant_subject(graph):
    result_df = graph.select(
        None, ("x:ann", "x:label", "?name"), ("urn:ann", "x:age", "?age")
    )
    assert collect_sorted(result_df) == [("Ann", "9")]


def test_ask_returns_exactly_one_row(graph):
    assert collect_sorted(graph.ask(("x:ann", "x:born", "x:ely"))) == [(True,)]
    assert collect_sorted(graph.ask(("x:cy", "x:born", "x:ely"))) == [(False,)]
    assert collect_sorted(graph.ask((ANY, "x:born", ANY))) == [(True,)]
    assert collect_sorted(graph.ask((ANY, "x:died", ANY))) == [(False,)]


@pytest.mark.parametrize(
    ("parts", "complaint"),
    [
        ([("?a", "x:age", "?b"), ("?c", "x:age", "?d")], "must share"),
        (
            [
                ("?a", "x:age", ANY),
                optional(("?a", "x:born", "?b")),
                ("?b", "x:in", ANY),
            ],
            "may be unbound",
        ),
        ([("?a", "x:age", ANY), filter_by_language("?name", "en")], "no pattern"),
        ([optional(("?a", "x:age", ANY))], "must start"),
        ([(Literal("a"), "x:age", "?b")], "Only an object"),
    ],
)
def test_rejects_invalid_patterns(graph, parts, complaint):
    with pytest.raises(ValueError, match=complaint):
        graph.match(*parts)


def reference_nearest_goals(edges, goals):
    best = {goal: (0, goal) for goal in goals}
    while True:
        candidates = [
            (src, (best[dst][0] + 1, best[dst][1])) for src, dst in edges if dst in best
        ]
        updates = {
            node: path
            for node, path in candidates
            if node not in best or path < best[node]
        }
        if not updates:
            return sorted((node, goal, hops) for node, (hops, goal) in best.items())
        best |= updates


@pytest.mark.parametrize("passes_before_shortcuts", [1, 6])
def test_nearest_goal_handles_cycles_ties_and_branches(
    spark, monkeypatch, passes_before_shortcuts
):
    monkeypatch.setattr(traversal, "PASSES_BEFORE_SHORTCUTS", passes_before_shortcuts)
    rng = random.Random(8)
    edges = [(node, node - rng.randint(1, 3)) for node in range(3, 150)]
    edges += [(node, node + rng.randint(-9, 9)) for node in rng.sample(range(150), 30)]
    edges += [(200, 201), (201, 202), (202, 200), (7, 7), (90, 200)]
    goals = [0, 1, 2, 70, 300]
    result_df = traversal.find_nearest_goal(
        make_df(spark, EDGES_SCHEMA, edges),
        make_df(spark, "g int", [(g,) for g in goals]),
    )
    assert collect_sorted(result_df) == reference_nearest_goals(edges, goals)


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    calls = []
    materialize = traversal.materialize_counting
    monkeypatch.setattr(
        traversal,
        "materialize_counting",
        lambda *args: calls.append(1) or materialize(*args),
    )
    chain_df = spark.range(3000).selectExpr(
        "string(id + 1) AS src", "string(id) AS dst"
    )
    assert collect_sorted(traversal.compute_distances_to(chain_df, "0")) == sort_rows(
        (str(n), n) for n in range(3001)
    )
    assert len(calls) < 20


def test_ladder_graph_materializes_each_node_about_once(spark, monkeypatch):
    row_counts = []
    materialize = traversal.materialize_counting

    def materialize_spy(df, label, *condition):
        materialized = materialize(df, label, *condition)
        row_counts.extend([materialized[0].count()] if label == "paths" else [])
        return materialized

    monkeypatch.setattr(traversal, "materialize_counting", materialize_spy)
    monkeypatch.setattr(traversal, "PASSES_BEFORE_SHORTCUTS", 2)
    edges = [(node, node // 2 * 2 - step) for node in range(2, 160) for step in (1, 2)]
    result_df = traversal.find_nearest_goal(
        make_df(spark, EDGES_SCHEMA, edges), make_df(spark, "g int", [(0,)])
    )
    assert collect_sorted(result_df) == reference_nearest_goals(edges, [0])
    assert len(row_counts) <= 7 and sum(row_counts) == 158


def test_connected_components_handles_paths_stars_and_isolated_nodes(spark):
    rng = random.Random(9)
    path = rng.sample(range(1000, 2000), 1000)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [
        *zip(path, path[1:]),
        *[(2500, leaf) for leaf in range(2000, 2400)],
        (3000, 3000),
    ]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members), len(members)) for node, members in components.items()
    )
    assert (
        collect_sorted(
            connected_components(make_df(spark, EDGES_SCHEMA, [*edges, (None, 4000)]))
        )
        == expected
    )


@pytest.mark.parametrize("iterations", [0, 7])
def test_page_rank_matches_reference_power_iteration(spark, iterations):
    rng = random.Random(10)
    raw_edges = [(rng.randrange(30), rng.randrange(40)) for _ in range(70)] * 2 + [
        (1, 1)
    ]
    edges = set(raw_edges)
    nodes = sorted({node for edge in edges for node in edge})
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)

    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_degree[node])
        next_scores = dict.fromkeys(nodes, (0.3 + 0.7 * dangling_mass) / len(nodes))
        for src, dst in edges:
            next_scores[dst] += 0.7 * scores[src] / out_degree[src]
        scores = next_scores

    expected = [
        (node, pytest.approx(scores[node], rel=1e-12), in_degree[node])
        for node in nodes
    ]
    assert (
        collect_sorted(
            page_rank(make_df(spark, EDGES_SCHEMA, raw_edges), iterations, damping=0.7)
        )
        == expected
    )
