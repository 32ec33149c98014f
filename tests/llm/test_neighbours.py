import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from polyloom.llm import queries
from polyloom.llm.multi_index import Codebooks
from polyloom.llm.neighbours import NeighbourIndex
from tests.llm.corpus import read_sample_table
from tests.support import data_dir, make_df, collect_sorted

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def inner_product(left, right):
    total = 0.0
    for a, b in zip(left, right):
        total += a * b
    return total


def brute_force_knn(vectors, k):
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 20 == 0):
        ranked = sorted(
            (-inner_product(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def recall(actual, ground_truth):
    return len(
        {(q, v, s) for q, _, v, s in actual}
        & {(q, v, s) for q, _, v, s in ground_truth}
    ) / len(ground_truth)


def build_index_and_queries(spark, rows, **index_options):
    colliding_columns = {
        name: lit("own")
        for name in ("cell", "score", "rank", "query_id", "segment", "number")
    }
    index = NeighbourIndex.build(
        make_df(spark, EMBEDDINGS_SCHEMA, rows).withColumns(colliding_columns),
        **index_options
    )
    return index, index.vectors.where("vec_id % 20 = 0")


def test_traversal_yields_each_cell_once_in_order_of_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(300, 7)), 9, seed=0)
    query = rng.normal(size=7)
    similarities = np.add.outer(
        codebooks.first @ query[:4], codebooks.second @ query[4:]
    ).ravel()
    assert list(codebooks.traverse(query)) == np.argsort(-similarities).tolist()


def test_clustered_vectors_reach_high_recall_at_small_search_depth(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(12, 16))[rng.integers(0, 12, 3000)] + rng.normal(
        0, 0.1, (3000, 16)
    )
    vectors = dict(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )
    index, queries_df = build_index_and_queries(
        spark, list(vectors.items()), sample_rows=1000, segment_bytes=1 << 17
    )
    depth = index.depth_for_recall(queries_df, 10, 0.97, sample_rows=50)
    assert depth < 3000 / 6
    assert (
        recall(
            index.search(queries_df, 10, depth).collect(),
            list(brute_force_knn(vectors, 10)),
        )
        >= 0.9
    )


def test_full_depth_search_is_exact_with_ties_and_skewed_cell(spark):
    rng = np.random.default_rng(2)
    duplicate_vector = rng.normal(size=5).tolist()
    vectors = {
        n: (
            duplicate_vector
            if n % 3 == 0
            else (rng.normal(size=5) * (1 + n % 4)).tolist()
        )
        for n in range(-60, 300)
    }
    index, queries_df = build_index_and_queries(
        spark, list(vectors.items()), segment_bytes=1 << 14
    )
    assert collect_sorted(index.search(queries_df, 20, len(vectors))) == list(
        brute_force_knn(vectors, 20)
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        0: [1.0, 2.0, 3.0],
        1: [-1.0],
        2: [0.0, 0.0, 0.5, 9.0],
        20: [1.0, 2.0, 3.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [math.nan, 1.0],
        [math.inf],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (0, valid_vectors[0]),
        (1, [5.0]),
        (None, [7.0]),
        *zip(range(40, 999, 20), invalid_vectors),
    ]
    index, queries_df = build_index_and_queries(spark, rows)
    assert collect_sorted(
        index.search(queries_df, 20, index.depth_for_recall(queries_df, 20, 0.9))
    ) == list(brute_force_knn(valid_vectors, 20))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["none", "one"])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, rows):
    index, queries_df = build_index_and_queries(spark, rows)
    assert (
        index.search(
            queries_df, 20, index.depth_for_recall(queries_df, 20, 0.9)
        ).collect()
        == []
    )


def test_recall_on_sample_embeddings(spark):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_table("embeddings", "sf0.1")
    }
    actual = collect_sorted(queries.nearest_neighbours(spark, data_dir("sf0.1")))
    ground_truth = list(brute_force_knn(vectors, 20))
    assert [row[:2] for row in actual] == [row[:2] for row in ground_truth]
    assert all(
        score == inner_product(vectors[query_id], vectors[vec_id])
        for query_id, _, vec_id, score in actual
    )
    assert recall(actual, ground_truth) >= 0.95
