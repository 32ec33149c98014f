import itertools
import zlib
from collections import Counter, defaultdict

from polyloom.llm import queries
from polyloom.llm.sharding import partition_graph, plan_shards, shard_documents
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    check_passthrough_and_count_rows,
    generate_prose,
    read_sample_table,
)
from tests.support import data_dir, make_df


def get_shard_sizes(rows):
    return [
        sum(row.size for row in rows if row.shard == shard)
        for shard in sorted({row.shard for row in rows})
    ]


def assert_slots_are_contiguous(rows):
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


def test_label_propagation_cuts_far_fewer_edges_than_random_assignment(spark):
    """Every node has an edge, so shards can only swap nodes; there are no isolated nodes to rebalance with."""
    clique_edges = [
        pair
        for start in range(0, 400, 4)
        for pair in itertools.combinations(range(start, start + 4), 2)
    ]
    nodes_df = make_df(
        spark, "node long, size long", [(node, 10) for node in range(400)]
    )
    edges_df = make_df(
        spark,
        "src long, dst long",
        [*clique_edges, *clique_edges[:5], (1, 1), (2, None), (3, 777)],
    )
    cut_sizes = []
    for passes in (0, 5):
        shard_by_node = dict(
            partition_graph(
                nodes_df, edges_df, 4, slack=0.05, max_passes=passes
            ).collect()
        )
        assert (
            len(shard_by_node) == 400
            and max(Counter(shard_by_node.values()).values()) <= 105
        )
        cut_sizes.append(
            sum(shard_by_node[src] != shard_by_node[dst] for src, dst in clique_edges)
        )
    assert cut_sizes[1] < cut_sizes[0] / 4


def test_shards_stay_balanced_with_oversized_duplicate_group(spark):
    rows = [(n, generate_prose(0 if n % 3 == 0 else n, 20), "web") for n in range(1200)]
    assignments = plan_shards(documents(spark, rows), 8).collect()
    shard_sizes = get_shard_sizes(assignments)
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.03 * min(shard_sizes)
    assert (
        max(
            Counter(
                row.shard for row in assignments if row.row_key.doc_id % 3 == 0
            ).values()
        )
        > 120
    )
    assert_slots_are_contiguous(assignments)


def test_edge_case_rows_get_unique_slots_independent_of_partitioning(spark):
    rows = (
        make_edge_case_rows()
        + [(n, generate_prose(n // 2, 300), "web") for n in range(200)] * 2
    )
    sharded_df = shard_documents(documents(spark, rows), 3).cache()
    assert check_passthrough_and_count_rows(
        sharded_df, replaced=("shard", "slot")
    ) == Counter(rows)
    assert_slots_are_contiguous(sharded_df.collect())
    repartitioned_plan_df = plan_shards(
        documents(spark, rows[::-1], partitions=5), 3
    ).select("row_key.doc_id", "shard", "slot")
    assert set(repartitioned_plan_df.collect()) == set(
        sharded_df.select("doc_id", "shard", "slot").collect()
    )


def test_no_documents(spark):
    assert shard_documents(documents(spark, []), 8).collect() == []


def test_sample_corpus(spark):
    texts = {
        doc["doc_id"]: doc["text"].encode() for doc in read_sample_table("documents")
    }
    assignments = queries.balanced_shards(spark, data_dir("sf0.01")).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in assignments) == sorted(expected)
    assert_slots_are_contiguous(assignments)
    assert len(get_shard_sizes(assignments)) == 8 and max(
        get_shard_sizes(assignments)
    ) < 1.05 * min(get_shard_sizes(assignments))
    shards_by_text = defaultdict(set)
    for row in assignments:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
