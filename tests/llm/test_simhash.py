import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from polyloom.llm import queries, simhash
from polyloom.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    documents,
    lower_ascii,
    make_edge_case_rows,
    check_passthrough_and_count_rows,
    generate_prose,
    read_sample_table,
    words,
)
from tests.support import measure_shuffle_bytes, data_dir, make_df, collect_sorted


def fingerprint(text):
    tokens = words(lower_ascii(text))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def classes(values, edges):
    components = {value: frozenset([value]) for value in values}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_close_pairs(values, max_distance):
    return [
        pair
        for pair in itertools.combinations(set(values), 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    ]


def brute_force_clusters(rows):
    doc_fingerprints = [(row[0], fingerprint(row[1])) for row in rows]
    values = [value for _, value in doc_fingerprints]
    components = classes(values, find_close_pairs(values, 3))
    for doc_id, value in doc_fingerprints:
        yield doc_id, value, min(
            (
                i
                for i, v in doc_fingerprints
                if v in components[value] and i is not None
            ),
            default=None,
        )


def make_near_duplicate_chain():
    """Yield rows that each differ from the previous one by one word, so the first and last are not near-duplicates."""
    tokens = words(generate_prose(5, 600))
    for step in range(60):
        tokens[step * 10] = "changed"
        yield 100 - step, " ".join(tokens), "web"


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_connected_components_match_all_pairs_comparison(spark, distance):
    rng, values = random.Random(distance), [0, 7, 2**64 - 1, 2**64 - 8]
    for cluster_size in [2] * 150 + [8] * 20:
        centre = rng.getrandbits(64)
        flips = (
            rng.sample(range(64), rng.randint(0, distance + 1))
            for _ in range(cluster_size - 1)
        )
        values += [centre, *(centre ^ sum(1 << bit for bit in bits) for bits in flips)]
    signed_df = make_df(
        spark, "fingerprint long", [(value - (value >> 63 << 64),) for value in values]
    )
    edges = [
        (src % 2**64, dst % 2**64)
        for src, dst in link_fingerprints(signed_df, distance, len(values)).collect()
    ]
    assert len(edges) == len(set(edges))
    assert all((src ^ dst).bit_count() <= distance for src, dst in edges)
    assert classes(values, edges) == classes(values, find_close_pairs(values, distance))


def test_shuffles_fingerprints_instead_of_variants(spark):
    fingerprints_df = spark.range(20_000).selectExpr("xxhash64(id) AS fingerprint")
    assert (
        measure_shuffle_bytes(link_fingerprints(fingerprints_df, 3, 20_000))
        < 20_000 * 400
    )


def make_near_duplicate_fingerprints(count, max_distance):
    """Return distinct fingerprints within Hamming distance ``max_distance`` of a common centre."""
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    flips = (rng.sample(range(64), rng.randint(0, max_distance)) for _ in range(count))
    return np.unique(
        np.array([centre ^ sum(1 << bit for bit in bits) for bits in flips], np.uint64)
    )


def collect_bucket_members(values, distance, num_buckets):
    batch = pa.record_batch({"fingerprint": values.view(np.int64)})
    members_by_bucket = {}
    for bucket_ids, member_lists in simhash._route_to_buckets(
        distance, num_buckets, batch
    ):
        for bucket, members in zip(bucket_ids.tolist(), member_lists.to_pylist()):
            members_by_bucket.setdefault(bucket, []).extend(members)
    return {
        bucket: np.array(members).view(np.uint64)
        for bucket, members in members_by_bucket.items()
    }


@pytest.mark.parametrize("buckets", [1, 7, 300, 2000])
@pytest.mark.parametrize("distance", range(simhash.MAX_DISTANCE + 1))
def test_each_variant_is_emitted_once_in_its_assigned_bucket(distance, buckets):
    values = np.array(
        [0, 2**63, 2**64 - 1, *make_near_duplicate_fingerprints(3, 9).tolist()],
        np.uint64,
    )
    masks, num_inner_masks = simhash._build_flip_masks(distance)
    in_ball = (np.arange(len(masks)) < num_inner_masks) | (
        values[:, None] & masks == masks
    )
    variants = []
    for bucket, members in collect_bucket_members(values, distance, buckets).items():
        variants.append(
            np.concatenate(
                list(simhash._emit_variants(distance, buckets, bucket, members))
            )["variant"]
        )
        assert np.all(simhash._compute_bucket_ids(variants[-1], buckets) == bucket)
    assert np.array_equal(
        np.sort(np.concatenate(variants)), np.sort((values[:, None] ^ masks)[in_ball])
    )


def test_near_duplicates_do_not_skew_buckets():
    sizes = [
        len(members)
        for members in collect_bucket_members(
            make_near_duplicate_fingerprints(20_000, 8), 3, 300
        ).values()
    ]
    assert max(sizes) < 0.02 * sum(sizes)


def test_oversized_bucket_is_processed_in_chunks(monkeypatch):
    values = make_near_duplicate_fingerprints(600, 4)
    chunk_sizes = []
    original_collisions = simhash._collisions

    def collisions_spy(distance, variants):
        chunk_sizes.append(len(variants))
        return original_collisions(distance, variants)

    monkeypatch.setattr(simhash, "_VARIANTS_PER_BUCKET", 20_000)
    monkeypatch.setattr(simhash, "_collisions", collisions_spy)
    bucket_table = pa.table({"bucket": [0], "fingerprints": [values.view(np.int64)]})
    edges = np.hstack(list(simhash._find_bucket_collisions(3, 1, bucket_table))).view(
        np.uint64
    )
    assert len(chunk_sizes) > 5 and max(chunk_sizes) < 30_000
    assert classes(values.tolist(), edges.T.tolist()) == classes(
        values.tolist(), find_close_pairs(values.tolist(), 3)
    )


def test_clusters_edge_case_rows_and_transitive_near_duplicates(spark):
    rows = [*make_edge_case_rows(), *make_near_duplicate_chain()]
    actual = cluster_near_duplicates(documents(spark, rows)).collect()
    expected = Counter(brute_force_clusters(rows))
    assert (
        Counter(
            (row.row_key.doc_id, row.fingerprint % 2**64, row.component_id)
            for row in actual
        )
        == expected
    )
    assert (
        len({value for _, value, _ in expected})
        > len({component for _, _, component in expected}) + 10
    )


def test_keeps_one_row_per_cluster(spark):
    rows = (
        make_edge_case_rows()
        + [(None, generate_prose(8, 40), "web")] * 2
        + [(n, generate_prose(9, 40).upper(), "web") for n in (3, 2, 2)]
    )
    expected = [rows[i] for i in (0, 3, 4, 5, 6, 8, 12, 14, 17)]
    assert check_passthrough_and_count_rows(
        drop_near_duplicates(documents(spark, rows))
    ) == Counter(expected)


def test_no_documents(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus(spark):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_table("documents", "sf0.001")
    ]
    expected = sorted(
        (doc_id, f"{value:016x}", component)
        for doc_id, value, component in brute_force_clusters(rows)
    )
    assert (
        collect_sorted(queries.simhash_components(spark, data_dir("sf0.001")))
        == expected
    )
