"""Approximate nearest neighbour search by inner product, using an inverted multi-index with exact reranking.

Vectors are sorted by cell and split into fixed-size segments, so a skewed cell simply spans several segments. A
query probes cells nearest first until it has covered ``depth`` entries, and is routed to the segments that contain
them. There it is scored against those entries' original vectors.

The right depth depends on the data: well-clustered vectors need few entries, while unclustered ones need a large
fraction of the index. It is therefore calibrated as the depth at which a sample of queries reaches the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    desc,
    exists,
    expr,
    forall,
    isnotnull,
    lit,
    pmod,
    size,
    xxhash64,
)

from polyloom.llm.multi_index import Codebooks
from polyloom.llm.ragged import (
    Ragged,
    lengths_to_bounds,
    concat_ranges,
    find_run_bounds,
)
from polyloom.llm.tables import LARGE_ROW_WRITE_OPTIONS
from polyloom.llm.tasks import Columns, group_into_blocks, map_groups, map_slices
from polyloom.operators.joins import skew_join
from polyloom.operators.ranking import top_n_per_group, with_row_number
from polyloom.plans.barriers import disable_broadcast, spread
from polyloom.plans.scratch import materialize, materialize_counting

_MATCHES_SCHEMA = "query_id long, vec_id long, cell int, score double"
_QUERIES_PER_BLOCK = 256
_ENTRIES_PER_CELL = 16
_MAX_CENTROIDS = 2048
# Rounding in a matrix product varies by position, so scores this close to the top-k cutoff are also recomputed.
_SCORE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class _IndexLayout:
    """Metadata for routing queries to segments: the codebooks and each cell's start offset in the sorted entries."""

    codebooks: Codebooks
    cell_starts: np.ndarray
    segment_entries: int
    dimensions: int


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, cast to double precision, for the rows that are valid for search.

    Drops null ids, and vectors that are null, empty or all zero or contain a null or non-finite component. Rows are
    deduplicated by id, keeping the lexicographically smallest vector.
    """
    df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS embedding"
    )
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    valid_df = df.where(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``dimensions``.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _sample_vectors(
    vectors: DataFrame, n_rows: int, limit: int, seed: int
) -> DataFrame:
    """Sample up to ``limit`` of ``n_rows`` vectors by id hash. Only about ``2 * limit`` rows reach the sort."""
    bucket = pmod(xxhash64(lit(seed), "vec_id"), max(n_rows, 1))
    return vectors.where(bucket < 2 * limit).orderBy(bucket, "vec_id").limit(limit)


def _assign_cells(
    codebooks: Broadcast, dimensions: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    yield *batch.columns, codebooks.value.cells_of(
        _to_matrix(batch["embedding"], dimensions)
    )


def _pack_segment(dimensions: int, entries: pa.Table) -> Iterator[Columns]:
    entries = entries.sort_by("number")
    arrays = (
        entries["vec_id"].to_numpy(),
        entries["cell"].to_numpy(),
        _to_matrix(entries["embedding"], dimensions),
    )
    yield [entries["segment"][0].as_py()], *([array.tobytes()] for array in arrays)


def _probe_cells(
    shared: Broadcast, depth: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield the cells to rerank for each query and segment. The last cell is probed in full, even past ``depth``."""
    layout: _IndexLayout = shared.value
    cell_starts = layout.cell_starts
    cell_sizes = memoryview(np.diff(layout.cell_starts))
    for query_id, query in zip(
        batch["vec_id"].to_pylist(), _to_matrix(batch["embedding"], layout.dimensions)
    ):
        visited, n_entries = [], 0
        for cell in layout.codebooks.traverse(query):
            if cell_sizes[cell]:
                visited.append(cell)
                n_entries += cell_sizes[cell]
                if n_entries >= depth:
                    break
        cells = np.sort(np.array(visited, np.int32))
        first_segment = cell_starts[cells] // layout.segment_entries
        n_segments = (
            (cell_starts[cells + 1] - 1) // layout.segment_entries - first_segment + 1
        )
        segments = concat_ranges(first_segment, n_segments)
        probes = Ragged(np.repeat(cells, n_segments), find_run_bounds(segments))
        yield segments[probes.bounds[:-1]], [query_id] * len(probes), [query] * len(
            probes
        ), probes.to_binary()


def _score_probed_cells(
    queries: np.ndarray, probes: Ragged, vectors: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Compute each query's inner products with the entries in its probed cells. Other entries are NaN."""
    scores = np.full((len(queries), len(vectors)), np.nan)
    order = np.argsort(probes.values, kind="stable")
    queries_by_cell = Ragged(
        probes.owners()[order], find_run_bounds(probes.values[order])
    )
    probed_cells = probes.values[order[queries_by_cell.bounds[:-1]]]
    for rows, start, stop in zip(
        queries_by_cell,
        np.searchsorted(cells, probed_cells),
        np.searchsorted(cells, probed_cells, "right"),
    ):
        scores[rows, start:stop] = queries[rows] @ vectors[start:stop].T
    return scores


def _select_top_k(
    query_ids: list[int],
    queries: np.ndarray,
    scores: np.ndarray,
    segment: tuple,
    k: int,
) -> Columns:
    """Return each query's top ``k`` entries in a segment. Scores are summed in order so equal vectors tie exactly."""
    ids, cells, vectors = segment
    tolerances = _SCORE_TOLERANCE * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    top_indices, top_scores = [], []
    for query_id, query, row, tolerance in zip(query_ids, queries, scores, tolerances):
        candidates = np.flatnonzero(~np.isnan(row) & (ids != query_id))
        if len(candidates) > k:
            candidates = candidates[
                row[candidates] >= np.partition(row[candidates], -k)[-k] - tolerance
            ]
        exact_scores = np.cumsum(vectors[candidates] * query, axis=1)[:, -1]
        order = np.lexsort((ids[candidates], -exact_scores))[:k]
        top_indices.append(candidates[order])
        top_scores.append(exact_scores[order])
    indices = np.concatenate(top_indices)
    return (
        np.repeat(query_ids, list(map(len, top_indices))),
        ids[indices],
        cells[indices],
        np.concatenate(top_scores),
    )


def _unpack_segments(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for ids, cells, vectors in zip(batch["ids"], batch["cells"], batch["vectors"]):
        ids = np.frombuffer(ids.as_py(), np.int64)
        cells = np.frombuffer(cells.as_py(), np.int32)
        yield ids, cells, np.frombuffer(vectors.as_py()).reshape(len(ids), -1)


def _rerank(k: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    for (ids, cells, vectors), block in zip(_unpack_segments(batch), batch["block"]):
        query_ids, embeddings, probes = block.values.flatten()
        queries = _to_matrix(embeddings, vectors.shape[1])
        scores = _score_probed_cells(
            queries, Ragged.from_binary(probes, np.int32), vectors, cells
        )
        yield _select_top_k(
            query_ids.to_pylist(), queries, scores, (ids, cells, vectors), k
        )


def _brute_force_search(
    sample: Broadcast, k: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    query_ids, queries = sample.value
    for ids, cells, vectors in _unpack_segments(batch):
        yield _select_top_k(
            query_ids, queries, queries @ vectors.T, (ids, cells, vectors), k
        )


def _compute_required_depths(
    shared: Broadcast, sample: Broadcast, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """For each ground-truth neighbour, yield the minimum depth at which the query probes that neighbour's cell."""
    layout: _IndexLayout = shared.value
    queries = dict(zip(*sample.value))
    cell_sizes = memoryview(np.diff(layout.cell_starts))
    for query_id, cells in zip(
        batch["query_id"].to_pylist(), batch["cells"].to_pylist()
    ):
        remaining, depth_by_cell, n_entries = set(cells), {}, 0
        cell_iter = layout.codebooks.traverse(queries[query_id])
        while remaining:
            if (cell := next(cell_iter)) in remaining:
                remaining.remove(cell)
                depth_by_cell[cell] = n_entries + 1
            n_entries += cell_sizes[cell]
        yield [[depth_by_cell[cell] for cell in cells]]


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(
        matches, k, ["query_id"], [desc("score"), "vec_id"]
    ).withColumnRenamed("place", "rank")


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of all valid vectors, grouped by cell. ``vectors`` holds the same rows as a flat table."""

    vectors: DataFrame
    segments: DataFrame
    layout: Broadcast

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        sample_rows: int = 20_000,
        segment_bytes: int = 4 << 20,
        seed: int = 0,
    ) -> "NeighbourIndex":
        """Index the rows kept by :func:`filter_valid_vectors`, fitting codebooks on up to ``sample_rows`` of them.

        Shorter vectors are zero-padded. Each codebook has at most 2,048 centroids, which bounds the size of the
        broadcast cell offset table. Extra columns are ignored, and searching an empty index returns no rows.
        """
        sc = embeddings.sparkSession.sparkContext
        vectors, n_rows = materialize_counting(
            filter_valid_vectors(embeddings), "vectors"
        )
        dimensions = max(vectors.agg(F.max(size("embedding"))).first()[0] or 0, 2)
        sample = _to_matrix(
            _sample_vectors(vectors, n_rows, sample_rows, seed).toArrow()["embedding"],
            dimensions,
        )
        n_centroids = min(math.isqrt(n_rows // _ENTRIES_PER_CELL) + 1, _MAX_CENTROIDS)
        codebooks = Codebooks.fit(
            sample if len(sample) else np.zeros((1, dimensions)), n_centroids, seed
        )

        assign_fn = partial(_assign_cells, sc.broadcast(codebooks), dimensions)
        with_cells = map_slices(
            vectors, assign_fn, "vec_id long, embedding array<double>, cell int"
        )
        entries = with_row_number(with_cells, ["cell", "vec_id"], "number")
        counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(n_centroids**2, np.int64)
        cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()

        segment_entries = max(segment_bytes // (8 * max(dimensions, 64)), 1)
        entries = entries.withColumn("segment", expr(f"number DIV {segment_entries}"))
        schema = "segment long, ids binary, cells binary, vectors binary"
        segments = map_groups(
            entries, ["segment"], partial(_pack_segment, dimensions), schema
        )
        layout = _IndexLayout(
            codebooks, lengths_to_bounds(cell_sizes), segment_entries, dimensions
        )
        return cls(
            vectors,
            materialize(segments, "segments", LARGE_ROW_WRITE_OPTIONS),
            sc.broadcast(layout),
        )

    def depth_for_recall(
        self, queries: DataFrame, k: int, recall: float, sample_rows: int = 256
    ) -> int:
        """Estimate the depth needed to reach ``recall``, using brute-force search on up to ``sample_rows`` queries."""
        sampled_queries = _sample_vectors(
            queries, queries.count(), sample_rows, seed=1
        ).toArrow()
        if not sampled_queries.num_rows:
            return k + 1
        matrix = _to_matrix(sampled_queries["embedding"], self.layout.value.dimensions)
        sample_bc = queries.sparkSession.sparkContext.broadcast(
            (sampled_queries["vec_id"].to_pylist(), matrix)
        )
        ground_truth = _rank_matches(
            map_slices(
                self.segments,
                partial(_brute_force_search, sample_bc, k),
                _MATCHES_SCHEMA,
            ),
            k,
        )
        cells = ground_truth.groupBy("query_id").agg(
            collect_list("cell").alias("cells")
        )
        depths = map_slices(
            cells,
            partial(_compute_required_depths, self.layout, sample_bc),
            "depth long",
        ).toArrow()["depth"]
        return (
            int(np.quantile(depths.to_numpy(), recall, method="higher"))
            if len(depths)
            else k + 1
        )

    def search(self, queries: DataFrame, k: int, depth: int) -> DataFrame:
        """Return the approximate top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``queries`` must contain only valid vectors. A query never matches its own id, and ties are broken by the
        smaller id. At least ``k`` other entries are probed, so a query has fewer than ``k`` results only if the index
        is too small. Extra columns are ignored.
        """
        schema = "segment long, query_id long, embedding array<double>, probes binary"
        probe_fn = partial(_probe_cells, self.layout, max(depth, k + 1))
        probes = map_slices(
            spread(queries.select("vec_id", "embedding"), "vec_id"), probe_fn, schema
        )
        blocks = group_into_blocks(
            materialize(probes, "probes"), "segment", lit(1), _QUERIES_PER_BLOCK
        )
        joined = skew_join(blocks, disable_broadcast(self.segments), ["segment"])
        return _rank_matches(
            map_slices(joined, partial(_rerank, k), _MATCHES_SCHEMA), k
        ).select("query_id", "rank", "vec_id", "score")
