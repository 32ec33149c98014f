"""A BM25 inverted index with threshold search using block-max WAND (Ding and Suel, 2011).

Each entry's score is normalised by the score it would get with its own text as the query, so one threshold works for
both short and long entries. Blocks cover the same entries in every posting list (Dimopoulos, Nepomnyachiy and
Suel, 2013). This lets NumPy sum the block maxima for thousands of queries at once, and the WAND cursors
then visit only the live blocks, whose sum reaches the threshold. Most queries have no live blocks.
"""

import itertools
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from polyloom.llm.ragged import Ragged, concat_ranges, find_run_bounds

_SATURATION, _LENGTH_NORMALISATION = 1.2, 0.75
_CELLS_PER_STEP = 1 << 18
# Upper bounds and scores are summed in different orders, so allow for floating-point rounding error.
_SCORE_TOLERANCE = 1e-9


def compute_term_frequencies(
    texts: Ragged, vocabulary_size: int
) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct term ids in ascending order, and their frequencies. Negative ids are dropped."""
    in_vocabulary = texts.values >= 0
    keys = np.sort(
        texts.owners()[in_vocabulary] * vocabulary_size + texts.values[in_vocabulary]
    )
    run_bounds = find_run_bounds(keys)
    text_ids, term_ids = np.divmod(keys[run_bounds[:-1]], vocabulary_size)
    return Ragged(
        term_ids, np.searchsorted(text_ids, np.arange(len(texts) + 1))
    ), np.diff(run_bounds)


@dataclass(slots=True)
class _PostingsCursor:
    """A cursor over one term's posting list."""

    entry: int
    position: int
    stop: int
    bound: float


class Bm25Index:
    """Inverted index of ``entries`` (lists of term ids). Every id below ``vocabulary_size`` must occur in an entry."""

    def __init__(self, entries: Ragged, vocabulary_size: int, block_size: int = 4):
        terms, term_freq = compute_term_frequencies(entries, vocabulary_size)
        entry_ids, term_ids = terms.owners(), terms.values
        doc_freq = np.bincount(term_ids)[term_ids]
        idf = np.log1p((len(entries) - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = 1 + _LENGTH_NORMALISATION * (
            entries.lengths[entry_ids] / entries.lengths.mean() - 1
        )
        weights = (
            idf
            * term_freq
            * (_SATURATION + 1)
            / (term_freq + _SATURATION * length_norm)
        )
        weights /= terms.sums(weights)[entry_ids]

        order = np.argsort(term_ids, kind="stable")
        entry_ids = entry_ids[order]
        term_ids = term_ids[order]
        weights = weights[order]
        self._vocabulary_size = vocabulary_size
        self._block_size = block_size
        self._size = len(entries)
        self._entries = entry_ids
        self._weights = weights
        self._list_bounds = find_run_bounds(term_ids)
        self._list_maxima = np.maximum.reduceat(weights, self._list_bounds[:-1])

        self._block_count = -(-len(entries) // block_size)
        block_starts = find_run_bounds(
            term_ids * self._block_count + entry_ids // block_size
        )[:-1]
        self._blocks = Ragged(
            entry_ids[block_starts] // block_size,
            find_run_bounds(term_ids[block_starts]),
        )
        self._block_maxima = np.maximum.reduceat(weights, block_starts)

    def search(
        self, queries: Ragged, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each ``(query, entry, score)`` that reaches the positive threshold. Query terms are deduplicated."""
        queries, _ = compute_term_frequencies(queries, self._vocabulary_size)
        for query, live_pairs in itertools.groupby(
            self._live_blocks(queries, threshold), key=lambda pair: pair[0]
        ):
            for entry, score in self._wand(
                queries[query], [block for _, block in live_pairs], threshold
            ):
                yield query, entry, score

    def _live_blocks(
        self, queries: Ragged, threshold: float
    ) -> Iterator[tuple[int, int]]:
        """Yield, in order, the ``(query, block)`` pairs whose summed block maxima reach the threshold."""
        batch_size = max(_CELLS_PER_STEP // (16 * self._block_count), 1)
        blocks_per_term = self._blocks.lengths
        for start in range(0, len(queries), batch_size):
            batch = queries.take(
                np.arange(start, min(start + batch_size, len(queries)))
            )
            counts = blocks_per_term[batch.values]
            indices = concat_ranges(self._blocks.bounds[batch.values], counts)
            cells = (
                np.repeat(batch.owners() * self._block_count, counts)
                + self._blocks.values[indices]
            )
            live = np.flatnonzero(
                np.bincount(cells, self._block_maxima[indices])
                >= threshold - _SCORE_TOLERANCE
            )
            yield from zip(
                (start + live // self._block_count).tolist(),
                (live % self._block_count).tolist(),
            )

    def _wand(
        self, terms: np.ndarray, live_blocks: list[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Run WAND, scoring only the pivots: entries where the cursors' summed upper bounds reach the threshold."""
        entries = memoryview(self._entries)
        weights = memoryview(self._weights)
        starts = self._list_bounds[terms]
        columns = (
            self._entries[starts],
            starts,
            self._list_bounds[terms + 1],
            self._list_maxima[terms],
        )
        cursors = list(map(_PostingsCursor, *(column.tolist() for column in columns)))
        while True:
            cursors.sort(key=lambda cursor: cursor.entry)
            pivot_idx = bisect_left(
                list(itertools.accumulate(c.bound for c in cursors)),
                threshold - _SCORE_TOLERANCE,
            )
            if (
                pivot_idx == len(cursors)
                or (pivot := cursors[pivot_idx].entry) == self._size
            ):
                return
            next_live_idx = bisect_left(live_blocks, pivot // self._block_size)
            if next_live_idx == len(live_blocks):
                return
            target = max(pivot, live_blocks[next_live_idx] * self._block_size)
            if cursors[0].entry == target:
                score = sum(
                    weights[cursor.position]
                    for cursor in cursors
                    if cursor.entry == target
                )
                if score >= threshold:
                    yield target, score
                target += 1
            for cursor in cursors:
                if cursor.entry >= target:
                    break
                cursor.position = bisect_left(
                    entries, target, cursor.position, cursor.stop
                )
                cursor.entry = (
                    entries[cursor.position]
                    if cursor.position < cursor.stop
                    else self._size
                )
