"""Ragged arrays: variable-length lists stored in one flat array, so that NumPy can vectorize over a whole batch."""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def find_true_runs(flags: np.ndarray) -> list[list[int]]:
    """Return the ``[start, stop]`` of each maximal run of true flags."""
    return (
        np.flatnonzero(np.diff(flags, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_lists(cls, lists: Sequence[Sequence[int]], dtype: type) -> "Ragged":
        """Build a ragged array by copying Python lists."""
        bounds = lengths_to_bounds(np.fromiter(map(len, lists), np.int64, len(lists)))
        return cls(
            np.fromiter(itertools.chain.from_iterable(lists), dtype, bounds[-1]), bounds
        )

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type | np.dtype
    ) -> "Ragged":
        """Deserialize a column produced by :meth:`to_binary`."""
        blobs = column.to_pylist()
        lengths = (
            np.fromiter(map(len, blobs), np.int64, len(blobs))
            // np.dtype(dtype).itemsize
        )
        return cls(np.frombuffer(b"".join(blobs), dtype), lengths_to_bounds(lengths))

    def to_binary(self) -> pa.Array:
        """Serialize each row as raw bytes, which Spark transfers much faster than a numeric array."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values.tobytes())]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop]
            for start, stop in itertools.pairwise(self.bounds.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, which has one entry per value, within each row."""
        return np.bincount(self.owners(), weights, len(self))

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at ``indices``, in the given order."""
        starts = self.bounds[indices]
        lengths = self.bounds[1:][indices] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)
        )

    def substitute(self, replacements: "Ragged") -> "Ragged":
        """Replace each value ``v`` with the values in row ``v`` of ``replacements``."""
        replaced = replacements.take(self.values)
        return Ragged(replaced.values, replaced.bounds[self.bounds])

    def followed_by(self, other: "Ragged") -> "Ragged":
        """Concatenate these rows with the rows of ``other``."""
        bounds = np.concatenate([self.bounds, other.bounds[1:] + self.bounds[-1]])
        return Ragged(np.concatenate([self.values, other.values]), bounds)

    def ending_with(self, value: int) -> "Ragged":
        """Return a copy with ``value`` appended to every row."""
        return Ragged(
            np.insert(self.values, self.bounds[1:], value),
            self.bounds + np.arange(len(self) + 1),
        )
