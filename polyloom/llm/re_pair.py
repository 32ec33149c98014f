"""Re-Pair grammar compression of token ids (Larsson and Moffat, 2000), with random access.

The most frequent pairs of adjacent symbols are repeatedly replaced by new symbols. Each pass replaces thousands
of pairs at once so that NumPy can vectorize it; where two pairs overlap, the more frequent takes priority. Every
rule stores the length of its expansion, so a reader can seek to any token without decoding the preceding ones.
"""

from dataclasses import dataclass

import numpy as np

from polyloom.llm.ragged import lengths_to_bounds, find_run_bounds

# Storing a rule costs about four symbols, so replacing a rarer pair would not save space.
_MIN_PAIR_FREQUENCY = 5
_MAX_RULES = 1 << 16
_MIN_RULES = 1 << 13
_RULES_PER_PASS = 4096
# Stop once a pass shortens the sequence by less than this fraction.
_MIN_SAVING = 0.01
_HASH_TABLE_BITS = 18
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def symbol_dtype(num_terminals: int) -> np.dtype:
    """Return little-endian uint16 if it can hold the terminals plus ``_MIN_RULES`` rules, otherwise uint32."""
    return np.dtype("<u2" if num_terminals + _MIN_RULES <= 1 << 16 else "<u4")


def _find_frequent_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    """Return up to ``limit`` pairs that meet the minimum frequency, most frequent first."""
    sorted_pairs = np.sort(pairs)
    # Keep n - _MIN_PAIR_FREQUENCY + 1 copies of a pair that occurs n times, which drops rare pairs entirely.
    sorted_pairs = sorted_pairs[_MIN_PAIR_FREQUENCY - 1 :][
        sorted_pairs[_MIN_PAIR_FREQUENCY - 1 :]
        == sorted_pairs[: 1 - _MIN_PAIR_FREQUENCY]
    ]
    run_bounds = find_run_bounds(sorted_pairs)
    return sorted_pairs[run_bounds[:-1]][
        np.argsort(-np.diff(run_bounds), kind="stable")[:limit]
    ]


def _lookup_pair_ranks(pairs: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return each pair's index in ``candidates``, or ``len(candidates)`` if it is not found.

    On a hash collision, the lower-ranked candidate is treated as not found and deferred to a later pass.
    """
    pair_bits = 8 * pairs.itemsize
    multiplier = pairs.dtype.type(_HASH_MULTIPLIER >> (64 - pair_bits))
    shift = pair_bits - _HASH_TABLE_BITS
    hash_table = np.full(1 << _HASH_TABLE_BITS, len(candidates), np.uint16)
    np.minimum.at(
        hash_table,
        candidates * multiplier >> shift,
        np.arange(len(candidates), dtype=np.uint16),
    )
    ranks = hash_table.take(pairs * multiplier >> shift)
    return np.where(
        candidates.take(ranks, mode="clip") == pairs, ranks, np.uint16(len(candidates))
    )


def _find_replacement_positions(ranks: np.ndarray, sentinel_rank: int) -> np.ndarray:
    """Find where a candidate pair outranks both overlapping pairs. In a run of one symbol, skip every other pair."""
    repeats = (
        np.flatnonzero((ranks[1:] == ranks[:-1]) & (ranks[1:] < sentinel_rank)) + 1
    )
    run_bounds = find_run_bounds(repeats - np.arange(len(repeats)))
    ranks[
        repeats[
            (np.arange(len(repeats)) - np.repeat(run_bounds[:-1], np.diff(run_bounds)))
            % 2
            == 0
        ]
    ] = sentinel_rank
    padded = np.pad(ranks, 1, constant_values=sentinel_rank)
    return np.flatnonzero((ranks < padded[:-2]) & (ranks < padded[2:]))


@dataclass(frozen=True)
class Grammar:
    """A grammar in which symbol ``terminals + i`` encodes the pair ``rules[i]`` and spans ``lengths[i]`` tokens."""

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, tokens: np.ndarray, num_terminals: int) -> "Grammar":
        """Compress token ids, all of which must be less than ``num_terminals``."""
        dtype = symbol_dtype(num_terminals)
        symbol_bits = 8 * dtype.itemsize
        pair_dtype = np.dtype(f"u{2 * dtype.itemsize}")
        max_symbols = min(1 << symbol_bits, num_terminals + _MAX_RULES)
        sequence = tokens.astype(dtype)
        rules = [np.empty((0, 2), dtype)]
        lengths = np.ones(num_terminals, "<u4")
        while len(sequence) > _MIN_PAIR_FREQUENCY and len(lengths) < max_symbols:
            pairs = sequence[:-1].astype(pair_dtype) << symbol_bits | sequence[1:]
            candidates = _find_frequent_pairs(
                pairs, min(_RULES_PER_PASS, max_symbols - len(lengths))
            )
            if not len(candidates):
                break
            ranks = _lookup_pair_ranks(pairs, candidates)
            positions = _find_replacement_positions(ranks, len(candidates))
            ranks = ranks[positions]
            is_frequent = (
                np.bincount(ranks, minlength=len(candidates)) >= _MIN_PAIR_FREQUENCY
            )
            positions = positions[is_frequent[ranks]]
            ranks = ranks[is_frequent[ranks]]

            sequence[positions] = (len(lengths) - 1 + np.cumsum(is_frequent)).astype(
                dtype
            )[ranks]
            sequence = np.delete(sequence, positions + 1)
            rules.append(
                np.column_stack(
                    [candidates[is_frequent] >> symbol_bits, candidates[is_frequent]]
                ).astype(dtype)
            )
            lengths = np.concatenate(
                [lengths, lengths[rules[-1]].sum(axis=1, dtype=lengths.dtype)]
            )
            if len(positions) <= _MIN_SAVING * len(sequence):
                break
        return cls(
            num_terminals, np.concatenate(rules), lengths[num_terminals:], sequence
        )

    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.terminals, np.int64), self.lengths])

    def symbol_starts(self) -> np.ndarray:
        """Return the token offset of each symbol in the sequence, followed by the total token count."""
        return lengths_to_bounds(self._symbol_lengths()[self.sequence])

    def expand(self, start: int, stop: int, symbol_starts: np.ndarray) -> np.ndarray:
        """Decode the tokens in ``[start, stop)``, expanding only the symbols that overlap that range."""
        start_index = np.searchsorted(symbol_starts, start, "right") - 1
        stop_index = max(np.searchsorted(symbol_starts, stop), start_index)
        base_offset = symbol_starts[start_index]
        lengths = self._symbol_lengths()
        tokens = np.empty(symbol_starts[stop_index] - base_offset, np.int32)
        symbols = self.sequence[start_index:stop_index]
        positions = symbol_starts[start_index:stop_index] - base_offset
        while len(symbols):
            tokens[positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= self.terminals)
            left, right = self.rules.take(
                symbols[nonterminal_indices] - self.terminals, axis=0
            ).T
            positions = positions[nonterminal_indices]
            symbols = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + lengths[left]])
        return tokens[start - base_offset : stop - base_offset]
