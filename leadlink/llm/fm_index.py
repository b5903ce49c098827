"""An FM-index over a sequence of word ids (Ferragina and Manzini, 2000). All lookups are vectorized."""

from __future__ import annotations

import numpy as np

from leadlink.llm.batches import sizes_to_offsets, run_offsets

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class FmIndex:
    """A phrase index over a sequence of positive integers that samples every ``sample_rate``-th suffix position."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8) -> None:
        text = np.append(symbols, 0)
        suffixes = suffix_array(text)
        self._first_row = sizes_to_offsets(np.bincount(text))
        self._preceding = WaveletTree(text.astype(np.int32)[suffixes - 1])
        is_sampled = suffixes % sample_rate == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each phrase ``symbols[start:end]``.

        Uses backward search, stopping early for a phrase once its row range is empty.
        """
        last_symbols = symbols[ends - 1]
        low = self._first_row[last_symbols]
        high = self._first_row[last_symbols + 1]
        cursors = ends - 1
        active = np.arange(len(starts))
        while len(
            active := active[
                (cursors[active] > starts[active]) & (low[active] < high[active])
            ]
        ):
            cursors[active] -= 1
            prev_symbols = symbols[cursors[active]]
            for bound in (low, high):
                bound[active] = self._first_row[prev_symbols] + self._preceding.rank(
                    prev_symbols, bound[active]
                )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


class WaveletTree:
    """Answers rank queries (a symbol's count before a position), using one bit vector per level as in a wavelet matrix."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            zeros = symbols.compress(~is_set)
            self._levels.append((BitVector(is_set), len(zeros)))
            symbols = np.concatenate([zeros, symbols.compress(is_set)])
        # Partitioning from the least significant bit up is a radix sort, so the symbols end up sorted.
        self._leaf_start = sizes_to_offsets(np.bincount(symbols))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, (bit_vector, n_zeros) in enumerate(self._levels):
            n_ones = bit_vector.rank(positions)
            positions = np.where(
                symbols & (1 << bit), n_zeros + n_ones, positions - n_ones
            )
        return positions - self._leaf_start[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        symbols = np.zeros(len(positions), np.int64)
        for bit, (bit_vector, n_zeros) in enumerate(self._levels):
            is_set = bit_vector.get(positions)
            n_ones = bit_vector.rank(positions)
            symbols += is_set * (1 << bit)
            positions = np.where(is_set, n_zeros + n_ones, positions - n_ones)
        return symbols, positions - self._leaf_start[symbols]


class BitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._bytes = np.pad(packed, (0, 8 - len(packed) % 8))
        self._words = self._bytes.view("<u8")
        self._set_before = sizes_to_offsets(np.bitwise_count(self._words))

    def get(self, positions: np.ndarray) -> np.ndarray:
        return self._bytes[positions >> 3] >> (positions & 7) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        return self._set_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & _LOW_BIT_MASKS[positions & 63]
        )


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``text`` must end with a unique 0 sentinel."""
    size = len(text)
    bits_per_symbol = max(int(text.max()).bit_length(), 1)
    prefix_length = min(63 // bits_per_symbol, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= bits_per_symbol
        keys[: size - shift] |= text[shift:]

    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        key_order = np.argsort(keys)
        order[rows] = suffixes = suffixes[key_order]
        bucket_offsets = run_offsets(keys[key_order])
        bucket_sizes = np.diff(bucket_offsets)
        rank[suffixes] = np.repeat(rows[bucket_offsets[:-1]], bucket_sizes)
        tied = np.flatnonzero(np.repeat(bucket_sizes > 1, bucket_sizes))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order
