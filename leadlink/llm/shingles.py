"""Word shingle sets and their MinHash signatures."""

from __future__ import annotations

import math
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from leadlink.llm.batches import count_distinct_values
from leadlink.llm.words import hash_strings, split_words

# The increment and the multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_SHINGLES_PER_BATCH = 512


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    A text with fewer than ``width`` words yields a single shingle, and a text without words yields none.
    """
    words = split_words(texts)
    hashes = hash_strings(words.vocabulary)[words.codes]
    shingles = _window_hashes(hashes, width)

    def get_shingle_set(start: int, end: int) -> np.ndarray:
        if end - start >= width:
            return count_distinct_values(shingles[start : end - width + 1])[0]
        return _window_hashes(hashes[start:end], max(end - start, 1))

    return [
        get_shingle_set(start, end) for start, end in pairwise(words.bounds.tolist())
    ]


def minhash_signatures(sets: list[np.ndarray], n_permutations: int) -> np.ndarray:
    """Return a MinHash signature for each set: a 32-bit hash of the minimum shingle under each permutation."""
    permutations = _mix_hash(
        np.arange(1, n_permutations + 1, dtype=np.uint64) * _INCREMENT
    )[:, None] | np.uint64(1)
    min_hashes = np.full(
        (len(sets), n_permutations), np.iinfo(np.uint64).max, np.uint64
    )
    for signature, shingles in zip(min_hashes, sets, strict=True):
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            permuted = permutations * shingles[start : start + _SHINGLES_PER_BATCH]
            np.minimum(signature, permuted.min(axis=1), out=signature)
    return _mix_hash(min_hashes).astype(np.int32)


def required_collisions(
    similarity: float, n_permutations: int, miss_rate: float
) -> int:
    """Return the highest MinHash collision threshold that misses at most ``miss_rate`` of the pairs at ``similarity``."""
    probabilities = (
        math.comb(n_permutations, n_collisions)
        * similarity**n_collisions
        * (1 - similarity) ** (n_permutations - n_collisions)
        for n_collisions in range(n_permutations)
    )
    return max(
        1,
        sum(
            cumulative_prob <= miss_rate
            for cumulative_prob in accumulate(probabilities)
        ),
    )


def _window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    windows = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        windows = _mix_hash(windows + hashes[offset : offset + len(windows)])
    return windows


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))
