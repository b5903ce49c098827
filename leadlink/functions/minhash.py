"""MinHash LSH banding (Broder 1997): similar sets share a band key with high probability."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlink.functions.columns import sum_of

HASHES_PER_BAND = 4
_BITMAP_WORDS = ("low_bits", "high_bits")
BITMAP_COLUMNS = ("n_members", *_BITMAP_WORDS)
_ROUNDING_TOLERANCE = 1e-9

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def required_bands(jaccard: float, false_negative_rate: float) -> int:
    """Return the number of bands needed to stay below ``false_negative_rate`` at the given Jaccard similarity."""
    if not (0 < jaccard < 1 and 0 < false_negative_rate < 1):
        raise ValueError(
            "the similarity and the chance of a miss must lie between 0 and 1"
        )
    return math.ceil(
        math.log(false_negative_rate) / math.log1p(-(jaccard**HASHES_PER_BAND))
    )


def band_keys(members: Column, num_bands: int) -> Column:
    """Return one 64-bit key per band for each set of ``members``. Empty sets get all zeros."""

    def compute_batch_keys(sets: pa.Array) -> pa.Array:
        hashes = sets.flatten().to_numpy().view(np.uint64)
        sizes = sets.value_lengths().fill_null(0).to_numpy()
        non_empty = sizes > 0
        offsets = (np.cumsum(sizes) - sizes)[non_empty]
        # Members are already hashed, so multiplying by an odd number is a sufficient permutation.
        multipliers = (
            np.random.default_rng(0).integers(
                2**63, size=(num_bands, HASHES_PER_BAND), dtype=np.uint64
            )
            * 2
            + 1
        )
        keys = np.zeros((len(sets), num_bands), np.uint64)
        for band, band_multipliers in enumerate(multipliers):
            key = np.zeros(len(offsets), np.uint64)
            for multiplier in band_multipliers:
                key = key * np.uint64(_HASH_MULTIPLIER) + np.minimum.reduceat(
                    hashes * multiplier, offsets
                )
            keys[non_empty, band] = key
        return pa.ListArray.from_arrays(
            np.arange(len(sets) + 1) * num_bands, keys.view(np.int64).ravel()
        )

    return F.arrow_udf(compute_batch_keys, "array<bigint>")(
        F.transform(members, lambda member: F.xxhash64(member))
    )


def build_bitmap(members: Column) -> dict[str, Column]:
    """Build the ``BITMAP_COLUMNS`` for a set: its size and a 128-bit bitmap in which each member sets one bit."""

    def build_word(word_index: int) -> Column:
        def set_bit(acc: Column, member_hash: Column) -> Column:
            in_word = (F.getbit(member_hash, F.lit(6)) == word_index).cast("long")
            return acc.bitwiseOR(
                F.call_function("shiftleft", in_word, member_hash.bitwiseAND(63))
            )

        return F.aggregate(
            F.transform(members, lambda member: F.hash(member)),
            F.lit(0).cast("long"),
            set_bit,
        )

    return {
        "n_members": F.size(members),
        **{name: build_word(i) for i, name in enumerate(_BITMAP_WORDS)},
    }


def passes_bitmap_filter(left_prefix: str, right_prefix: str, jaccard: float) -> Column:
    """Prefilter pairs on their prefixed bitmap columns. Pairs with similarity of at least ``jaccard`` always pass.

    Each bit set in only one bitmap implies a member that belongs to only one set.
    """
    hamming = sum_of(
        F.bit_count(F.col(left_prefix + word).bitwiseXOR(F.col(right_prefix + word)))
        for word in _BITMAP_WORDS
    )
    total_size = F.col(f"{left_prefix}n_members") + F.col(f"{right_prefix}n_members")
    return hamming <= ((1 - jaccard) / (1 + jaccard) + _ROUNDING_TOLERANCE) * total_size
