"""Jaro-Winkler and longest common subsequence (LCS) similarity scores, which Spark does not provide.

Only character-level comparison and score weighting run in Python, vectorized over Arrow batches (see
``characters``). Tokenization and sorting use native Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from leadlink.functions import characters
from leadlink.functions.columns import let
from leadlink.functions.similarity import sorted_tokens
from leadlink.functions.text import words


def _score_pairwise(
    measure: characters.Measure, first: Column | str, second: Column | str
) -> Column:
    def score_batch(first_batch: pa.Array, second_batch: pa.Array) -> pa.Array:
        return characters.score_pairs(measure, first_batch, second_batch)

    return F.arrow_udf(score_batch, DoubleType())(first, second)


def jaro_winkler(first: Column | str, second: Column | str) -> Column:
    """Return the Jaro-Winkler similarity (0 to 1) over code points. The prefix bonus applies above 0.7."""
    return _score_pairwise(characters.JARO_WINKLER, first, second)


def ratio(first: Column | str, second: Column | str) -> Column:
    """Return the LCS length as a percentage of the mean string length."""
    return _score_pairwise(characters.RATIO, first, second)


def partial_ratio(first: Column | str, second: Column | str) -> Column:
    """Return the best ``ratio`` of the shorter string to an equal-length substring, prefix or suffix of the longer."""
    return _score_pairwise(characters.PARTIAL_RATIO, first, second)


def _sort_tokens(text: Column) -> Column:
    return F.array_join(F.sort_array(words(text)), " ")


def token_sort_ratio(first: Column, second: Column) -> Column:
    """Return ``ratio`` after sorting each string's tokens, keeping duplicates."""
    return ratio(_sort_tokens(first), _sort_tokens(second))


def token_set_ratio(first: Column, second: Column) -> Column:
    """Return the best pairwise ``ratio`` among the shared tokens alone and followed by each string's other tokens."""

    def build_set_strings(tokens: Column) -> Column:
        shared = F.array_intersect(tokens[0], tokens[1])
        token_lists = F.array(
            shared, F.array_union(shared, tokens[0]), F.array_union(shared, tokens[1])
        )
        return F.transform(
            token_lists, lambda token_list: F.array_join(token_list, " ")
        )

    def intersection_ratio(texts: Column) -> Column:
        shared_length = F.length(texts[0])
        return F.try_divide(
            200.0 * shared_length,
            shared_length + F.least(F.length(texts[1]), F.length(texts[2])),
        )

    set_strings = let(
        F.transform(F.array(first, second), sorted_tokens), build_set_strings
    )
    return F.greatest(
        let(set_strings, intersection_ratio), ratio(set_strings[1], set_strings[2])
    )


def weighted_ratio(first: Column, second: Column) -> Column:
    """Return a weighted score (0 to 100), using full ratios for similar lengths and partial ratios otherwise."""
    tokens = [F.sort_array(words(text)) for text in (first, second)]
    shared = F.array_intersect(*tokens)
    arrays = (
        *tokens,
        shared,
        *(F.array_union(shared, token_list) for token_list in tokens),
    )
    return F.arrow_udf(_weighted_ratio_batch, DoubleType())(
        first, second, *(F.array_join(arr, " ") for arr in arrays)
    )


def _weighted_ratio_batch(*texts: pa.Array) -> pa.Array:
    """Compute ``weighted_ratio`` for an Arrow batch.

    ``texts`` holds the two original strings, the two token-sorted strings, the shared tokens, and the
    two token-set strings (shared tokens first).
    """
    originals = texts[:2]
    token_sorted = texts[2:4]
    shared = texts[4]
    token_sets = texts[5:]

    def get_lengths(arr: pa.Array) -> np.ndarray:
        return pc.utf8_length(arr).fill_null(0).to_numpy()

    def score(
        measure: characters.Measure, pair: tuple[pa.Array, ...], mask: np.ndarray
    ) -> np.ndarray:
        scores = np.zeros(len(mask))
        scores[mask] = characters.score_pairs(
            measure, *(arr.filter(mask) for arr in pair)
        ).to_numpy()
        return scores

    not_null = pc.equal(*originals).is_valid().to_numpy(zero_copy_only=False)
    sets_differ = (
        pc.or_(*map(pc.not_equal, token_sorted, token_sets))
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )

    def score_tokens(measure: characters.Measure, mask: np.ndarray) -> np.ndarray:
        return np.maximum(
            score(measure, token_sorted, mask),
            score(measure, token_sets, mask & sets_differ),
        )

    (min_len, max_len), shared_len = np.sort(
        [*map(get_lengths, originals)], axis=0
    ), get_lengths(shared)
    length_ratio = max_len / np.maximum(min_len, 1)
    use_full = (min_len > 0) & (length_ratio < 1.5)
    use_partial = (min_len > 0) & (length_ratio >= 1.5)
    intersection_ratio = (
        200.0
        * shared_len
        / np.maximum(shared_len + np.minimum(*map(get_lengths, token_sets)), 1)
    )
    token_score = np.maximum(
        score_tokens(characters.RATIO, use_full), intersection_ratio
    )
    partial_token = np.where(
        shared_len > 0,
        100.0,
        score_tokens(characters.PARTIAL_RATIO, use_partial & (shared_len == 0)),
    )
    scale = np.where(length_ratio < 8, 0.9, 0.6)
    partial_score = np.maximum(
        scale * score(characters.PARTIAL_RATIO, originals, use_partial),
        0.95 * scale * partial_token,
    )
    best = np.maximum(
        score(characters.RATIO, originals, not_null),
        np.where(use_full, 0.95 * token_score, partial_score),
    )
    return pa.array(best, mask=~not_null)


# The score each measure returns for identical strings.
PERFECT_SCORES = {jaro_winkler: 1.0} | dict.fromkeys(
    (ratio, partial_ratio, token_sort_ratio, token_set_ratio, weighted_ratio), 100.0
)
