"""Edit-distance similarity measures implemented as native Spark expressions.

The token-set score of two texts compares three strings: S, their shared tokens in sorted order;
A, which is S followed by the first text's remaining tokens; and B, the same for the second text. The
score is the maximum of ``1 - distance / longer length`` over (S, A), (S, B) and (A, B).

S is a prefix of A and B, so two of these distances reduce to length differences and the third to
the distance between the unshared tokens. Values that depend on only one text are precomputed in a
*profile*, so a join computes them once per record instead of once per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlink.functions.columns import all_of, let
from leadlink.functions.text import trigrams, words

# The struct returned by ``token_profile``, or its fields flattened into separate columns.
Profile = Column | Mapping[str, Column]
PROFILE_FIELDS = (
    "text",
    "length",
    "tokens",
    "more_tokens",
    "characters",
    "head",
    "tail",
)

_ROUNDING_TOLERANCE = 1e-9
_LOW_32_MASK = (1 << 32) - 1


def normalized_distance(
    distance: Column, left: Column | str, right: Column | str
) -> Column:
    """Normalize an edit distance by the length of the longer text. Returns 0 if both texts are empty."""
    return distance / F.greatest(F.length(left), F.length(right), F.lit(1))


def sorted_tokens(text: Column | str) -> Column:
    """Return the distinct tokens of a text, sorted by code point."""
    return F.sort_array(F.array_distinct(words(text)))


def _shift_bits(position: Column, pattern: int = 1) -> Column:
    return F.call_function("shiftleft", F.lit(pattern).cast("long"), position)


def _add_character_to_sketch(seen: Column, character: Column) -> Column:
    """Add a character to one of 32 buckets. The low 32 bits record first occurrences, the high 32 bits second ones."""
    bucket_mask = _shift_bits(F.ascii(character).bitwiseAND(31), 1 << 32 | 1)
    return seen.bitwiseOR(
        bucket_mask.bitwiseAND(F.shiftleft(seen, 32).bitwiseOR(_LOW_32_MASK))
    )


def _add_token_to_sketch(seen: Column, digest: Column) -> Column:
    """Set one bit in each half of the sketch, so texts that share the token overlap in both halves."""
    return seen.bitwiseOR(_shift_bits(digest.bitwiseAND(31))).bitwiseOR(
        _shift_bits(F.shiftright(digest, 8).bitwiseOR(32))
    )


def token_profile(text: Column | str) -> Column:
    """Build a struct of the sorted distinct tokens as one string, its length and 64-bit sketches; null for null input.

    There are two token sketches and three character sketches (full string, first half and second half).
    """
    empty_sketch = F.lit(0).cast("long")

    def sketch_characters(part: Column, is_empty: Column) -> Column:
        return F.when(is_empty, empty_sketch).otherwise(
            F.aggregate(F.split(part, ""), empty_sketch, _add_character_to_sketch)
        )

    def compute_parts(tokens: Column) -> Column:
        def build_struct(joined: Column) -> Column:
            midpoint = F.shiftright(F.length(joined), 1)
            return F.struct(
                joined.alias("text"),
                F.transform(tokens, lambda token: F.hash(token)).alias("digests"),
                sketch_characters(F.left(joined, midpoint), midpoint == 0).alias(
                    "head"
                ),
                sketch_characters(F.substr(joined, midpoint + 1), joined == "").alias(
                    "tail"
                ),
            )

        return let(F.array_join(tokens, " "), build_struct)

    def build_profile(parts: Column) -> Column:
        head = parts["head"]
        tail = parts["tail"]
        digests = parts["digests"]
        more_tokens = F.aggregate(
            digests,
            empty_sketch,
            lambda seen, digest: _add_token_to_sketch(seen, F.shiftright(digest, 16)),
        )
        return F.struct(
            parts["text"].alias("text"),
            F.length(parts["text"]).alias("length"),
            F.aggregate(digests, empty_sketch, _add_token_to_sketch).alias("tokens"),
            more_tokens.alias("more_tokens"),
            head.bitwiseOR(tail)
            .bitwiseOR(F.shiftleft(head.bitwiseAND(tail), 32))
            .alias("characters"),
            head.alias("head"),
            tail.alias("tail"),
        )

    return F.when(
        F.isnotnull(text), let(let(sorted_tokens(text), compute_parts), build_profile)
    )


def profile_tokens(profile: Profile) -> Column:
    return F.split(profile["text"], " ")


def _may_share_token(left: Profile, right: Profile) -> Column:
    overlaps = [
        left[sketch].bitwiseAND(right[sketch]) for sketch in ("tokens", "more_tokens")
    ]
    return all_of(
        shift(overlap, 32) != 0
        for overlap in overlaps
        for shift in (F.shiftleft, F.shiftright)
    )


def _score_token_lists(
    left: Column, right: Column, left_length: Column, right_length: Column
) -> Column:
    """Compute the token-set score of two non-empty lists of sorted distinct tokens, given their joined lengths."""
    min_len = F.least(left_length, right_length)
    max_len = F.greatest(left_length, right_length)

    def best_ratio(diffs: Column) -> Column:
        shared_len = F.greatest(left_length - F.length(diffs[0]) - 1, F.lit(0))
        ratio = F.greatest(
            1 - (min_len - shared_len) / min_len,
            1 - F.levenshtein(diffs[0], diffs[1]) / max_len,
        )
        return F.when(F.array_contains(diffs, ""), 1.0).otherwise(ratio)

    token_diffs = F.array_except(left, right), F.array_except(right, left)
    return let(
        F.array(*[F.array_join(tokens, " ") for tokens in token_diffs]), best_ratio
    )


def _is_null(profile: Profile) -> Column:
    """Check whether a profile is null.

    Test a struct as a whole: if Spark can prune its fields below a generator, it drops the wrong columns there.
    """
    return (profile if isinstance(profile, Column) else profile["length"]).isNull()


def profile_score(left: Profile, right: Profile) -> Column:
    """Return the token-set score (0 to 1) of two profiles, or null if either is null."""
    lengths = left["length"], right["length"]
    token_lists = F.array(profile_tokens(left), profile_tokens(right))
    token_score = let(
        token_lists, lambda tokens: _score_token_lists(tokens[0], tokens[1], *lengths)
    )
    return (
        F.when(_is_null(left) | _is_null(right), None)
        .when(F.least(*lengths) == 0, 0.0)
        .when(left["text"] == right["text"], 1.0)
        .when(_may_share_token(left, right), token_score)
        .otherwise(
            1 - F.levenshtein(left["text"], right["text"]) / F.greatest(*lengths)
        )
    )


def _bounds(
    left: Profile, right: Profile, threshold: float
) -> tuple[Column, Column, Column]:
    """Return upper-bound checks for the three ways to reach ``threshold``.

    These are token overlap, edit distance with the shared tokens moved to the front, and direct edit distance.
    """
    lengths = (left["length"], right["length"])
    max_matches = _max_matching_chars(left, right)
    shorter_cutoff, longer_cutoff = (
        (threshold - _ROUNDING_TOLERANCE) * fn(*lengths) for fn in (F.least, F.greatest)
    )
    reordered_ok = max_matches >= longer_cutoff
    return (
        max_matches >= shorter_cutoff,
        reordered_ok,
        reordered_ok & (_max_aligned_chars(left, right) >= longer_cutoff),
    )


def passes_sketch_filter(left: Profile, right: Profile, threshold: float) -> Column:
    """Prefilter pairs with cheap bitwise operations. Pairs scoring at least ``threshold`` always pass."""
    overlap_ok, _, direct_ok = _bounds(left, right, threshold)
    return F.when(_may_share_token(left, right), overlap_ok).otherwise(direct_ok)


def meets_threshold(left: Profile, right: Profile, threshold: float) -> Column:
    """Return true if and only if ``profile_score`` is at least ``threshold``, which must be positive.

    This is cheaper than computing the score: each comparison runs only if its upper-bound check passes,
    Levenshtein stops at the maximum allowed distance, and there are no lambdas for Spark to interpret.
    """
    min_len, max_len = (
        fn(left["length"], right["length"]) for fn in (F.least, F.greatest)
    )
    max_edits = ((1 - threshold + _ROUNDING_TOLERANCE) * max_len).cast("int")

    def within_edit_limit(a: Column, b: Column) -> Column:
        # levenshtein returns -1 when the distance exceeds max_edits, which pmod maps to max_len.
        distance = F.pmod(F.call_function("levenshtein", a, b, max_edits), max_len + 1)
        return 1 - F.try_divide(distance, max_len) >= threshold

    overlap_ok, reordered_ok, direct_ok = _bounds(left, right, threshold)
    texts = (left["text"], right["text"])
    tokens = (profile_tokens(left), profile_tokens(right))
    has_min_overlap = (texts[0] == texts[1]) | (
        1 - (min_len - _intersection_length(*tokens)) / min_len >= threshold
    )
    diffs = (
        F.array_join(F.array_except(*pair), " ") for pair in (tokens, tokens[::-1])
    )
    return (
        F.when(_is_null(left) | _is_null(right), False)
        .when(
            _may_share_token(left, right),
            overlap_ok & (has_min_overlap | (reordered_ok & within_edit_limit(*diffs))),
        )
        .otherwise(direct_ok & within_edit_limit(*texts))
    )


def _intersection_length(left: Column, right: Column) -> Column:
    return F.length(F.array_join(F.array_intersect(left, right), " "))


def score_upper_bound(left: Profile, right: Profile) -> Column:
    """Return an upper bound on ``profile_score``, or null if there is nothing to compare.

    This is as cheap as ``passes_sketch_filter``.
    """
    lengths = left["length"], right["length"]
    denominator = F.when(_may_share_token(left, right), F.least(*lengths)).otherwise(
        F.greatest(*lengths)
    )
    return (
        F.try_divide(_max_matching_chars(left, right), denominator)
        + _ROUNDING_TOLERANCE
    )


def _max_matching_chars(
    left: Profile,
    right: Profile,
    sketch: str = "characters",
    size_fn: Callable[[Column], Column] = lambda length: length,
) -> Column:
    """Return an upper bound on how many of the characters covered by ``sketch`` any alignment can match.

    ``size_fn`` maps the text length to the number of characters the sketch covers. Each bit set in only
    one of the two sketches implies an unmatched character.
    """
    untracked_counts = (
        size_fn(profile["length"]) - F.bit_count(profile[sketch])
        for profile in (left, right)
    )
    return F.bit_count(left[sketch].bitwiseAND(right[sketch])) + F.least(
        *untracked_counts
    )


def _max_aligned_chars(left: Profile, right: Profile) -> Column:
    """Return an upper bound on the longer text's length minus the edit distance between the texts.

    An alignment can match characters across the midpoints only by shifting one text relative to the
    other. Beyond half the length difference, each additional match gained this way costs one edit.
    """
    head_matches = _max_matching_chars(
        left, right, "head", lambda length: F.shiftright(length, 1)
    )
    tail_matches = _max_matching_chars(
        left, right, "tail", lambda length: F.shiftright(length + 1, 1)
    )
    return (
        head_matches
        + tail_matches
        + F.shiftright(F.abs(left["length"] - right["length"]) + 1, 1)
    )


def token_set_score(left: Column | str, right: Column | str) -> Column:
    """Return the token-set score of two texts: null if either is null, 0 if either has no tokens."""

    def score(tokens: Column) -> Column:
        lengths = F.transform(
            tokens, lambda token_list: F.length(F.array_join(token_list, " "))
        )
        token_score = let(
            lengths,
            lambda lens: _score_token_lists(tokens[0], tokens[1], lens[0], lens[1]),
        )
        min_token_count = F.least(F.size(tokens[0]), F.size(tokens[1]))
        return (
            F.when(min_token_count == 0, 0.0)
            .when(tokens[0] == tokens[1], 1.0)
            .otherwise(token_score)
        )

    both_not_null = F.isnotnull(left) & F.isnotnull(right)
    return F.when(
        both_not_null, let(F.array(sorted_tokens(left), sorted_tokens(right)), score)
    )


def normalized_token_set_score(left: Column | str, right: Column | str) -> Column:
    """Compute ``token_set_score`` without regex matching or lambdas, for texts whose only whitespace is spaces.

    Use it as a standalone column: subexpression elimination only applies outside filters and conditional branches.
    """
    tokens = [F.array_remove(F.split(text, " "), "") for text in (left, right)]
    diffs = [
        F.array_join(F.sort_array(F.array_except(*pair)), " ")
        for pair in (tokens, tokens[::-1])
    ]
    shared_len = _intersection_length(*tokens)
    diff_lens = (fn(*map(F.length, diffs)) for fn in (F.least, F.greatest))
    min_len, max_len = (
        shared_len + F.least(shared_len, diff_len, F.lit(1)) + diff_len
        for diff_len in diff_lens
    )
    ratios = 1 - F.try_divide(min_len - shared_len, min_len), 1 - F.try_divide(
        F.levenshtein(*diffs), max_len
    )
    return F.greatest(*ratios, F.when(F.isnotnull(left) & F.isnotnull(right), 0.0))


def trigram_jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of the texts' trigram sets, or null if both sets are empty."""

    def jaccard(grams: Column) -> Column:
        intersection_size = F.size(F.array_intersect(grams[0], grams[1]))
        return let(
            intersection_size,
            lambda shared: F.try_divide(
                shared, F.size(grams[0]) + F.size(grams[1]) - shared
            ),
        )

    return let(F.transform(F.array(left, right), trigrams), jaccard)
