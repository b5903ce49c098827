"""Format-preserving pseudonymization of PII in text, using only column expressions and no shuffle.

A value that passes its format's validation is parsed into a sequence of mixed-radix digits. A keyed
Feistel network permutes the space of these sequences, and the result is written back in the same format.
The mapping is bijective and needs no lookup table, so equal values get equal pseudonyms across
documents and runs, and anyone with the key can reverse it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlink.functions.columns import let
from leadlink.llm.batches import columns_except
from leadlink.llm.personal_data import (
    FORMATS,
    WORD_CHARACTER,
    CalendarDate,
    Format,
    radix_digit,
)

_FEISTEL_ROUNDS = 10
_END_BOUNDARY = rf"(?=T\d\d:|(?!{WORD_CHARACTER}))"
# At the same offset, a later format's match always exceeds an earlier format's by fewer characters than this.
_LOOKAHEAD_CHARS = 64


def pseudonymize(
    docs: DataFrame,
    key: str,
    *,
    formats: Sequence[Format | CalendarDate] = FORMATS,
    undo: bool = False,
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms, and add or overwrite the ``n_replaced`` and ``kinds`` columns.

    Card numbers, IBANs, phone and social security numbers, IPv4 and email addresses and dates are replaced
    with valid values of the same format. Every format is tried at the start of every word, so a failed
    validation never masks a shorter or later value. If valid matches overlap, the first is used. Values that
    fail validation or are part of a longer word are left unchanged. Differently formatted variants of a value
    map to variants of the same pseudonym. Phone numbers prefixed with +1 are replaced even if their area code
    or exchange is unassignable, in which case the pseudonym is unassignable too.

    ``undo`` restores the original values. It may add leading zeros to a date, and it misparses a pseudonym
    that happens to form a valid value with the preceding digits.

    A digest of ``key`` appears in the query plan, so treat plans and event logs as being as sensitive as the key.
    As with any random permutation, about one value per format is expected to map to itself.

    Null and empty texts are returned unchanged with no replacements, and long texts are not truncated.
    Rows are independent, so duplicates and null IDs need no special handling. Empty input produces empty output.
    """
    if not key:
        raise ValueError("the key must not be empty")
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    text = F.col("text")
    combined_pattern = "|".join(dict.fromkeys(fmt.pattern for fmt in formats))
    # Zero-width match at every offset where a value may start, and once at the start of the text.
    start_pattern = rf"(?<!{WORD_CHARACTER})(?=((?:{combined_pattern}){_END_BOUNDARY}(?s:.{{0,{_LOOKAHEAD_CHARS}}})))|\A"

    def find_first_valid_match(candidate: Column) -> Column:
        return F.coalesce(
            *(
                _match_format(candidate, fmt, format_index)
                for format_index, fmt in enumerate(formats)
            )
        )

    def dispatch_on_format(
        match: Column, build_expr: Callable[[Format | CalendarDate], Column]
    ) -> Column:
        return F.coalesce(
            *(
                F.when(match["format"] == format_index, build_expr(fmt))
                for format_index, fmt in enumerate(formats)
            )
        )

    def get_kind(match: Column) -> Column:
        return F.get(F.lit([fmt.kind for fmt in formats]), match["format"])

    def build_pseudonym(match: Column) -> Column:
        value = match["value"]
        tweak = F.concat(F.lit(key_digest), get_kind(match))
        digit_values = _feistel_permute(
            dispatch_on_format(match, lambda fmt: fmt.places(value)), tweak, undo
        )
        pseudonym = let(
            digit_values,
            lambda permuted: dispatch_on_format(
                match, lambda fmt: fmt.rewritten(value, permuted)
            ),
        )
        return F.when(match.isNotNull(), pseudonym)

    def apply_replacements(segments: Column) -> Column:
        new_segments = F.transform(
            segments,
            lambda segment: F.concat_ws(
                "", build_pseudonym(segment["found"]), segment["rest"]
            ),
        )
        return _result_struct(
            F.array_join(new_segments, ""),
            F.array_compact(F.transform(segments["found"], get_kind)),
        )

    def build_result(matches: Column) -> Column:
        pseudonymized = let(
            let(
                F.split(text, start_pattern),
                lambda segments: _resolve_overlaps(segments, matches),
            ),
            apply_replacements,
        )
        return F.when(F.exists(matches, F.isnotnull), pseudonymized).otherwise(
            _result_struct(text, F.array().cast("array<string>"))
        )

    # Prefilter: every format contains a digit or an at sign, which is much cheaper to search for.
    candidates = F.when(
        text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(start_pattern))
    ).otherwise(F.array())
    results = F.transform(
        F.array(F.transform(candidates, find_first_valid_match)), build_result
    )
    return docs.select(
        *columns_except(docs, ["text", "n_replaced", "kinds"]), F.inline_outer(results)
    )


def _match_format(
    candidate: Column, fmt: Format | CalendarDate, format_index: int
) -> Column:
    """Return a struct of the valid ``fmt`` value at the start of ``candidate`` and ``format_index``, or null if none."""

    def validate(value: Column) -> Column:
        match = F.struct(value.alias("value"), F.lit(format_index).alias("format"))
        return F.when(value != "", F.when(fmt.is_valid(value), match))

    return let(
        F.regexp_extract(candidate, f"^(?:{fmt.pattern}){_END_BOUNDARY}", 0), validate
    )


def _resolve_overlaps(segments: Column, matches: Column) -> Column:
    """Split each segment into its leading match ``found`` (null if an earlier match overlaps it) and the ``rest``."""

    def get_covered_length(overlap: Column, segment: Column) -> Column:
        return F.when(
            (overlap == 0) & segment["found"].isNotNull(),
            F.length(segment["found"]["value"]),
        ).otherwise(overlap)

    def accumulate_overlaps(acc: Column, segment: Column) -> Column:
        overlap = F.greatest(
            get_covered_length(acc["covered"], segment) - F.length(segment["text"]),
            F.lit(0),
        )
        # Each step copies the accumulated list, which is far cheaper for a string than for an array.
        return F.struct(
            overlap.alias("covered"),
            F.concat_ws(" ", acc["listed"], acc["covered"]).alias("listed"),
        )

    def split_segment(segment: Column, overlap: Column) -> Column:
        rest = F.substr(segment["text"], get_covered_length(overlap, segment) + 1)
        return F.struct(
            F.when(overlap == 0, segment["found"]).alias("found"), rest.alias("rest")
        )

    segments = F.zip_with(
        segments,
        matches,
        lambda text, match: F.struct(text.alias("text"), match.alias("found")),
    )
    overlaps = F.aggregate(
        segments,
        F.expr("named_struct('covered', 0, 'listed', CAST(NULL AS string))"),
        accumulate_overlaps,
    )
    return F.zip_with(
        segments, F.split(overlaps["listed"], " ").cast("array<int>"), split_segment
    )


def _result_struct(text: Column, kinds: Column) -> Column:
    n_replaced = F.size(kinds).cast("long")
    kinds = F.array_sort(F.array_distinct(kinds))
    return F.struct(
        text.alias("text"), n_replaced.alias("n_replaced"), kinds.alias("kinds")
    )


def _feistel_permute(digits: Column, tweak: Column, undo: bool) -> Column:
    """Return the permuted digit values. Even and odd positions form the halves; each round shifts one by the other's hash."""

    def apply_round(state: Column, round_index: Column) -> Column:
        other_half = F.filter(state, lambda _, index: (index + round_index) % 2 == 1)[
            "value"
        ]
        digest = F.sha2(
            F.concat_ws(
                "|",
                tweak,
                round_index,
                state["radix"].cast("string"),
                other_half.cast("string"),
            ),
            256,
        )

        def shift_digit(digest: Column, digit: Column, index: Column) -> Column:
            shift = F.pmod(F.xxhash64(digest, index), digit["radix"]) * (
                -1 if undo else 1
            )
            shifted = radix_digit(
                F.pmod(digit["value"] + shift, digit["radix"]), digit["radix"]
            )
            return F.when((index + round_index) % 2 == 0, shifted).otherwise(digit)

        return let(
            digest,
            lambda round_digest: F.transform(
                state, lambda digit, index: shift_digit(round_digest, digit, index)
            ),
        )

    return F.aggregate(
        F.lit(sorted(range(_FEISTEL_ROUNDS), reverse=undo)), digits, apply_round
    )["value"]
