"""Column functions for cleaning names, streets, phone numbers and registration numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlink.functions.columns import is_true, let

_SPACE = r"\p{IsWhite_Space}"
_NOT_SPACE = r"\P{IsWhite_Space}"
_WORD_CHARACTERS = r"\p{L}\p{N}_"


def _null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def _find_all(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def words(text: Column | str) -> Column:
    """Split the text on Unicode whitespace into non-empty tokens."""
    return _find_all(text, f"{_NOT_SPACE}+")


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, rf"\A{_SPACE}+|(?<!{_SPACE}){_SPACE}++\z", "")


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or whitespace-only, or null for null input."""
    # Fast path: most values start with a visible ASCII character, and a comparison is much cheaper than a regex.
    return ~(text.between("!", "~") | text.rlike(_NOT_SPACE))


def is_ascii(text: Column | str) -> Column:
    return F.octet_length(text) == F.length(text)


def normalize(text: Column | str) -> Column:
    """Lowercase the text and join its runs of letters, marks and numbers with single spaces; null if there are none."""
    return _null_if_empty(
        F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))
    )


def without_stop_words(normalized: Column | str, stop_words: Column | str) -> Column:
    """Remove stop words, preserving token order and duplicates. Return null if no tokens remain."""
    tokens = F.split(normalized, " ")
    distinct_tokens = F.array_except(tokens, F.coalesce(stop_words, F.array()))
    # Higher-order functions are interpreted (no codegen), so use one only for the few texts with duplicate tokens.
    filtered_tokens = let(
        distinct_tokens,
        lambda allowed: F.filter(
            tokens, lambda token: F.array_contains(allowed, token)
        ),
    )
    has_duplicates = F.array_size(F.array_distinct(tokens)) < F.array_size(tokens)
    return _null_if_empty(
        F.array_join(
            F.when(has_duplicates, filtered_tokens).otherwise(distinct_tokens), " "
        )
    )


def phonetic(normalized: Column | str) -> Column:
    """Replace each token that contains only a-z with its American Soundex code."""
    codes = F.transform(
        F.split(normalized, " "),
        lambda token: F.when(token.rlike("[^a-z]"), token).otherwise(F.soundex(token)),
    )
    return F.array_join(codes, " ")


def reverse_words(text: Column | str) -> Column:
    return F.array_join(F.reverse(words(text)), " ")


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams, or an empty array if the text has fewer than three code points."""
    # The regex makes a single pass, whereas ``substring`` would rescan from the start for every trigram.
    ngrams = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))
    return F.when(F.length(text) >= 3, ngrams).otherwise(F.array())


def phone_digits(phone_number: Column | str) -> Column:
    """Keep only the digits 0-9. Return null if there are none."""
    return _null_if_empty(F.regexp_replace(phone_number, "[^0-9]+", ""))


def clean_name(name: Column | str, address: Column | str) -> Column:
    """Remove the words of ``address`` from ``name`` and return ``struct<cleaned_name, n_removed>``.

    Words are compared by equality, so the address is never interpreted as a regex.
    """
    tokenized = F.struct(
        _find_all(name, f"[{_WORD_CHARACTERS}]+|[^{_WORD_CHARACTERS}]+").alias(
            "pieces"
        ),
        F.array_distinct(_find_all(address, f"[{_WORD_CHARACTERS}]+")).alias(
            "address_words"
        ),
    )

    def nullify_address_words(fields: Column) -> Column:
        return F.transform(
            fields["pieces"],
            lambda token: F.when(
                ~is_true(F.array_contains(fields["address_words"], token)), token
            ),
        )

    def build_result(tokens: Column) -> Column:
        return F.struct(
            F.trim(F.regexp_replace(F.array_join(tokens, ""), f"{_SPACE}+", " ")).alias(
                "cleaned_name"
            ),
            F.coalesce(
                F.array_size(F.filter(tokens, lambda token: token.isNull())), F.lit(0)
            ).alias("n_removed"),
        )

    return let(let(tokenized, nullify_address_words), build_result)


def parse_registration_numbers(raw_numbers: Column | str) -> Column:
    """Split a ``;``-delimited string into distinct, non-blank, untrimmed entries. Null yields an empty array."""
    entries = F.split(F.coalesce(raw_numbers, F.lit("")), ";")
    return F.array_distinct(F.filter(entries, lambda entry: ~is_blank(entry)))


def count_shared_registrations(left: Column | str, right: Column | str) -> Column:
    """Count the registration numbers common to two ``;``-delimited strings. Never returns null."""
    n_shared = F.array_size(
        F.array_intersect(parse_registration_numbers(left), F.split(right, ";"))
    )
    return F.when(F.isnull(left) | F.isnull(right), 0).otherwise(n_shared)
