"""Shared SQL fragments for the ``*_sql`` modules, which define each job's expected output in DuckDB SQL.

The reference queries implement the definitions directly, without blocking or other optimisations. They are
only used by tests to verify job output; no job runs them.
"""

from __future__ import annotations

from leadlink.functions.transliteration import (
    HANGUL_FINALS,
    HANGUL_INITIALS,
    HANGUL_VOWELS,
)

WHITE_SPACE = r"\t-\r\x{85}\p{Z}"


def with_ctes(query: str, **ctes: str) -> str:
    """Wrap ``query`` in a WITH clause that defines each keyword argument as a materialized CTE."""
    definitions = ", ".join(
        f"{name} AS MATERIALIZED ({body})" for name, body in ctes.items()
    )
    return f"WITH {definitions} SELECT * FROM ({query})"


def let(name: str, value: str, body: str) -> str:
    return f"list_transform([{value}], lambda {name}: {body})[1]"


def joined(list_expr: str, separator: str = " ") -> str:
    """Join list elements with ``separator``. A null list yields null and an empty list yields an empty string."""
    body = f"CASE WHEN pieces IS NOT NULL THEN coalesce(array_to_string(pieces, '{separator}'), '') END"
    return let("pieces", list_expr, body)


def map_characters(text: str, replacement: str) -> str:
    """Replace each character ``ch`` in ``text`` with the SQL expression ``replacement``."""
    return joined(
        f"list_transform(regexp_extract_all({text}, '(?s).'), lambda ch: {replacement})",
        "",
    )


def words(text: str) -> str:
    return f"regexp_extract_all({text}, '[^{WHITE_SPACE}]+')"


def normalize(text: str) -> str:
    """Lowercase ``text`` and collapse punctuation, symbols and whitespace into single spaces; null if empty.

    DuckDB lowercases each character independently, so the dotted capital I and the final sigma are handled first.
    """
    special_cased = rf"regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')"
    return rf"nullif(trim(regexp_replace(lower({special_cased}), '[^\pL\pM\pN]+', ' ', 'g')), '')"


def without_stop_words(text: str) -> str:
    filtered_tokens = f"list_filter(string_split({text}, ' '), lambda word: list_contains(stop_words, word) IS NOT TRUE)"
    return f"nullif({joined(filtered_tokens)}, '')"


def phonetic(text: str) -> str:
    digits = "translate(word[1] || translate(word[2:], 'hw', ''), 'bfpvcgjkqsxzdtlmnr', '111122222222334556')"
    for digit in "123456":
        digits = f"regexp_replace({digits}, '{digit}+', '{digit}', 'g')"
    soundex_code = f"upper(word[1]) || rpad(regexp_replace(({digits})[2:], '[a-z]', '', 'g'), 3, '0')"
    encoded_word = (
        f"CASE WHEN regexp_full_match(word, '[a-z]+') THEN {soundex_code} ELSE word END"
    )
    return joined(
        f"list_transform(string_split({text}, ' '), lambda word: {encoded_word})"
    )


def fold_accents(text: str) -> str:
    folded = map_characters(
        text,
        """CASE WHEN unicode(ch) BETWEEN 768 AND 879 THEN ''
            WHEN unicode(ch) BETWEEN 192 AND 591 OR unicode(ch) BETWEEN 7680 AND 7935 THEN strip_accents(ch)
            ELSE ch END""",
    )
    expanded = f"replace(replace(replace(replace({folded}, 'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe'), 'þ', 'th')"
    return f"translate({expanded}, 'øđðłı', 'oddli')"


def romanize_hangul(text: str) -> str:
    return map_characters(
        text,
        f"""CASE WHEN ch BETWEEN '가' AND '힣' THEN
            string_split('{HANGUL_INITIALS}', ',')[(unicode(ch) - 44032) // 588 + 1]
            || string_split('{HANGUL_VOWELS}', ',')[(unicode(ch) - 44032) % 588 // 28 + 1]
            || string_split('{HANGUL_FINALS}', ',')[(unicode(ch) - 44032) % 28 + 1] ELSE ch END""",
    )


def _with_single_byte_encoding(left: str, right: str, body: str) -> str:
    """Encode both strings with one byte per code point, because DuckDB compares bytes.

    ``body`` can reference the encoded strings as ``coded[1]`` and ``coded[2]``.
    """
    common_chars = (
        f"list_intersect(string_split({left}, ''), string_split({right}, ''))"
    )
    encoded = [
        map_characters(
            text, f"chr(coalesce(list_position(alphabet, ch) + 2, {fallback_code}))"
        )
        for fallback_code, text in enumerate((left, right), 1)
    ]
    return let("coded", let("alphabet", common_chars, f"[{', '.join(encoded)}]"), body)


def levenshtein(left: str, right: str) -> str:
    return _with_single_byte_encoding(left, right, "levenshtein(coded[1], coded[2])")


def token_set(left: str, right: str) -> str:
    def edit_similarity(a: str, b: str) -> str:
        return f"1 - levenshtein({a}, {b}) / greatest(length({a}), length({b}))"

    def filter_tokens(index: int, other_index: int, negation: str) -> str:
        return f"list_filter(sets[{index}], lambda word: {negation} list_contains(sets[{other_index}], word))"

    intersection = filter_tokens(1, 2, "")
    token_lists = f"[{intersection}, {intersection} || {filter_tokens(1, 2, 'NOT')}, {intersection} || {filter_tokens(2, 1, 'NOT')}]"
    encoded_intersection = "left(coded[1], length(texts[1]))"
    scores = (
        edit_similarity(encoded_intersection, "coded[1]"),
        edit_similarity(encoded_intersection, "coded[2]"),
        edit_similarity("coded[1]", "coded[2]"),
    )
    max_score = let(
        "texts",
        f"list_transform({token_lists}, lambda ordered: {joined('ordered')})",
        _with_single_byte_encoding(
            "texts[2]", "texts[3]", f"greatest({', '.join(scores)})"
        ),
    )
    return let(
        "sets",
        f"[list_sort(list_distinct({words(left)})), list_sort(list_distinct({words(right)}))]",
        f"CASE WHEN len(sets[1]) * len(sets[2]) = 0 THEN 0 WHEN len(sets[1]) * len(sets[2]) > 0 THEN {max_score} END",
    )


def jaro_winkler(left: str, right: str) -> str:
    prefix_length = "len(list_filter([1, 2, 3, 4], lambda n: left(coded[1], n) = left(coded[2], n)))"
    boosted_score = let(
        "jaro",
        "CASE WHEN coded[1] = coded[2] THEN 1 ELSE jaro_similarity(coded[1], coded[2]) END",
        f"CASE WHEN jaro > 0.7 + 1e-9 THEN jaro + 0.1 * {prefix_length} * (1 - jaro) ELSE jaro END",
    )
    return _with_single_byte_encoding(left, right, boosted_score)


def parse_registration_numbers(text: str) -> str:
    parts = f"string_split(coalesce({text}, ''), ';')"
    return (
        f"list_distinct(list_filter({parts}, lambda piece: len({words('piece')}) > 0))"
    )


def count_shared_registrations(left: str, right: str) -> str:
    return f"len(list_intersect({parse_registration_numbers(left)}, {parse_registration_numbers(right)}))::INT"


def extract_digits(text: str) -> str:
    return f"nullif(regexp_replace({text}, '[^0-9]', '', 'g'), '')"


def is_valid(lat: str, lng: str) -> str:
    return f"coalesce({lat} BETWEEN -90 AND 90 AND {lng} BETWEEN -180 AND 180, false)"


def km(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """Compute the haversine distance in kilometres, or null if either point is invalid."""
    return f"""CASE WHEN {is_valid(lat1, lng1)} AND {is_valid(lat2, lng2)} THEN 2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lng2} - {lng1}) / 2), 2)))) END"""


def km_between(left_prefix: str, right_prefix: str) -> str:
    """Apply ``km`` to the ``lat`` and ``lng`` columns with the given prefixes."""
    return km(
        f"{left_prefix}lat",
        f"{left_prefix}lng",
        f"{right_prefix}lat",
        f"{right_prefix}lng",
    )


def encode_row_id(*fields: str) -> str:
    return " || '|' || ".join(
        f"replace(replace({field}, '%', '%25'), '|', '%7C')" for field in fields
    )


def is_well_formed(row_id: str) -> str:
    return f"(len(string_split({row_id}, '|')) = 4)"


def id_field(row_id: str, position: int) -> str:
    unescaped = f"replace(replace(split_part({row_id}, '|', {position}), '%7C', '|'), '%25', '%')"
    return f"CASE WHEN {is_well_formed(row_id)} THEN {unescaped} END"


def id_fields(row_id: str) -> str:
    field_names = ("global_entity_id", "lead_provider", "lead_source", "lead_id")
    return ", ".join(
        f"{id_field(row_id, position)} AS {name}"
        for position, name in enumerate(field_names, 1)
    )
