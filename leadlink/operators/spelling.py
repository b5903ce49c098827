"""Transliterate text to ASCII so that names can be compared across scripts.

Spark collects the distinct characters in the data, a set bounded by the size of Unicode. Each is transliterated
once with Spark's bundled ICU library, and column expressions apply the lookup table without Python workers.
Transliteration is context-independent, so identical substrings always produce identical output.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlink.functions import text

# Common English romanizations of the Cyrillic letters that ICU distinguishes only by diacritics, then ICU's own rules.
_TRANSLITERATION_RULES = """
    ж > zh; ц > ts; ч > ch; ш > sh; щ > shch; ю > yu; я > ya;
    :: NFKC; :: Any-Latin; :: Latin-ASCII; :: Lower;"""
_NON_ASCII_PATTERN = r"[^\x00-\x7F]"
# Placeholder code points start here, in a range that has room for all letters and contains no surrogates.
_FIRST_PLACEHOLDER_CODE = 0x10000


def with_ascii_spelling(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``: ``input_col`` normalized and transliterated to ASCII letters, digits and single spaces.

    Each Chinese character becomes a separate word. Combining marks and letters that ICU cannot
    transliterate are dropped. The result is null if nothing remains. ``df`` is scanned twice.
    """
    df = df.withColumn(output_col, text.normalize(input_col))
    non_ascii_chars = df.select(
        F.explode(F.regexp_extract_all(output_col, F.lit(_NON_ASCII_PATTERN), 0))
    ).distinct()
    alphabet = sorted(character for (character,) in non_ascii_chars.collect())
    lookup_table = F.split(
        F.lit(",".join(_transliterate_alphabet(df.sparkSession, alphabet))), ","
    )
    placeholders = "".join(
        chr(_FIRST_PLACEHOLDER_CODE + index) for index in range(len(alphabet))
    )

    def transliterate(character: Column) -> Column:
        return F.coalesce(
            F.get(lookup_table, F.ascii(character) - _FIRST_PLACEHOLDER_CODE), character
        )

    transliterated = F.array_join(
        F.transform(
            F.split(F.translate(output_col, "".join(alphabet), placeholders), ""),
            transliterate,
        ),
        "",
    )
    return df.withColumn(
        output_col,
        F.when(text.is_ascii(output_col), F.col(output_col)).otherwise(
            text.normalize(transliterated)
        ),
    )


def _transliterate_alphabet(spark: SparkSession, alphabet: list[str]) -> list[str]:
    icu = getattr(spark._jvm, "com.ibm.icu.text.Transliterator")
    transliterated = icu.createFromRules(
        "ascii", _TRANSLITERATION_RULES, icu.FORWARD
    ).transliterate("\n".join(alphabet))
    replacements = (
        re.sub(r"[^a-z0-9\n]", "", transliterated).split("\n") if alphabet else []
    )
    ideograph_flags = (
        "IDEOGRAPH" in unicodedata.name(character, "") for character in alphabet
    )
    return [
        f" {replacement} " if is_ideograph else replacement
        for replacement, is_ideograph in zip(replacements, ideograph_flags, strict=True)
    ]
