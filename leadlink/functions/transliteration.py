"""Accent folding, Hangul romanization and Unicode case folding."""

from __future__ import annotations

import unicodedata
from functools import cache
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlink.functions.columns import let
from leadlink.functions.text import is_ascii

_ACCENTED_LATIN = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))
_COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))
# ASCII replacements for Latin letters that have no Unicode decomposition.
_ASCII_REPLACEMENTS = {
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "ø": "o",
    "đ": "d",
    "ð": "d",
    "ł": "l",
    "ı": "i",
    "þ": "th",
}

# Revised Romanization of the initial, vowel and final jamo of a Hangul syllable, each in Unicode order.
HANGUL_INITIALS = "g,kk,n,d,tt,r,m,b,pp,s,ss,,j,jj,ch,k,t,p,h"
HANGUL_VOWELS = "a,ae,ya,yae,eo,e,yeo,ye,o,wa,wae,oe,yo,u,wo,we,wi,yu,eu,ui,i"
HANGUL_FINALS = ",k,k,k,n,n,n,t,l,k,m,l,l,l,p,l,m,p,p,t,t,ng,t,t,k,t,p,t"
_N_VOWELS, _N_FINALS = 21, 28
_FIRST_SYLLABLE, _LAST_SYLLABLE = "가", "힣"

_CASED_CODE_POINT_LIMIT = 0x20000


def _literal_list(comma_separated: str) -> Column:
    return F.split(F.lit(comma_separated), ",")


def _map_characters(text: Column, func) -> Column:
    return F.array_join(F.transform(F.split(text, ""), func), "")


@cache
def _build_base_letter_map() -> dict[str, str]:
    """Map each accented Latin letter to the base letter of its NFD decomposition."""
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, chain(*_ACCENTED_LATIN))
    }
    return {letter: base for letter, base in base_letters.items() if base != letter}


def _fold_accents(normalized: Column) -> Column:
    base_letters = _build_base_letter_map()
    folded = F.translate(
        normalized,
        "".join(base_letters) + _COMBINING_MARKS,
        "".join(base_letters.values()),
    )
    for letter, replacement in _ASCII_REPLACEMENTS.items():
        folded = F.replace(folded, F.lit(letter), F.lit(replacement))
    return folded


def fold_accents(normalized: Column) -> Column:
    """Strip accents from Latin letters, whether precomposed or decomposed. Other scripts are unchanged."""
    return F.when(is_ascii(normalized), normalized).otherwise(_fold_accents(normalized))


def has_hangul(text: Column) -> Column:
    return text.rlike(f"[{_FIRST_SYLLABLE}-{_LAST_SYLLABLE}]")


def spell_hangul(text: Column) -> Column:
    """Romanize each Hangul syllable independently, ignoring sound-change rules. Other characters are unchanged."""

    def romanize(character: Column) -> Column:
        index = F.ascii(character) - ord(_FIRST_SYLLABLE)
        romanized = F.concat(
            F.get(
                _literal_list(HANGUL_INITIALS),
                (index / (_N_VOWELS * _N_FINALS)).cast("int"),
            ),
            F.get(
                _literal_list(HANGUL_VOWELS),
                (index / _N_FINALS).cast("int") % _N_VOWELS,
            ),
            F.get(_literal_list(HANGUL_FINALS), index % _N_FINALS),
        )
        return F.when(
            character.between(_FIRST_SYLLABLE, _LAST_SYLLABLE), romanized
        ).otherwise(character)

    return F.when(has_hangul(text), _map_characters(text, romanize)).otherwise(text)


def transliterate(normalized: Column) -> Column:
    """Romanize Hangul and fold accents. Only Korean text needs a higher-order function, which Spark interprets."""
    return F.when(is_ascii(normalized), normalized).otherwise(
        _fold_accents(spell_hangul(normalized))
    )


@cache
def _build_case_fold_map() -> dict[str, str]:
    """Map lowercase letters that change under full case folding (e.g. ß, final sigma) to their folded forms."""
    letters = map(chr, range(_CASED_CODE_POINT_LIMIT))
    return {
        letter: letter.casefold()
        for letter in letters
        if letter.lower() == letter != letter.casefold()
    }


def case_fold(text: Column) -> Column:
    """Apply full Unicode case folding."""
    fold_map = _build_case_fold_map()
    fold_map_col = F.map_from_arrays(
        _literal_list(",".join(fold_map)), _literal_list(",".join(fold_map.values()))
    )

    def fold(lowered: Column) -> Column:
        folded = _map_characters(
            lowered,
            lambda letter: F.coalesce(F.try_element_at(fold_map_col, letter), letter),
        )
        return F.when(
            F.translate(lowered, "".join(fold_map), "") == lowered, lowered
        ).otherwise(folded)

    return let(F.lower(text), fold)
