"""PII formats: how each value is matched, validated, parsed into mixed-radix digits and formatted again.

A mixed-radix digit is a (value, radix) pair. Any other digit values within the same radices produce a
valid value of the same format, so permuting the digit values preserves the format.
"""

from __future__ import annotations

from calendar import isleap, monthrange
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlink.functions.columns import let

# Country codes by IBAN length.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# Calling codes by the maximum length of their standard national numbers.
PHONE_LENGTHS = {
    8: "45 47 65 852 965 968 973 974",
    9: "27 31 32 33 34 36 40 41 46 48 51 56 61 66 212 351 353 380 420 421 966 971 972",
    10: "7 20 30 44 52 57 60 63 81 82 84 90 91 92 98 234",
    11: "39 49 54 55 86",
}

# Thai, Lao, Myanmar, Khmer, kana, Han and Hangul put no space between a word and a number.
_UNSPACED_SCRIPTS = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿가-힯"
WORD_CHARACTER = r"[\p{L}\p{N}&&[^" + _UNSPACED_SCRIPTS + "]]"

_YEARS = range(1900, 2100)
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_CALLING_CODE = r"7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d{0,2}"
_TRUNK_PREFIX = r"(?:[ .-]?\(?0\)?)?+"
_DIALLING_PREFIX = rf"^\+(?:{_CALLING_CODE}){_TRUNK_PREFIX}"
_CARD_NETWORK = "(?:[3-6]|2[2-7])"
_CARD_GROUPS = r"\d{4}(?:[ -]\d{4}){3}"
# Skip a leading group with no card network prefix, such as a year, if a card number may start right after it.
_GROUPED_CARD = rf"(?=\d)(?!(?!{_CARD_NETWORK})\d{{4}}[ -](?={_CARD_NETWORK}){_CARD_GROUPS}){_CARD_GROUPS}"
_EMAIL_LOCAL_PART = rf"(?:{WORD_CHARACTER}[{WORD_CHARACTER}._%+-]{{0,63}}+|\p{{L}})"


@dataclass(frozen=True)
class Format:
    """A PII format. ``field`` matches the single letters or digits to replace; each keeps its character class."""

    kind: str
    pattern: str
    field: str = r"\d"

    def is_valid(self, value: Column) -> Column:
        in_range = F.forall(
            self.places(value),
            lambda digit: digit["value"].between(0, digit["radix"] - 1),
        )
        return in_range & (self.with_check_digits(value) == value)

    def places(self, value: Column) -> Column:
        return F.transform(
            _find_matches(value, self.field),
            lambda field, index: self.read(field, index),
        )

    def rewritten(self, value: Column, digit_values: Column) -> Column:
        fields = F.transform(
            _find_matches(value, self.field),
            lambda field, index: self.write(field, index, digit_values[index]),
        )
        return let(_replace_matches(value, self.field, fields), self.with_check_digits)

    def read(self, field: Column, index: Column) -> Column:
        return radix_digit(
            F.ascii(field) - _char_class_base(field),
            F.when(field <= "9", 10).otherwise(26),
        )

    def write(self, field: Column, index: Column, digit_value: Column) -> Column:
        return F.char(_char_class_base(field) + digit_value)

    def with_check_digits(self, value: Column) -> Column:
        return value


class Card(Format):
    """A payment card number that ends in a Luhn check digit."""

    def with_check_digits(self, value: Column) -> Column:
        payload = F.left(value, F.length(value) - 1)
        terms = F.transform(
            F.reverse(_find_matches(payload, r"\d")),
            lambda digit, index: F.when(
                index % 2 == 0, F.translate(digit, "123456789", "246813579")
            ).otherwise(digit),
        )
        total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term.cast("int"))
        return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


class Iban(Format):
    """An IBAN, whose third and fourth characters are mod-97 check digits."""

    def with_check_digits(self, value: Column) -> Column:
        def update_remainder(acc: Column, character: Column) -> Column:
            return (
                F.concat(acc.cast("string"), F.conv(character, 36, 10)).cast("int") % 97
            )

        country = F.left(value, F.lit(2))
        account = F.substr(value, F.lit(5))
        remainder = F.aggregate(
            _find_matches(F.concat(account, country, F.lit("00")), r"\w"),
            F.lit(0),
            update_remainder,
        )
        return F.concat(country, F.format_string("%02d", 98 - remainder), account)


class BoundedNumbers(Format):
    """A format whose numeric fields keep their width and stay within the inclusive bounds given by ``limits``."""

    def limits(self, field: Column, index: Column) -> tuple[Column, Column]:
        raise NotImplementedError

    def read(self, field: Column, index: Column) -> Column:
        min_value, max_value = self.limits(field, index)
        return radix_digit(field.cast("int") - min_value, max_value - min_value + 1)

    def write(self, field: Column, index: Column, digit_value: Column) -> Column:
        return F.lpad(
            (self.limits(field, index)[0] + digit_value).cast("string"),
            F.length(field),
            "0",
        )


class NorthAmericanPhone(BoundedNumbers):
    """A North American phone number. Neither the area code nor the exchange starts with 0 or 1."""

    def limits(self, field: Column, index: Column) -> tuple[Column, Column]:
        return F.when(index.isin(0, 3), 2).otherwise(0), F.lit(9)


class UnassignablePhone(BoundedNumbers):
    """A +1 number whose area code or exchange starts with 0 or 1. Its pseudonym does too, which avoids collisions."""

    def limits(self, field: Column, index: Column) -> tuple[Column, Column]:
        is_first = index.isin(0, 3)
        return F.when(is_first & (field > "1"), 2).otherwise(0), F.when(
            is_first & (field <= "1"), 1
        ).otherwise(9)


class InternationalPhone(BoundedNumbers):
    """Preserves the calling code and trunk prefix. The national number starts with 0 only if the original did."""

    def places(self, value: Column) -> Column:
        return super().places(F.regexp_replace(value, _DIALLING_PREFIX, ""))

    def rewritten(self, value: Column, digit_values: Column) -> Column:
        national_number = super().rewritten(
            F.regexp_replace(value, _DIALLING_PREFIX, ""), digit_values
        )
        return F.concat(F.regexp_extract(value, _DIALLING_PREFIX, 0), national_number)

    def limits(self, field: Column, index: Column) -> tuple[Column, Column]:
        is_first = index == 0
        return F.when(is_first & (field > "0"), 1).otherwise(0), F.when(
            is_first & (field == "0"), 0
        ).otherwise(9)


class IpAddress(BoundedNumbers):
    def limits(self, field: Column, index: Column) -> tuple[Column, Column]:
        return tuple(
            F.element_at(F.lit(limit_by_width), F.length(field))
            for limit_by_width in ([0, 10, 100], [9, 99, 255])
        )


class SocialSecurityNumber(BoundedNumbers):
    """A US SSN: no field is zero, and the area is below 900 and not 666. Area 899 is mapped to 666 to fill the gap."""

    def limits(self, field: Column, index: Column) -> tuple[Column, Column]:
        return F.lit(1), F.lit([898, 99, 9999])[index]

    def read(self, field: Column, index: Column) -> Column:
        return super().read(self._swapped(field), index)

    def write(self, field: Column, index: Column, digit_value: Column) -> Column:
        return self._swapped(super().write(field, index, digit_value))

    @staticmethod
    def _swapped(field: Column) -> Column:
        return (
            F.when(field == "666", "899").when(field == "899", "666").otherwise(field)
        )


@dataclass(frozen=True)
class CalendarDate:
    """A valid date from 1900 to 2099, formatted with the Spark datetime pattern ``layout``.

    Days after the 12th map to days after the 12th, so the day/month order of a pseudonym is no more
    ambiguous than that of the original. Leap years map to leap years.
    """

    layout: str
    pattern: str
    kind: str = "date"

    def is_valid(self, value: Column) -> Column:
        return F.year(F.try_to_date(value, self.layout)).between(_YEARS[0], _YEARS[-1])

    def places(self, value: Column) -> Column:
        def to_digit(candidates: Column, date_part: Column) -> Column:
            return radix_digit(
                F.array_position(candidates, date_part) - 1, F.size(candidates)
            )

        def date_to_digits(day: Column) -> Column:
            return F.zip_with(
                _candidate_dates(day),
                F.array(F.year(day), F.month(day) * 100 + F.day(day)),
                to_digit,
            )

        return let(F.try_to_date(value, self.layout), date_to_digits)

    def rewritten(self, value: Column, digit_values: Column) -> Column:
        date_parts = F.zip_with(
            let(F.try_to_date(value, self.layout), _candidate_dates),
            digit_values,
            lambda candidates, index: candidates[index],
        )
        new_date = let(
            date_parts,
            lambda parts: F.make_date(
                parts[0], (parts[1] / 100).cast("int"), parts[1] % 100
            ),
        )
        # Unlike date_format, to_csv does not convert through the session time zone, in which a date may not exist.
        return F.to_csv(F.struct(new_date), {"dateFormat": self.layout, "sep": "|"})


def _iban_pattern(length: int, countries: str) -> str:
    return rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"


def _phone_pattern(length: int, codes: str) -> str:
    return rf"(?>{codes.replace(' ', '|')}){_TRUNK_PREFIX}(?:[ .()-]{{0,2}}\d){{5,{length}}}"


_KNOWN_IBAN_PATTERN = "|".join(map(_iban_pattern, IBAN_LENGTHS, IBAN_LENGTHS.values()))
_KNOWN_PHONE_PATTERN = "|".join(
    map(_phone_pattern, PHONE_LENGTHS, PHONE_LENGTHS.values())
)

# In priority order: the first valid match at an offset is used. Card networks, countries and TLDs are preserved.
FORMATS = (
    Format(
        "email",
        _EMAIL_LOCAL_PART + r"@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        r"[0-9A-Za-z](?=.*\.)",
    ),
    Iban("iban", rf"(?=[A-Z]{{2}}\d)(?:{_KNOWN_IBAN_PATTERN})", r"(?<=.{4})\w"),
    Iban(
        "iban",
        r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
        r"(?<=.{4})\w",
    ),
    Card(
        "card",
        _GROUPED_CARD + r"|\d{13,19}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        r"(?<!^2?)\d(?=.)",
    ),
    NorthAmericanPhone(
        "phone",
        r"\+1\d{10}|(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        r"(?<!\+)\d",
    ),
    UnassignablePhone(
        "phone",
        r"\+1\d{10}|\+1[ .-]?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        r"(?<!\+)\d",
    ),
    InternationalPhone("phone", rf"\+(?:{_KNOWN_PHONE_PATTERN})"),
    InternationalPhone("phone", rf"\+{_phone_pattern(14, _CALLING_CODE)}"),
    SocialSecurityNumber("ssn", r"\d{3}-\d{2}-\d{4}", r"\d+"),
    IpAddress("ip", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d++(?!@))", r"\d+"),
    CalendarDate("yyyy-MM-dd", r"\d{4}-\d{2}-\d{2}"),
    CalendarDate("yyyy/MM/dd", r"\d{4}/\d{2}/\d{2}"),
    CalendarDate("dd.MM.yyyy", r"\d{2}\.\d{2}\.\d{4}"),
    CalendarDate("d.M.yyyy", r"(?<!\d\.)\d\d?\.\d\d?\.\d{4}(?!\.\d)"),
    *(
        CalendarDate(layout, r"\d{2}/\d{2}/\d{4}")
        for layout in ("MM/dd/yyyy", "dd/MM/yyyy")
    ),
    *(
        CalendarDate(layout, r"\d\d?/\d\d?/\d{4}")
        for layout in ("M/d/yyyy", "d/M/yyyy")
    ),
    CalendarDate("MMMM d, yyyy", _MONTH + r" [1-9]\d?, \d{4}"),
    CalendarDate("d MMMM yyyy", r"[1-9]\d? " + _MONTH + r" \d{4}"),
)


def _candidate_dates(day: Column) -> Column:
    """Return two arrays: the years and the month-days (``month * 100 + day``) that ``day`` can map to."""

    def to_array_literal(values: Iterable[int]) -> Column:
        return F.expr(f"array{tuple(values)}")

    def build_candidates(year: int) -> Column:
        month_days = [
            month * 100 + day_index + 1
            for month in range(1, 13)
            for day_index in range(monthrange(year, month)[1])
        ]
        early_days, late_days = (
            to_array_literal(
                mmdd for mmdd in month_days if (mmdd % 100 > 12) == is_late
            )
            for is_late in (False, True)
        )
        years = to_array_literal(
            candidate for candidate in _YEARS if isleap(candidate) == isleap(year)
        )
        return F.array(years, F.when(F.day(day) > 12, late_days).otherwise(early_days))

    is_leap = F.dayofyear(F.make_date(F.year(day), F.lit(12), F.lit(31))) == 366
    return F.when(is_leap, build_candidates(2000)).otherwise(build_candidates(2001))


def radix_digit(value: Column, radix: Column) -> Column:
    return F.struct(value.cast("int").alias("value"), radix.cast("int").alias("radix"))


def _char_class_base(character: Column) -> Column:
    return (
        F.when(character <= "9", ord("0"))
        .when(character <= "Z", ord("A"))
        .otherwise(ord("a"))
    )


def _find_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    parts = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda unmatched, replacement: F.concat_ws("", unmatched, replacement),
    )
    return F.array_join(parts, "")
