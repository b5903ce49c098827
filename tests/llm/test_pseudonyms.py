"""Pseudonymization tests. All keys, numbers and addresses are synthetic or published examples."""

from __future__ import annotations

import hashlib
import ipaddress
import random
import re
from datetime import date, datetime, timedelta

import pytest
import xxhash

from leadlink.llm.pseudonyms import pseudonymize
from leadlink.llm.queries import (
    PSEUDONYM_KEY_SETTING,
    pseudonymized_documents,
    read_table,
)
from leadlink.session import configured
from tests.helpers import assert_same_rows, physical_plan, to_tuples
from tests.llm.corpora import documents, with_extra_columns

KEY = "test key"


def passes_luhn(value: str) -> bool:
    digits = re.findall(r"\d", value)[::-1]
    return (
        sum(sum(divmod(int(digit) * (1 + i % 2), 10)) for i, digit in enumerate(digits))
        % 10
        == 0
    )


def passes_mod_97(value: str) -> bool:
    return (
        int(
            "".join(
                str(int(character, 36))
                for character in (value[4:] + value[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


VALUES = {
    "4111111111111111": ("card", passes_luhn),
    "4111-1111-1111-1111": ("card", passes_luhn),
    "3782 822463 10005": ("card", passes_luhn),
    "GB82 WEST 1234 5698 7654 32": ("iban", passes_mod_97),
    "DE89370400440532013000": ("iban", passes_mod_97),
    "+1 (202) 555-0143": ("phone", re.compile(r"\+1 \([2-9]..\) [2-9]").match),
    "202.555.0143": ("phone", re.compile(r"[2-9]...[2-9]").match),
    "+44 20 7946 0958": ("phone", re.compile(r"\+44").match),
    "078-05-1120": ("ssn", re.compile(r"(?!000|666|9)...-(?!00)..-(?!0000)").match),
    "192.0.2.44": ("ip", ipaddress.ip_address),
    "Ana.55@mail9.example.com": ("email", re.compile(r".*\.com").fullmatch),
    "2024-02-29": ("date", date.fromisoformat),
    "29.02.2024": ("date", lambda value: datetime.strptime(value, "%d.%m.%Y")),
    "25/12/1999": ("date", lambda value: datetime.strptime(value, "%d/%m/%Y").day > 12),
}


def replace(spark, texts, key=KEY, undo=False) -> list[str]:
    return [
        row.text
        for row in pseudonymize(
            documents(spark, enumerate(texts)), key, undo=undo
        ).collect()
    ]


def shape(value: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


def test_pseudonyms_are_valid_and_preserve_format(spark):
    result_df = pseudonymize(
        documents(spark, [(1, f"é <{value}>, and <{value}>.") for value in VALUES]), KEY
    )
    for row, (value, (kind, is_valid)) in zip(
        result_df.collect(), VALUES.items(), strict=True
    ):
        pseudonym = re.fullmatch(r"é <(.*)>, and <\1>\.", row.text)[1]
        assert (
            pseudonym != value
            and shape(pseudonym) == shape(value)
            and is_valid(pseudonym)
        )
        assert (row.n_replaced, row.kinds) == (2, [kind])


def test_pseudonyms_are_key_dependent_and_reversible(spark):
    texts = [
        *VALUES,
        " ; ".join(VALUES),
        "March 9, 1987",
        "9 March 1987",
        "899-01-0001",
        "2024-02-29T10:00:00",
    ]
    pseudonyms = replace(spark, texts)
    assert replace(spark, pseudonyms, undo=True) == texts
    assert not set(pseudonyms) & {*texts, *replace(spark, texts, "another key")}
    with pytest.raises(ValueError):
        replace(spark, texts, "")


def test_pseudonyms_are_consistent_across_formats(spark):
    variants = [
        "4111111111111111",
        "4111 1111 1111 1111",
        "+1 (202) 555-0143",
        "202-555-0143",
        "1987-03-09",
    ]
    *numbers, iso_date, long_date = replace(spark, [*variants, "March 9, 1987"])
    card, spaced_card, phone, local_phone = (
        re.sub(r"\D", "", number) for number in numbers
    )
    assert card == spaced_card and phone == "1" + local_phone
    assert datetime.fromisoformat(iso_date) == datetime.strptime(long_date, "%B %d, %Y")


def test_pseudonyms_are_independent_of_surrounding_text(spark):
    templates_by_value = {
        "ES91 2100 0418 4502 0005 1332": ["{} BIC CAIXESBB", "AB12 {} 2024"],
        "AT611904300234573201": ["{} EUR 50"],
        "4111 1111 1111 1111": [
            "order 2024 {}",
            "order 2028 {}",
            "4000 {} 1225",
            "{0} {0} {0}",
        ],
        "4111111111111111": ["卡号{}です"],
        "+44 20 7946 0958": ["{} 24 hours", "{}-7"],
        "+351 21 123 4567": ["{} 9 to 5"],
        "ana@example.com": ["邮箱{}谢谢"],
        "25/12/1999": ["1 {} 2"],
        "9.3.1987": ["born {}."],
    }
    pseudonyms = dict(
        zip(templates_by_value, replace(spark, templates_by_value), strict=True)
    )
    assert all(value != pseudonym for value, pseudonym in pseudonyms.items())
    cases = [
        (template, value)
        for value, templates in templates_by_value.items()
        for template in templates
    ]
    replaced = replace(spark, [template.format(value) for template, value in cases])
    assert replaced == [template.format(pseudonyms[value]) for template, value in cases]


def test_pseudonyms_are_consistent_for_day_first_dates_and_trunk_prefixes(spark):
    date_formats = ["%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y", "%d.%m.%Y"]
    *dates, phone, phone_with_trunk_prefix = replace(
        spark,
        [
            "1999-03-25",
            "25/03/1999",
            "3/25/1999",
            "25.3.1999",
            "+44 20 7946 0958",
            "+44 (0)20 7946 0958",
        ],
    )
    assert len(set(map(datetime.strptime, dates, date_formats))) == 1
    assert phone_with_trunk_prefix == phone.replace("+44 ", "+44 (0)")


def reference_feistel(kind: str, digits: list[int]) -> list[int]:
    tweak = hashlib.sha256(KEY.encode()).hexdigest() + kind
    for round_idx in range(10):
        digest = hashlib.sha256(
            f"{tweak}|{round_idx}|{[10] * len(digits)}|{digits[1 - round_idx % 2 :: 2]}".encode()
        ).hexdigest()
        for i in range(round_idx % 2, len(digits), 2):
            shift = xxhash.xxh64_digest(
                i.to_bytes(4, "little"), xxhash.xxh64_intdigest(digest.encode(), 42)
            )
            digits[i] = (digits[i] + int.from_bytes(shift, signed=True)) % 10
    return digits


def reference_pseudonym(value: str) -> str | None:
    """Return the pseudonym for a card starting with 4 or 5, or an Austrian or Spanish IBAN, given without spaces."""

    def permute_digits(kind: str, digits: str) -> str:
        return "".join(map(str, reference_feistel(kind, list(map(int, digits)))))

    if re.fullmatch(r"[45]\d{15}", value) and passes_luhn(value):
        payload = value[0] + permute_digits("card", value[1:-1])
        return next(
            filter(
                passes_luhn, (f"{payload}{check_digit}" for check_digit in range(10))
            )
        )
    if re.fullmatch(r"AT\d{18}|ES\d{22}", value) and passes_mod_97(value):
        account = permute_digits("iban", value[4:])
        return next(
            filter(
                passes_mod_97,
                (
                    f"{value[:2]}{check_digits:02}{account}"
                    for check_digits in range(2, 99)
                ),
            )
        )
    return None


def test_consecutive_digit_groups_match_reference_scan(spark):
    rng, texts, expected = random.Random(10), [], []
    ibans = "AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332"
    for _ in range(300):
        parts = [
            rng.choice([*ibans, "and", *[str(rng.randrange(4000, 6000))] * 20])
            for _ in range(25)
        ]
        groups, output_groups = " ".join(parts).split(), []
        texts.append(" ".join(groups))
        while groups:
            replacement = next(
                filter(
                    None,
                    (reference_pseudonym("".join(groups[:size])) for size in (4, 5, 6)),
                ),
                groups[0],
            )
            output_groups += (replacement_groups := re.findall(".{1,4}", replacement))
            groups = groups[len(replacement_groups) :]
        expected.append(" ".join(output_groups))
    assert replace(spark, texts) == expected


def test_replaces_all_occurrences_in_long_text(spark):
    single, repeated = replace(spark, ["192.0.2.44, ", "192.0.2.44, " * 20_000])
    assert repeated == single * 20_000


def test_unassignable_phone_numbers_map_to_unassignable_numbers(spark):
    def flag_invalid_prefixes(number: str) -> list[bool]:
        return [re.findall(r"\d", number)[i] in "01" for i in (1, 4)]

    # Synthetic data: one number in three formats, then every combination of leading area code and exchange digits.
    numbers = ["+1 (017) 555-0143", "+10175550143", "+1-017-555-0143"]
    numbers += [
        f"+1 ({area}23) {exchange}55-0199"
        for area in range(10)
        for exchange in range(10)
    ]
    rows = pseudonymize(documents(spark, enumerate(numbers)), KEY).collect()
    for row, number in zip(rows, numbers, strict=True):
        assert (
            row.text != number
            and row.text.startswith("+1")
            and shape(row.text) == shape(number)
        )
        assert (row.n_replaced, row.kinds, flag_invalid_prefixes(row.text)) == (
            1,
            ["phone"],
            flag_invalid_prefixes(number),
        )
    assert len({re.sub(r"\D", "", row.text) for row in rows[:3]}) == 1
    assert replace(spark, [row.text for row in rows], undo=True) == numbers


def test_pseudonymization_is_bijective_over_full_domains(spark):
    dates = [str(date(1900, 1, 1) + timedelta(i)) for i in range(73_049)]
    for domain in (dates, [".".join(f"{i:04}") for i in range(10_000)]):
        pseudonyms = replace(spark, domain)
        assert (
            sorted(pseudonyms) == domain
            and sum(map(str.__eq__, pseudonyms, domain)) < 10
        )


def test_ignores_invalid_values_and_handles_edge_case_rows(spark):
    unchanged = [
        None,
        "",
        "no digits",
        "no digits",
        "4111111111111112",
        "x4111111111111111",
        "GB83 WEST 1234 5698 7654 32",
        "(102) 555-0143",
        "666-05-1120",
        "078-00-1120",
        "256.1.1.1",
        "01.2.3.4",
        "1.2.3.4.5",
        "2023-02-29",
        "1899-12-31",
        "price 12.50 @ 3",
        "9" * 200_000,
    ]
    rows = [(None, text) for text in [*unchanged, "word " * 200_000 + "192.0.2.44"]]
    *other_rows, long_row = pseudonymize(
        with_extra_columns(documents(spark, rows), "kinds", "n_replaced"), KEY
    ).collect()
    assert [(row.text, row.n_replaced, row.kinds, row.key) for row in other_rows] == [
        (t, 0, [], "x") for t in unchanged
    ]
    assert long_row.kinds == ["ip"] and not long_row.text.endswith("192.0.2.44")
    assert to_tuples(pseudonymize(documents(spark, []), KEY)) == []


def test_sample_corpus_round_trips_without_python_udfs_or_shuffles(spark, medium_dir):
    with configured(spark, {PSEUDONYM_KEY_SETTING: KEY}):
        result_df = pseudonymized_documents(spark, medium_dir)
    assert not re.search("Python|Arrow|Exchange", physical_plan(result_df))
    assert (
        result_df.filter("text LIKE '%@mail%.example.com%'").count()
        == 0
        < result_df.filter("n_replaced > 0").count()
    )
    restored_df = pseudonymize(result_df, KEY, undo=True).select("doc_id", "text")
    assert_same_rows(
        restored_df, read_table(spark, medium_dir, "documents").select("doc_id", "text")
    )
