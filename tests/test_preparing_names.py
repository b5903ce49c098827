from __future__ import annotations

import re
from itertools import product

from pyspark.sql import functions as F

from leadlink.functions import text
from leadlink.functions.transliteration import fold_accents, spell_hangul, transliterate
from leadlink.session import materialize
from tests.helpers import assert_same_rows, create_df, physical_plan


def test_stop_word_removal_uses_lambda_only_for_duplicate_tokens(spark):
    names = [
        " ".join(tokens)
        for size in range(4)
        for tokens in product(["the", "cafe", "국수", ""], repeat=size)
    ]
    cases = list(
        product(
            [None, *names],
            [None, [], ["the"], ["cafe", None, "the", "the"], ["the cafe", ""]],
        )
    )
    names_df = materialize(
        create_df(spark, cases, "name string, stop array<string>"), "names"
    )
    cleaned_df = names_df.select(
        "*", text.without_stop_words("name", "stop").alias("cleaned")
    )
    assert re.search(
        r"CASE WHEN \(size\(array_distinct\(.*? THEN transform\(",
        physical_plan(cleaned_df),
    )

    def remove_stop_words(name: str | None, stop_words: list | None) -> str | None:
        return (
            " ".join(
                token
                for token in (name or "").split(" ")
                if token not in (stop_words or ())
            )
            or None
        )

    assert_same_rows(cleaned_df, [(*case, remove_stop_words(*case)) for case in cases])


def test_transliteration_uses_lambda_only_for_korean_names(spark):
    names = [
        None,
        *map(
            "".join, product(["", "a", "ß", "é", "e\u0301", "국수", "ж", " "], repeat=3)
        ),
    ]
    names_df = materialize(create_df(spark, zip(names), "name string"), "names")
    name_col = F.col("name")
    transliterated_df = names_df.select(
        name_col, transliterate(name_col).alias("spelled")
    )
    assert physical_plan(transliterated_df).count("lambdafunction") == 1
    assert_same_rows(
        transliterated_df,
        names_df.select(name_col, spell_hangul(fold_accents(name_col))),
    )
