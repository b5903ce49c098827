from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadlink.llm import collocations
from leadlink.llm.collocations import mine_collocations
from leadlink.llm.double_array import PhraseTrie
from leadlink.llm.phrase_counts import PhraseCounts, count_phrases
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpora import SYLLABLES, with_extra_columns, words_of


def make_texts_df(spark, rows):
    return create_df(spark, rows, "lang string, text string")


def brute_force_collocations(rows, min_count: int, top_k: int) -> list[tuple]:
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for words in map(words_of, re.split(r"[.,;:!?\x0A-\x0D]", text or "")):
            ngrams = (
                tuple(words[i : i + n])
                for n in range(1, 5)
                for i in range(len(words) - n + 1)
            )
            counts_by_lang["und" if lang is None else lang].update(ngrams)
    results = []
    for lang, counts in counts_by_lang.items():
        candidates = {
            " ".join(words): words
            for words, freq in counts.items()
            if len(words) > 1 and freq >= min_count
        }
        n_tokens, scored = (
            sum(freq for words, freq in counts.items() if len(words) == 1),
            [],
        )
        for phrase, words in candidates.items():
            freq, superphrase_counts = counts[words], (
                counts[other]
                for longer, other in candidates.items()
                if f" {phrase} " in f" {longer} "
            )
            if sum(100 * count >= 80 * freq for count in superphrase_counts) == 1:
                score, k = min(
                    (2_000_000 * freq // (counts[words[:k]] + counts[words[k:]]), k)
                    for k in range(1, len(words))
                )
                scored.append(
                    (
                        -score,
                        -freq,
                        phrase.encode(),
                        (
                            phrase,
                            freq,
                            counts[words[:k]],
                            counts[words[k:]],
                            n_tokens,
                            score,
                        ),
                    )
                )
        results += [
            (lang, rank, *row[-1]) for rank, row in enumerate(sorted(scored)[:top_k], 1)
        ]
    return results


@pytest.mark.parametrize(
    ("n_words", "n_distinct"), [(1, 1), (1, 300), (2, 16), (2, 5_000), (3, 17), (4, 6)]
)
def test_trie_finds_all_phrase_occurrences(n_words, n_distinct):
    rng = np.random.default_rng(n_distinct)
    codes = rng.integers(0, n_distinct + 2, 6_000)
    windows = [
        tuple(map(str, codes[start : start + n_words]))
        for start in range(len(codes) - n_words + 1)
    ]
    phrase_ids = {
        phrase: phrase_id
        for phrase_id, phrase in enumerate(dict.fromkeys(windows[:1_500:3]))
    }
    matched_ids, end_offsets = PhraseTrie(pa.array(map(list, phrase_ids))).find(
        pa.array(map(str, range(n_distinct + 2))), codes
    )
    expected = [
        (phrase_ids[window], start + n_words)
        for start, window in enumerate(windows)
        if window in phrase_ids
    ]
    assert list(zip(matched_ids, end_offsets, strict=True)) == expected


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 9_000}])
def test_collocations_match_brute_force(spark, sizes):
    rng = random.Random(8)
    fragments = [
        *SYLLABLES[:7],
        "New York",
        "new york City",
        "É a",
        "é\xa0b",
        "la la la",
        ".",
        "a,b",
        "\n",
        "\t",
        "?!",
        "\v",
    ]
    rows = [
        (
            rng.choice(["en", "a b", "", None, "und"]),
            " ".join(rng.choices(fragments, k=40)),
        )
        for _ in range(300)
    ]
    rows += [
        ("en", None),
        ("en", ""),
        ("none", " . "),
        *[("ties", "b a. a b. ￿ c. 😀 d")] * 5,
        rows[0],
    ]
    rows += [
        ("long", "one two " * 400_000 + ", the very end" * 4),
        *[("cut", "left"), ("cut", "right")] * 9,
    ]
    docs_df = with_extra_columns(
        make_texts_df(spark, rows),
        "tokens",
        "words",
        "phrase",
        "a",
        "n",
        "score",
        "rank",
        "count",
    )
    result_df = mine_collocations(
        docs_df.repartition(3), min_count=4, per_language=150, **sizes
    )
    assert {dtype for _, dtype in result_df.drop("lang", "phrase").dtypes} == {"bigint"}
    assert_same_rows(result_df, brute_force_collocations(rows, 4, 150))


def test_words_with_colliding_hashes_are_counted_separately(spark):
    words_df = spark.range(400_000).select(F.concat(F.lit("w"), "id").alias("word"))
    by_hash_df = words_df.groupBy(F.hash(F.concat("word", F.lit(" en")))).agg(
        F.collect_list("word").alias("twins")
    )
    word_a, word_b = by_hash_df.filter(F.size("twins") == 2).first().twins
    rows = [("en", f"x {word_a}. " * 3 + f"x {word_b}. " * 2 + word_b)]
    bigrams_df = count_phrases(make_texts_df(spark, rows), 3, 2).phrases.filter(
        F.size("words") == 2
    )
    assert_same_rows(bigrams_df, [("en", ["x", word_a], 3)])


def test_scores_are_exact_when_products_overflow_int64(spark, monkeypatch):
    phrase_count = 4 * 10**18 + 1
    left_count = 9 * 10**18
    right_count = 7 * 10**18 + 5
    rows = [
        ("en", ["x", "y"], phrase_count),
        ("en", ["x"], left_count),
        ("en", ["y"], right_count),
    ]
    phrases_df = create_df(spark, rows, "lang string, words array<string>, count long")
    stub_counts = PhraseCounts(
        phrases_df, create_df(spark, [("en", left_count)], "lang string, n long")
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_, **__: stub_counts)
    assert_same_rows(
        mine_collocations(make_texts_df(spark, [])),
        [("en", 1, "x y", phrase_count, left_count, right_count, left_count, 499_999)],
    )


@pytest.mark.parametrize("rows", [[], [(None, None)], [("en", "alone. " * 40)]])
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert mine_collocations(make_texts_df(spark, rows)).collect() == []
