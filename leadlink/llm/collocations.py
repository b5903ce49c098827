"""Collocation mining: find phrases whose parts are strongly associated at every split point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlink.llm.phrase_counts import BLOCK_BYTES, count_phrases
from leadlink.operators.ranking import first_per_group, top_per_group
from leadlink.operators.skew import lookup


def mine_collocations(
    docs: DataFrame,
    *,
    min_count: int = 30,
    max_words: int = 4,
    absorbed_percent: int = 80,
    per_language: int = 2000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top phrases per ``lang`` that have 2 to ``max_words`` words and occur at least ``min_count`` times.

    A phrase with count ``a`` is split into left and right parts with counts ``l`` and ``r``. Its ``score``
    is the minimum over all splits of the Dice coefficient in millionths, ``floor(2000000 a / (l + r))``,
    with ties going to the earliest split. A phrase is dropped if a longer phrase containing it has at least
    ``absorbed_percent`` percent of its count, whether or not the longer phrase is kept. The arithmetic is
    exact for any counts.

    The output columns are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (the language's total word
    count) and ``score``. Ranking ties are broken by descending count, then by the phrase's byte order. See
    ``count_phrases`` for the definition of a phrase and the handling of nulls, empty and long texts,
    duplicates and extra columns.
    """
    phrase_stats = count_phrases(docs, min_count, max_words, block_bytes=block_bytes)
    counts = phrase_stats.phrases.select(
        "lang", F.array_join("words", " ").alias("phrase"), "count"
    )
    candidates = phrase_stats.phrases.filter(F.size("words") > 1).withColumnRenamed(
        "count", "a"
    )
    candidates = candidates.withColumn("phrase", F.array_join("words", " "))
    n_words = F.size("words")

    def slice_phrase(start: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    subphrases = (
        candidates.filter(n_words > 2)
        .withColumn("length", F.explode(F.sequence(F.lit(2), n_words - 1)))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), n_words - F.col("length") + 1))
        )
        .groupBy("lang", slice_phrase(F.col("start"), F.col("length")).alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    is_not_subsumed = F.isnull("longer") | (
        100 * _as_decimal("longer") < absorbed_percent * _as_decimal("a")
    )
    splits = candidates.join(subphrases, ["lang", "phrase"], "left").filter(
        is_not_subsumed
    )
    splits = splits.withColumn("cut", F.explode(F.sequence(F.lit(1), n_words - 1)))
    for count_col, part in (
        ("l", slice_phrase(1, F.col("cut"))),
        ("r", slice_phrase(F.col("cut") + 1, n_words)),
    ):
        splits = lookup(
            splits.withColumn("part", part),
            counts.toDF("lang", "part", count_col),
            ["lang", "part"],
            "inner",
        )
    score = F.call_function(
        "div", 2_000_000 * _as_decimal("a"), _as_decimal("l") + _as_decimal("r")
    )
    min_score_splits = first_per_group(
        splits.withColumn("score", score), ["lang", "phrase"], ["score", "cut"]
    )

    min_score_splits = min_score_splits.select("lang", "phrase", "a", "l", "r", "score")
    top_phrases = top_per_group(
        min_score_splits,
        ["lang"],
        [F.desc("score"), F.desc("a"), "phrase"],
        per_language,
        "rank",
    )
    top_phrases = top_phrases.join(phrase_stats.totals, "lang")
    return top_phrases.select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _as_decimal(count: str) -> Column:
    return F.col(count).cast("decimal(20, 0)")
