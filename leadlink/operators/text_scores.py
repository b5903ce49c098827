"""Character-level string similarity scores, computed either per row or once per distinct pair."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlink.functions.columns import with_computed
from leadlink.functions.fuzzy import PERFECT_SCORES
from leadlink.operators.skew import lookup

Measure = Callable[[Column, Column], Column]


def text_score(measure: Measure, left: Column, right: Column) -> Column:
    """Compute the same score as ``with_text_scores`` row by row, without a shuffle."""
    return F.when(_needs_scoring(left, right), measure(left, right)).otherwise(
        _trivial_score(measure, left, right)
    )


def with_text_scores(
    df: DataFrame,
    left: Column,
    right: Column,
    measures: Mapping[str, Measure],
    source: DataFrame | None = None,
) -> DataFrame:
    """Add a column comparing ``left`` and ``right`` for each ``fuzzy`` similarity measure in ``measures``.

    Trivial cases are handled inline: a null string (null), equal strings (the perfect score) and one
    empty string (0). The remaining pairs are deduplicated, scored and joined back. This rescans
    ``df``, unless a cheaper ``source`` containing the same string pairs is provided.
    """
    text_columns = {"_first": left, "_second": right}
    with_texts, left, right = (
        df.withColumns(text_columns),
        F.col("_first"),
        F.col("_second"),
    )
    pairs_to_score = with_computed(
        df if source is None else source, text_columns
    ).select(*text_columns)
    pairs_to_score = pairs_to_score.filter(_needs_scoring(left, right)).distinct()
    scores = pairs_to_score.withColumns(
        {name: measure(left, right) for name, measure in measures.items()}
    )
    score_columns = {
        name: F.coalesce(name, _trivial_score(measure, left, right))
        for name, measure in measures.items()
    }
    return (
        lookup(with_texts, scores, pairs_to_score.columns)
        .withColumns(score_columns)
        .drop(*pairs_to_score.columns)
    )


def _needs_scoring(left: Column, right: Column) -> Column:
    return (left != right) & (left != "") & (right != "")


def _trivial_score(measure: Measure, left: Column, right: Column) -> Column:
    return (left == right).cast("double") * PERFECT_SCORES[measure]
