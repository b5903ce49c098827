"""Toxicity scoring that is robust to obfuscated spellings.

Each text is deobfuscated by the noisy-channel decoder, then scored by a logistic regression over
its words. A word's features are the word itself and its stems, so unseen inflections also match.
Feature weights are non-negative, so benign words cannot cancel out an insult.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlink.llm.batches import (
    with_arrow_columns,
    as_lists,
    sizes_to_offsets,
    map_batches,
    parent_indices,
    broadcast_with_code,
    count_distinct_values,
    split_batches,
)
from leadlink.llm.deobfuscation import Deobfuscator, restore_texts, train_deobfuscator
from leadlink.llm.words import ALPHANUMERIC_TOKEN_PATTERN, TokenizedTexts, split_words
from leadlink.session import materialize_with_metrics, release_materialized

THRESHOLD = 0.7

_STEM_LENGTHS = range(3, 9)
# A feature must be at least this many times as frequent in toxic examples as in clean ones.
_MIN_LIFT = 3
# Cap on the count of a single feature in one text.
_SATURATION = 3
_L1_PENALTY, _L2_PENALTY = 0.1, 0.1
# Features with this log-lift get the unscaled penalties; those with a higher one are regularized less.
_TYPICAL_LOG_LIFT = 4
_COORDINATE_DESCENT_PASSES = 40


class ToxicityModel(NamedTuple):
    """``weights`` holds one weight per feature in ``cues``, then the text length weight, then the intercept."""

    deobfuscator: Deobfuscator
    cues: pa.Array
    weights: np.ndarray


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 30_000
) -> ToxicityModel:
    """Train the character model on all ``docs`` and the classifier on those in ``labels``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). To bound memory use, the classifier is fitted
    on at most ``max_examples`` labelled documents, sampled by a hash of their id. It uses every
    feature associated with the toxic class in that sample.

    Null ids and other label values are ignored. A document with both labels is toxic, and identical
    texts are deduplicated into one example. Without toxic examples every score is low.
    """
    deobfuscator = train_deobfuscator(docs)
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = examples.groupBy("text").agg((F.max("toxic") == 1).alias("toxic"))
    examples = restore_texts(examples, deobfuscator).selectExpr(
        "restored_text AS text", "toxic"
    )
    examples, n_toxic, n_clean = materialize_with_metrics(
        examples, "examples", F.count_if("toxic"), F.count_if(~F.col("toxic"))
    )
    feature_names, log_lifts = _select_features(examples, n_toxic, n_clean)

    def featurize(texts: pa.Array) -> dict:
        rows, features, values = _build_feature_matrix(texts, feature_names)
        order = np.argsort(rows, kind="stable")
        offsets = sizes_to_offsets(np.bincount(rows))
        return {
            "features": as_lists(features[order], offsets),
            "values": as_lists(values[order], offsets),
        }

    featurized = with_arrow_columns(
        examples, featurize, "features array<long>, values array<double>", "text"
    )
    featurized = featurized.select(
        F.xxhash64("text", "toxic").alias("key"), "toxic", "features", "values"
    ).toArrow()
    release_materialized(examples)
    return ToxicityModel(
        deobfuscator,
        feature_names,
        _fit_logistic_regression(featurized.sort_by("key"), log_lifts),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column of ``docs`` with a toxicity score from 0 to 1.

    The score depends only on ``text``, which is never truncated, so duplicates score the same and ids
    may be null. Null and empty texts score as a text with no matching features. Ties between equally
    likely decodings of a word are broken alphabetically. Empty input gives empty output.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> dict:
        deobfuscator, feature_names, weights = broadcast_model.value
        rows, features, values = _build_feature_matrix(
            pa.array(deobfuscator.restore(texts), pa.string()), feature_names
        )
        return {"score": _sigmoid(np.bincount(rows, weights[features] * values))}

    return with_arrow_columns(docs, score_batch, "score double", "text")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("score") < threshold).select("row.*")


def _candidate_features(vocabulary: pa.Array) -> pa.Array:
    """Return all words, marked by a trailing space, then their stems of each length (null if the word is too short)."""
    vocabulary, lengths = pc.utf8_lower(vocabulary), pc.utf8_length(vocabulary)
    stems = (
        pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(vocabulary, 0, length),
            None,
        )
        for length in _STEM_LENGTHS
    )
    return pa.concat_arrays([pc.binary_join_element_wise(vocabulary, "", " "), *stems])


def _count_features(
    words: TokenizedTexts, candidate_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, feature ids and capped counts, given an id or null for each of ``_candidate_features``."""
    feature_ids = (
        candidate_ids.fill_null(-1).to_numpy().reshape(len(_STEM_LENGTHS) + 1, -1)
    )
    matched_positions = np.flatnonzero((feature_ids >= 0).any(axis=0)[words.codes])
    feature_ids = feature_ids[:, words.codes[matched_positions]]
    pairs, counts = count_distinct_values(
        (parent_indices(words.bounds)[matched_positions] << 32 | feature_ids)[
            feature_ids >= 0
        ]
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, np.minimum(counts, _SATURATION)


def _build_feature_matrix(
    texts: pa.Array, feature_names: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix in COO format: row indices, column indices and values."""
    words = split_words(texts, ALPHANUMERIC_TOKEN_PATTERN)
    rows = np.arange(len(texts))
    word_features = _count_features(
        words, pc.index_in(_candidate_features(words.vocabulary), feature_names)
    )
    # Long texts match some features by chance, so length lowers the score.
    length_feature = (
        rows,
        np.full(len(texts), len(feature_names)),
        -np.log1p(np.diff(words.bounds) / 1000),
    )
    intercept = rows, np.full(len(texts), len(feature_names) + 1), np.ones(len(texts))
    return tuple(
        map(np.concatenate, zip(word_features, length_feature, intercept, strict=True))
    )


def _select_features(
    examples: DataFrame, n_toxic: int, n_clean: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the features associated with toxic examples, ranked by a likelihood-ratio test, and their log-lifts."""

    def count_by_label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            words = split_words(chunk["text"], ALPHANUMERIC_TOKEN_PATTERN)
            candidates = _candidate_features(words.vocabulary).dictionary_encode()
            text_indices, feature_ids, _ = _count_features(words, candidates.indices)
            is_toxic, n_candidates = chunk["toxic"].to_numpy(zero_copy_only=False)[
                text_indices
            ], len(candidates.dictionary)
            toxic_counts, clean_counts = (
                np.bincount(feature_ids[mask], minlength=n_candidates)
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {
                    "cue": candidates.dictionary,
                    "toxic": toxic_counts,
                    "clean": clean_counts,
                }
            )

    def log_likelihood_term(count_col: str, n_examples: int) -> Column:
        expected = (F.col("toxic") + F.col("clean")) * (
            (n_examples + 1) / (n_toxic + n_clean + 2)
        )
        return F.coalesce(
            F.col(count_col) * F.log(F.col(count_col) / expected), F.lit(0.0)
        )

    selected = (
        map_batches(examples, count_by_label, "cue string, toxic long, clean long")
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(
            (F.col("toxic") >= 2)
            & (F.col("toxic") * n_clean >= F.col("clean") * n_toxic * _MIN_LIFT)
        )
        .withColumn(
            "surprise",
            log_likelihood_term("toxic", n_toxic)
            + log_likelihood_term("clean", n_clean),
        )
        .toArrow()
        .sort_by([("surprise", "descending"), ("cue", "ascending")])
    )
    lifts = (selected["toxic"].to_numpy() / (n_toxic + 1)) / (
        (selected["clean"].to_numpy() + 1) / (n_clean + 1)
    )
    return selected["cue"].combine_chunks(), np.log(lifts.clip(min=_MIN_LIFT))


def _fit_logistic_regression(examples: pa.Table, log_lifts: np.ndarray) -> np.ndarray:
    """Fit an elastic-net logistic regression by coordinate descent. Only the intercept may be negative.

    Features are scaled by their log-lifts during the fit (Wang and Manning, "Baselines and Bigrams", 2012).
    """
    n_features = len(log_lifts)
    scales = np.append(log_lifts / _TYPICAL_LOG_LIFT, [1, 1])
    is_toxic, features, values = (
        examples[name].combine_chunks() for name in ("toxic", "features", "values")
    )
    labels = is_toxic.to_numpy(zero_copy_only=False)
    columns = features.flatten().to_numpy()
    order = np.argsort(columns, kind="stable")
    split_points = np.cumsum(np.bincount(columns, minlength=n_features + 2))[:-1]
    all_rows = pc.list_parent_indices(features).to_numpy()
    all_values = values.flatten().to_numpy() * scales[columns]
    rows_by_feature = np.split(all_rows[order], split_points)
    values_by_feature = np.split(all_values[order], split_points)

    weights = np.zeros(n_features + 2)
    logits = np.zeros(len(labels))
    for _ in range(_COORDINATE_DESCENT_PASSES):
        # A zero weight only changes if its gradient outweighs the L1 penalty, so most features can be skipped.
        gradients = np.bincount(
            columns, all_values * (_sigmoid(logits) - labels)[all_rows], n_features + 2
        )
        for feature in [
            -1,
            *np.flatnonzero(((weights > 0) | (gradients < -_L1_PENALTY))[:-1]),
        ]:
            rows = rows_by_feature[feature]
            feature_values = values_by_feature[feature]
            weight = weights[feature]
            probs = _sigmoid(logits[rows])
            gradient = feature_values @ (probs - labels[rows])
            hessian = feature_values**2 @ (probs * (1 - probs))
            step = -(gradient + _L1_PENALTY + _L2_PENALTY * weight) / (
                hessian + _L2_PENALTY
            )
            step = min(max(step, -0.5, -np.inf if feature == -1 else -weight), 0.5)
            weights[feature] += step
            logits[rows] += step * feature_values
    return weights * scales


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
