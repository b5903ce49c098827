"""Text scoring with a class-based bigram language model (Brown et al., 1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | class of word)

Words that reach a minimum count are clustered individually. Rare and unseen words are hashed by suffix
into pools, and each pool is clustered as a whole. A *unit* is either an individually clustered word or a
pool. Emission counts are always kept per word.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlink.llm.batches import (
    with_arrow_columns,
    as_binary,
    as_lists,
    to_byte_buffer,
    map_batches,
    parent_indices,
    broadcast_with_code,
    split_batches,
)
from leadlink.llm.word_classes import (
    BIGRAM_COUNTS_SCHEMA,
    partial_bigram_counts,
    cluster_units,
    compress_ints,
    decompress_ints,
)
from leadlink.llm.word_counts import (
    MAX_VOCAB_WORD_BYTES,
    get_most_frequent_words,
    count_words,
)
from leadlink.llm.words import hash_strings, split_words
from leadlink.operators.ranking import with_running_total
from leadlink.operators.skew import broadcast_join_if_small
from leadlink.session import materialize, materialize_with_metrics, release_materialized

# Additive smoothing pseudocount, applied to every word and to one unknown word reserved in each pool.
SMOOTHING = 0.5

_BOUNDARY_ID = 0
_SUFFIX_LENGTH = 3
_TEXT_BYTES_PER_BATCH = 6 << 20


class Lexicon(NamedTuple):
    """The most frequent words, by descending count. The first ``n_clustered`` each have their own unit."""

    words: pa.Array
    counts: np.ndarray
    n_clustered: int
    n_pools: int

    @property
    def n_units(self) -> int:
        """The number of units in the lexicon. Unit ids of out-of-lexicon clustered words start at this value."""
        return 1 + self.n_pools + self.n_clustered

    def look_up(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the unit id and count of each distinct word. Out-of-lexicon words get their pool and a count of 0."""
        vocab_indices = pc.index_in(self.words, vocabulary).fill_null(-1).to_numpy()
        ranks = np.full(len(vocabulary), len(self.words))
        ranks[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(vocab_indices >= 0)
        suffixes = pc.utf8_slice_codeunits(
            vocabulary, -_SUFFIX_LENGTH
        ).dictionary_encode()
        pools = (hash_strings(suffixes.dictionary) % self.n_pools).astype(np.int64)[
            suffixes.indices.to_numpy()
        ]
        return (
            1 + np.where(ranks < self.n_clustered, self.n_pools + ranks, pools),
            np.append(self.counts, 0)[ranks],
        )


class ClassModel(NamedTuple):
    """A trained class-based bigram model.

    ``word_counts`` (all words) and ``word_classes`` (all clustered words) are materialized DataFrames.
    The other fields have a fixed size. ``class_of`` is a local copy of the classes of the lexicon's units.

    ``steps[i, j]`` is log10 of P(class j | class i) divided by the smoothed count of class j. Adding
    log10 of a word's smoothed count gives its log10 probability.
    """

    word_counts: DataFrame
    word_classes: DataFrame
    lexicon: Broadcast
    class_of: np.ndarray
    steps: np.ndarray
    n_texts: int
    n_tokens: int
    n_distinct: int


def train_class_model(
    docs: DataFrame,
    *,
    n_classes: int = 64,
    min_count: int = 10,
    n_pools: int = 2048,
    min_gain: float = 2e-3,
    listed_words: int = 1 << 18,
) -> ClassModel:
    """Count the words and bigrams in ``text`` and cluster the words into ``n_classes`` classes (at least 2).

    Texts are tokenized on ASCII whitespace, with A-Z lowercased and one end-of-text token appended.
    Words that occur fewer than ``min_count`` times share ``n_pools`` units. The exchange algorithm runs
    until a sweep gains less than ``min_gain`` nats per token, and ties go to the first class.
    Counts and classes are broadcast for up to ``listed_words`` words and joined for the rest. This
    limit affects neither the model nor its scores.

    A null or empty text contributes only its end-of-text token, and duplicate rows are all counted.
    If the input is empty, every word is unknown to the model.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    word_counts = count_words(texts, split_words)
    top_words = get_most_frequent_words(word_counts, listed_words)
    counts = top_words["n"].to_numpy()
    lexicon = Lexicon(
        top_words["word"].combine_chunks(),
        counts,
        int(np.count_nonzero(counts >= min_count)),
        n_pools,
    )
    lexicon_bc = broadcast_with_code(spark, lexicon)
    in_lexicon = F.col("unit") < lexicon.n_units

    units, n_clustered = materialize_with_metrics(
        _assign_unit_ids(word_counts, min_count, n_pools), "units", F.count("*")
    )
    chunks = _encode_chunks(texts, lexicon_bc)
    n_units = 1 + n_pools + n_clustered
    bigram_counts = _count_bigrams(
        _join_out_of_lexicon_words(chunks, units.filter(~in_lexicon), "unit"), n_units
    )
    clustering = cluster_units(bigram_counts, n_units, n_classes, min_gain)
    classes = clustering.by_unit()
    transitions = clustering.transitions
    word_classes = materialize(units.join(classes, "unit"), "word_classes")
    class_of = classes.filter(in_lexicon).toArrow().sort_by("unit")["class"].to_numpy()
    release_materialized(chunks, units, clustering.blocks)

    n_texts = int(transitions[_BOUNDARY_ID].sum())
    token_counts, distinct_counts = _pool_sizes(word_counts, min_count, n_pools)
    token_counts[_BOUNDARY_ID] = n_texts
    # The end-of-text token and each pool's unknown word get the same smoothing as observed words.
    class_masses = np.bincount(
        class_of[: 1 + n_pools],
        token_counts + SMOOTHING * (distinct_counts + 1),
        n_classes,
    )
    for class_id, mass in (
        word_classes.groupBy("class")
        .agg(F.sum("n") + SMOOTHING * F.count("*"))
        .collect()
    ):
        class_masses[class_id] += mass
    # Smooth the transitions with a total pseudocount of n_classes, distributed in proportion to class mass.
    scaled_transitions = (
        transitions / np.maximum(class_masses, SMOOTHING)
        + n_classes / class_masses.sum()
    )
    transition_scores = np.log10(
        scaled_transitions / (transitions.sum(axis=1, keepdims=True) + n_classes)
    )
    totals = (
        n_texts,
        int(transitions.sum()),
        n_clustered + int(distinct_counts.sum()) + (n_texts > 0),
    )
    return ClassModel(
        word_counts, word_classes, lexicon_bc, class_of, transition_scores, *totals
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the model's log10 probability of the full text, without truncation. ``base_score`` is the
    log10 probability under a unigram model with the same smoothing. ``n_known`` counts the tokens seen in training.

    A null or empty text is scored as a single end-of-text token. Duplicate rows and rows with null ids
    are preserved. Other columns are ignored, and empty input yields an empty result.
    """
    lexicon_bc = model.lexicon
    transition_scores = model.steps
    class_dtype = np.min_scalar_type(len(model.steps))
    class_of = model.class_of.astype(class_dtype)

    def look_up_words(texts: pa.Array) -> dict:
        words = split_words(texts)
        units, counts = lexicon_bc.value.look_up(words.vocabulary)
        text_indices = parent_indices(words.bounds)
        miss_indices = np.flatnonzero((counts == 0)[words.codes])
        emissions = np.where(counts > 0, np.log10(counts + SMOOTHING), 0)
        offsets = miss_indices.searchsorted(words.bounds)
        return {
            "n_tokens": np.diff(words.bounds) + 1,
            "classes": as_binary(class_of[units][words.codes], words.bounds),
            "listed": np.bincount(text_indices, emissions[words.codes], len(texts)),
            "unlisted": as_lists(
                words.vocabulary.take(words.codes[miss_indices]), offsets
            ),
            "places": as_lists(
                (miss_indices - words.bounds[text_indices[miss_indices]]).astype(
                    np.int32
                ),
                offsets,
            ),
        }

    def sum_transition_scores(packed_classes: pa.Array, matches: pa.Array) -> dict:
        data, offsets = to_byte_buffer(packed_classes)
        classes = data.copy().view(class_dtype)
        offsets = offsets // class_dtype.itemsize
        positions, matched_classes = (
            field.to_numpy() for field in matches.flatten().flatten()
        )
        classes[offsets[pc.list_parent_indices(matches).to_numpy()] + positions] = (
            matched_classes
        )
        classes = _add_boundary_markers(classes, offsets)
        return {
            "steps": np.add.reduceat(
                transition_scores[classes[:-1], classes[1:]],
                offsets[:-1] + np.arange(len(packed_classes)),
            )
        }

    schema = "n_tokens long, classes binary, listed double, unlisted array<string>, places array<int>"
    partial_scores = with_arrow_columns(
        docs.select("doc_id", "text"),
        look_up_words,
        schema,
        "text",
        max_bytes=_TEXT_BYTES_PER_BATCH,
    )
    partial_scores = materialize(
        partial_scores.drop("text").withColumn("row", F.monotonically_increasing_id()),
        "sums",
    )
    classified = _join_out_of_lexicon_words(
        partial_scores,
        model.word_classes.filter(F.col("unit") >= len(class_of)),
        "class",
    )
    # Cast to decimal so the sum does not depend on aggregation order.
    emission = F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING).cast("decimal(17, 14)")
    out_of_lexicon_scores = (
        partial_scores.select("row", F.explode("unlisted").alias("word"))
        .join(model.word_counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(emission).cast("double").alias("joined"),
            F.count_if(F.isnull("n")).alias("n_unknown"),
        )
    )
    n_tokens = F.col("n_tokens")
    emissions = (
        F.col("listed") + F.col("joined") + math.log10(model.n_texts + SMOOTHING)
    )
    score = emissions + F.col("steps")
    total_mass = model.n_tokens + SMOOTHING * (model.n_distinct + 1)
    return (
        with_arrow_columns(
            classified.join(out_of_lexicon_scores, "row", "left"),
            sum_transition_scores,
            "steps double",
            "classes",
            "found",
        )
        .fillna(0, ["joined", "n_unknown"])
        .select(
            "doc_id",
            "n_tokens",
            (n_tokens - F.col("n_unknown") - int(model.n_texts == 0)).alias("n_known"),
            (emissions - n_tokens * math.log10(total_mass)).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / n_tokens).alias("perplexity"),
        )
    )


def _assign_unit_ids(word_counts: DataFrame, min_count: int, n_pools: int) -> DataFrame:
    """Assign a ``unit`` id to each word that reaches ``min_count``. Lexicon-eligible words come first, in lexicon order."""
    frequent_words = word_counts.filter(F.col("n") >= min_count)
    order_by = [F.octet_length("word") > MAX_VOCAB_WORD_BYTES, F.desc("n"), "word"]
    return with_running_total(
        frequent_words, [], order_by, F.lit(1), "unit"
    ).withColumn("unit", F.col("unit") + n_pools)


def _encode_chunks(texts: DataFrame, lexicon_bc: Broadcast) -> DataFrame:
    """Materialize one row per chunk of texts, with its encoded words and the unit ids resolved from the lexicon."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _TEXT_BYTES_PER_BATCH):
            words = split_words(chunk["text"])
            units, counts = lexicon_bc.value.look_up(words.vocabulary)
            miss_indices = np.flatnonzero(counts == 0).astype(np.int32)
            packed_cols = {
                "codes": [compress_ints(words.codes)],
                "bounds": [compress_ints(words.bounds)],
                "units": [compress_ints(units)],
            }
            list_cols = {
                "unlisted": words.vocabulary.take(miss_indices),
                "places": miss_indices,
            }
            yield pa.record_batch(
                packed_cols
                | {
                    name: as_lists(values, [0, len(miss_indices)])
                    for name, values in list_cols.items()
                }
            )

    schema = "codes binary, bounds binary, units binary, unlisted array<string>, places array<int>"
    return materialize(
        map_batches(texts, encode, schema).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "chunks",
    )


def _join_out_of_lexicon_words(
    df: DataFrame, lookup_df: DataFrame, value_col: str
) -> DataFrame:
    """Add ``found``, an array with the position and ``value_col`` of each ``unlisted`` word in ``lookup_df``."""
    missing_words = df.select("row", F.inline(F.arrays_zip("unlisted", "places"))).toDF(
        "row", "word", "place"
    )
    matches = broadcast_join_if_small(
        missing_words, lookup_df.select("word", value_col), ["word"], "inner"
    )
    matches = matches.groupBy("row").agg(
        F.collect_list(F.struct("place", value_col)).alias("found")
    )
    joined = df.drop("unlisted", "places").join(matches.hint("merge"), "row", "left")
    return joined.withColumn("found", F.coalesce("found", F.array()))


def _add_boundary_markers(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Insert the boundary id at every text boundary, including before the first text and after the last."""
    return np.insert(ids, offsets, _BOUNDARY_ID)


def _count_bigrams(chunks: DataFrame, n_units: int) -> DataFrame:
    def iter_unit_sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for chunk in batch.to_struct_array():
                codes, offsets, units = (
                    decompress_ints(chunk[name].as_py())
                    for name in ("codes", "bounds", "units")
                )
                positions, matched_units = (
                    field.to_numpy() for field in chunk["found"].values.flatten()
                )
                units[positions] = matched_units
                yield _add_boundary_markers(units[codes], offsets)

    return map_batches(
        chunks,
        lambda batches: partial_bigram_counts(iter_unit_sequences(batches), n_units),
        BIGRAM_COUNTS_SCHEMA,
    )


def _pool_sizes(
    word_counts: DataFrame, min_count: int, n_pools: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and distinct word count of each pool, indexed by unit id."""
    rare_words = word_counts.filter(F.col("n") < min_count)
    empty_lexicon = Lexicon(
        pa.array([], pa.string()), np.zeros(0, np.int64), 0, n_pools
    )
    units = with_arrow_columns(
        rare_words,
        lambda words: {"unit": empty_lexicon.look_up(words)[0]},
        "unit long",
        "word",
    )
    sizes = (
        units.groupBy("unit")
        .agg(F.sum("n").alias("tokens"), F.count("*").alias("words"))
        .toArrow()
    )
    unit_ids = sizes["unit"].to_numpy()
    return tuple(
        np.bincount(unit_ids, sizes[name].to_numpy(), 1 + n_pools)
        for name in ("tokens", "words")
    )
