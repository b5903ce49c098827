from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from leadlink.llm.class_model import score_texts, train_class_model
from leadlink.llm.queries import class_model_scores
from leadlink.llm.word_classes import (
    BIGRAM_COUNTS_SCHEMA,
    partial_bigram_counts,
    cluster_units,
    reassign_classes,
)
from leadlink.session import configured
from tests.helpers import assert_same_rows, read_arrow_table
from tests.llm.corpora import documents, with_extra_columns, words_of

PARTS_OF_SPEECH = [
    ["the", "a", "one"],
    ["red", "old", "shy", "big"],
    ["cat", "dog", "owl"],
    ["runs", "sleeps"],
]


@pytest.fixture(scope="module")
def sentences():
    rng = random.Random(8)
    return [
        (doc_id, " ".join(map(rng.choice, PARTS_OF_SPEECH * rng.randint(1, 3))))
        for doc_id in range(300)
    ]


@pytest.fixture(scope="module")
def model(spark, sentences):
    return train_class_model(documents(spark, sentences), n_classes=5)


def test_exchange_clustering_recovers_parts_of_speech(model):
    classes = [
        set(model.class_of[model.lexicon.value.look_up(pa.array(words))[0]])
        for words in PARTS_OF_SPEECH
    ]
    assert sorted(map(sorted, classes)) == [[1], [2], [3], [4]]


def brute_force_likelihood(
    sequence: list[int], unit_classes: np.ndarray, neighbour_classes: np.ndarray
) -> float:
    """Sum the log-likelihood of each token given its neighbour's class, over forward and backward bigrams."""
    total = 0.0
    for bigrams in (list(pairwise(sequence)), list(pairwise(sequence[::-1]))):
        transitions = [
            (neighbour_classes[prev_unit], unit_classes[unit], unit)
            for prev_unit, unit in bigrams
        ]
        context_counts, class_counts, unit_counts = (
            Counter(column) for column in zip(*transitions, strict=True)
        )
        transition_counts = Counter(transition[:2] for transition in transitions)
        total += sum(
            math.log(
                transition_counts[src, dst]
                / context_counts[src]
                * unit_counts[unit]
                / class_counts[dst]
            )
            for src, dst, unit in transitions
        )
    return total


def test_reassignment_maximizes_brute_force_likelihood():
    rng = random.Random(3)
    sequence = [0, *rng.choices(range(12), range(1, 13), k=400), 0]
    unit_classes = np.array([0, *(rng.randint(1, 4) for _ in range(11))])
    contexts = np.zeros((12, 10), np.int64)
    for prev_unit, next_unit in pairwise(sequence):
        contexts[prev_unit, unit_classes[next_unit]] += 1
        contexts[next_unit, 5 + unit_classes[prev_unit]] += 1
    totals = np.array(
        [contexts[unit_classes == class_id].sum(axis=0) for class_id in range(5)]
    )
    for unit in range(1, 12):
        candidates = (
            np.where(np.arange(12) == unit, class_id, unit_classes)
            for class_id in range(1, 5)
        )
        best_class = 1 + np.argmax(
            [
                brute_force_likelihood(sequence, classes, unit_classes)
                for classes in candidates
            ]
        )
        assert reassign_classes(
            unit_classes[[unit]], contexts[[unit]], totals
        ).tolist() == [best_class]


def test_reassignment_breaks_ties_by_lowest_class_id():
    totals = np.array([[0, 0], [1, 50], [9, 0], [9, 0]])
    assert reassign_classes(np.array([1]), np.array([[1, 0]]), totals).tolist() == [2]


def test_tree_aggregation_does_not_change_class_assignments(spark):
    rng = np.random.default_rng(5)
    sequences = [
        np.append(0, rng.integers(1, 11, 500) + 10 * (np.arange(500) % 3))
        for _ in range(12)
    ]
    partial_counts = pa.Table.from_batches(
        [batch for units in sequences for batch in partial_bigram_counts([units], 31)]
    )
    partial_counts = spark.createDataFrame(
        partial_counts, BIGRAM_COUNTS_SCHEMA
    ).repartition(12)
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1"}):
        flat_result, tree_result = (
            cluster_units(partial_counts, 31, 4, math.inf, sums_per_task=fan_in)
            for fan_in in (100, 2)
        )
    assert_same_rows(tree_result.by_unit(), flat_result.by_unit())


def test_scores_combine_transition_and_emission_probabilities(spark, sentences, model):
    def get_class(word):
        return (
            0
            if word is None
            else model.class_of[model.lexicon.value.look_up(pa.array([word]))[0][0]]
        )

    def tokenize(text):
        return [*words_of(text), None]

    token_counts = Counter(token for _, text in sentences for token in tokenize(text))
    transition_counts = Counter(
        pair
        for _, text in sentences
        for pair in pairwise([0, *map(get_class, tokenize(text))])
    )
    class_totals = 0.5 * np.bincount(
        model.class_of[1 : -model.lexicon.value.n_clustered], minlength=5
    )
    for token, count in token_counts.items():
        class_totals[get_class(token)] += count + 0.5

    def log_probability(text):
        total = 0.0
        for prev_token, token in pairwise([None, *tokenize(text)]):
            prev_class, token_class = get_class(prev_token), get_class(token)
            smoothed = [
                transition_counts[prev_class, class_id]
                + 5 * class_totals[class_id] / class_totals.sum()
                for class_id in range(5)
            ]
            total += math.log10(
                smoothed[token_class]
                / sum(smoothed)
                * (token_counts[token] + 0.5)
                / class_totals[token_class]
            )
        return total

    rows = [
        (1, "THE red cat runs"),
        (2, "runs cat red the"),
        (3, "the unheard cat"),
        (4, None),
        (4, ""),
        (None, " "),
    ]
    scored = score_texts(
        with_extra_columns(documents(spark, rows), "score", "word", "n"), model
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.score) for row in scored],
        [(doc_id, log_probability(text)) for doc_id, text in rows],
    )
    perplexity = {row.doc_id: row.perplexity for row in scored}
    assert perplexity[1] < 5 < 100 < perplexity[2]


def test_long_texts_are_not_truncated(spark, model):
    scored = score_texts(
        documents(spark, [(1, "a old dog runs " * 500_000 + "unheard")]), model
    ).first()
    assert (scored.n_tokens, scored.n_known) == (2_000_002, 2_000_001)


def test_joined_and_broadcast_counts_give_same_scores(spark, sentences):
    docs_df = documents(spark, sentences)
    models = (
        train_class_model(docs_df, listed_words=lexicon_size, min_gain=math.inf)
        for lexicon_size in (2, 100)
    )
    assert_same_rows(*(score_texts(docs_df, model) for model in models))


def test_all_frequent_words_are_clustered_by_their_own_contexts(spark):
    # The vocabulary exceeds one block and shares one suffix. The last noun and verb are too long for the lexicon.
    nouns, verbs = (
        [f"{i}{pos_tag}ing" for i in range(9_000)] + [pos_tag * 70 + "ing"]
        for pos_tag in "nv"
    )
    texts = [
        *(f"the {noun} is" for noun in nouns),
        *(f"we {verb} it" for verb in verbs),
    ]
    docs_df = documents(
        spark,
        [(1, " ".join([text] * 10)) for text in texts] + [(2, "the nineing is " * 9)],
    )
    model = train_class_model(docs_df, n_classes=12, listed_words=5_000)
    class_by_word = dict(model.word_classes.select("word", "class").collect())
    assert class_by_word.keys() == {"the", "is", "we", "it", *nouns, *verbs}
    assert not {class_by_word[noun] for noun in nouns} & {
        class_by_word[verb] for verb in verbs
    }

    words = [word_list[index] for word_list in (nouns, verbs) for index in (0, -2, -1)]
    scored_df = score_texts(
        documents(spark, enumerate(f"the {word} is" for word in words)), model
    )
    scores = [row.score for row in scored_df.orderBy("doc_id").collect()]
    assert min(scores[:3]) > max(scores[3:]) + 3


def test_training_and_scoring_handle_empty_input(spark, model):
    assert score_texts(documents(spark, []), model).count() == 0
    scored = score_texts(
        documents(spark, [(1, "a b")]), train_class_model(documents(spark, []))
    ).first()
    assert (scored.n_tokens, scored.n_known, scored.base_score) == (
        3,
        0,
        pytest.approx(0, abs=1e-9),
    )
    assert -20 < scored.score < 0


def test_sample_corpus_counts_are_exact_and_held_out_scores_beat_unigram_baseline(
    spark, medium_dir
):
    tokens_by_doc = {
        row["doc_id"]: [*words_of(row["text"]), None]
        for row in read_arrow_table(medium_dir, "documents").to_pylist()
    }
    held_out = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out
        for token in tokens_by_doc[doc_id]
    )
    total = counts.total()

    def compute_baseline(doc_id, tokens):
        score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        return (
            doc_id,
            doc_id in held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            score,
        )

    scored = class_model_scores(spark, medium_dir).collect()
    assert_same_rows(
        [row[:6] for row in scored],
        [compute_baseline(*doc) for doc in tokens_by_doc.items()],
    )
    assert np.mean([row.score > row.base_score for row in scored if row.held_out]) > 0.9
