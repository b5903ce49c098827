from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from leadlink.llm import nra
from leadlink.llm.batches import sizes_to_offsets
from leadlink.llm.lexical_search import Bm25, build_index, rank_documents, search
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpora import documents, random_words, with_extra_columns, words_of

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def queries(spark, rows):
    return create_df(spark, rows, "query_id string, text string")


def brute_force_ranking(docs, query_rows, k, k1=8, b=90) -> list[tuple]:
    doc_terms = [
        (doc_id, terms)
        for doc_id, text in docs
        if doc_id is not None and (terms := Counter(words_of(text, TERM_PATTERN)))
    ]
    n_documents = len(doc_terms)
    n_terms = sum(terms.total() for _, terms in doc_terms)
    doc_freqs = Counter(term for _, terms in doc_terms for term in terms)

    def bm25_score(term_freqs: Counter, query_terms: set) -> int:
        length_norm = 100 - b + b * term_freqs.total() * n_documents // n_terms
        return sum(
            math.floor(
                1000 * math.log((2 * n_documents + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm))
            for term in query_terms & term_freqs.keys()
        )

    rows = []
    for query_id in {query_id for query_id, _ in query_rows}:
        query_terms = {
            term
            for qid, text in query_rows
            if qid == query_id
            for term in words_of(text, TERM_PATTERN)
        }
        top_docs = sorted(
            (-bm25_score(terms, query_terms), doc_id) for doc_id, terms in doc_terms
        )[:k]
        rows += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_docs, 1)
            if neg_score
        ]
    return rows


def build_shard(impacts: np.ndarray) -> nra.Shard:
    """Build a shard from a (posting list x document) impact matrix, where 0 means no posting."""
    docs = [np.argsort(-row, kind="stable")[: np.count_nonzero(row)] for row in impacts]
    sorted_impacts = np.concatenate(
        [row[order] for row, order in zip(impacts, docs, strict=True)]
    )
    min_impacts = np.where(impacts > 0, impacts, impacts.max() + 1).min(axis=0)
    return nra.Shard(
        np.concatenate(docs),
        sorted_impacts,
        sizes_to_offsets(list(map(len, docs))),
        min_impacts,
    )


@pytest.mark.parametrize("highest_impact", [1, 3, 1000])
def test_nra_returns_exact_top_k_order_and_scores(highest_impact):
    rng = np.random.default_rng(highest_impact)
    for _ in range(300):
        n_lists, n_docs, k = rng.integers(1, [8, 900, 12])
        has_posting = rng.random((n_lists, n_docs)) < rng.random((n_lists, 1))
        impacts = rng.integers(1, highest_impact + 1, (n_lists, n_docs)) * has_posting
        weights = rng.choice([1, 2, 50], n_lists)
        scores = weights @ impacts
        expected = [
            doc for doc in np.argsort(-scores, kind="stable")[:k] if scores[doc]
        ]
        result = nra.top_documents(build_shard(impacts), np.arange(n_lists), weights, k)
        assert (list(result.docs), list(result.scores)) == (
            expected,
            list(scores[expected]),
        )


def test_nra_terminates_early_once_top_k_is_final():
    impacts = np.tile(np.arange(100_000, 0, -1), (3, 1))
    result = nra.top_documents(
        build_shard(impacts), np.arange(3), np.array([1, 2, 3]), 5
    )
    assert (
        list(result.docs) == [0, 1, 2, 3, 4]
        and result.postings_read < impacts.size / 1000
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_postings": 2_000, "block_terms": 60}])
def test_rankings_match_brute_force(spark, sizes):
    rng = random.Random(3)
    docs = [
        (i * 7 % 401 - 50, "the " + " ".join(random_words(rng, i % 60)))
        for i in range(400)
    ]
    docs += [(500 + i, "Tied, TIED; ÉCOLE") for i in range(30)]
    docs += [
        (600, None),
        (601, ""),
        (602, "?!"),
        (None, "ka lo"),
        docs[5],
        (603, "ka lo " * 60_000 + "needle"),
    ]
    query_rows = [(str(i), " ".join(random_words(rng, 12))) for i in range(25)]
    query_rows += [
        ("ties", "tied École"),
        ("end", "needle"),
        ("common", "the"),
        ("none", None),
        ("blank", " "),
        query_rows[0],
    ]
    query_rows += [
        ("unseen", "xyz"),
        (None, "ka"),
        (None, "lo"),
        ("long", " ".join(random_words(rng, 20_000))),
    ]
    extra_cols = "score", "rank", "term", "terms", "query", "block", "n"
    result_df = rank_documents(
        with_extra_columns(documents(spark, docs), *extra_cols),
        with_extra_columns(queries(spark, query_rows), *extra_cols),
        7,
        **sizes,
    )
    assert result_df.dtypes == [
        ("query_id", "string"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result_df, brute_force_ranking(docs, query_rows, 7))


def test_index_with_custom_scoring_is_reusable_across_searches(spark):
    docs = [(1, "red red fox"), (2, "red hen and a long tail"), (3, "blue")]
    index = build_index(documents(spark, docs), scoring=Bm25(12, 75))
    for query_rows in ([("a", "red")], [("b", "blue tail")], []):
        assert_same_rows(
            search(index, queries(spark, query_rows), 5),
            brute_force_ranking(docs, query_rows, 5, 12, 75),
        )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "...")]])
def test_corpus_without_terms_returns_no_rows(spark, docs):
    assert (
        rank_documents(
            documents(spark, docs), queries(spark, [("a", "word")]), 3
        ).collect()
        == []
    )
