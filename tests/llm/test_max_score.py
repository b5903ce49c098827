from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadlink.llm.max_score import Shard, quantize_vector, top_k
from leadlink.llm.queries import embedding_neighbours
from tests.helpers import assert_same_rows, create_df, to_tuples, read_arrow_table
from tests.llm.corpora import with_extra_columns

SCHEMA = "id long, terms map<string, long>"


def brute_force_top_k(documents, queries, k, exclude_own_id):
    for query_id, query in queries:
        scores = [
            (
                -sum(weight * query.get(term, 0) for term, weight in terms.items()),
                doc_id,
            )
            for doc_id, terms in documents
            if not (exclude_own_id and doc_id == query_id)
        ]
        yield from (
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(
    "lowest, highest, exclude_own_id", [(1, 3, False), (-9, 9, True), (-3, -1, True)]
)
def test_sparse_search_matches_brute_force_across_shards_and_blocks(
    spark, lowest, highest, exclude_own_id
):
    rng = random.Random(1)

    def random_vector(low, high):
        return {
            f"t{int(rng.paretovariate(0.6))}": rng.randint(low, high)
            for _ in range(rng.randint(0, 12))
        }

    documents = [(doc_id, random_vector(lowest, highest)) for doc_id in range(600)]
    queries = [(query_id, random_vector(-1, 5)) for query_id in range(0, 600, 15)]
    inputs = create_df(spark, documents, SCHEMA), create_df(spark, queries, SCHEMA)
    result_df = top_k(
        *inputs, 4, exclude_own_id=exclude_own_id, shard_postings=1500, block_queries=9
    )
    assert_same_rows(
        result_df, brute_force_top_k(documents, queries, 4, exclude_own_id)
    )


def test_sample_embedding_neighbours_match_brute_force(spark, medium_dir):
    vectors = [
        (row["vec_id"], dict(enumerate(math.floor(256 * x) for x in row["embedding"])))
        for row in read_arrow_table(medium_dir, "embeddings").to_pylist()
        if row["embedding"] is not None
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
    queries = [(vec_id, terms) for vec_id, terms in vectors if vec_id % 50 == 0]
    assert_same_rows(
        embedding_neighbours(spark, medium_dir),
        brute_force_top_k(vectors, queries, 5, True),
    )


def test_score_bounds_prune_most_documents():
    weights = np.random.default_rng(0).integers(-60, 60, (3000, 32))
    terms = pa.array(
        [list(enumerate(row)) for row in weights.tolist()],
        pa.map_(pa.int32(), pa.int64()),
    )
    docs, scores = Shard(pa.table({"id": np.arange(3000), "terms": terms})).competitive(
        np.arange(32), weights[0], 5
    )
    assert len(docs) < 100
    assert sorted(scores)[-5:] == sorted(weights @ weights[0])[-5:]


def test_handles_nulls_ties_duplicates_and_long_vectors(spark):
    long_vector = {f"t{i}": 1 for i in range(30_000)}
    documents = [
        (5, {"a": 2}),
        (5, {"a": 2}),
        (3, {"a": 2, "b": None}),
        (None, {"a": 9}),
        (7, None),
        (8, {}),
    ]
    documents = with_extra_columns(
        create_df(spark, [*documents, (9, long_vector)], SCHEMA),
        "number",
        "shard",
        "score",
    )
    queries = create_df(
        spark, [(1, {"a": 1, "t29999": 1}), (2, None), (None, {"a": 1})], SCHEMA
    )
    expected = [(1, 1, 3, 2), (1, 2, 5, 2), (1, 3, 5, 2), (1, 4, 9, 1), (1, 5, 8, 0)]
    assert_same_rows(top_k(documents, queries, 10), expected)


def test_empty_tables_and_vectors(spark):
    vectors_df = create_df(spark, [(1, {}), (2, {})], SCHEMA)
    empty_df = create_df(spark, [], SCHEMA)
    assert (
        top_k(empty_df, vectors_df, 3).count()
        == top_k(vectors_df, empty_df, 3).count()
        == 0
    )
    assert_same_rows(
        top_k(vectors_df, vectors_df, 3, exclude_own_id=True),
        [(1, 1, 2, 0), (2, 1, 1, 0)],
    )


def test_quantize_vector_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    terms = create_df(spark, zip(vectors), "v array<float>").select(
        quantize_vector(F.col("v"))
    )
    assert to_tuples(terms) == [
        ({0: 128, 1: -1},),
        ({},),
        (None,),
        (None,),
        (None,),
        (None,),
    ]
