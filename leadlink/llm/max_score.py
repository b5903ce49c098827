"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

Documents are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
builds an inverted index for one shard and evaluates one query block against it. The top hits from
all shards are then merged per query.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlink.llm.batches import sizes_to_offsets, parent_indices
from leadlink.operators.ranking import top_per_group
from leadlink.session import materialize_with_metrics

# Cost of one document's score accumulator, measured in postings.
_POSTINGS_PER_DOCUMENT = 4
_SEEDS_PER_HIT = 4


def quantize_vector(vector: Column, scale: int = 256) -> Column:
    """Quantize a dense vector to a map from position to ``floor(scale * x)``; null if any component is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    entries = F.transform(
        vector,
        lambda x, position: F.struct(position, F.floor(x.cast("double") * scale)),
    )
    return F.when(is_finite, F.map_from_entries(entries))


def top_k(
    documents: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = False,
    shard_postings: int = 1 << 20,
    block_queries: int = 4096,
) -> DataFrame:
    """Return the top ``k`` documents per query: ``query_id``, ``rank`` (1-based), ``id`` and ``score``.

    Both inputs have an integer ``id`` and ``terms``, a map from terms to signed integer weights. Inner
    products must fit in 64 bits. All documents are ranked; those that share no term with the query
    score 0. Ties go to the smaller id. The shard and block sizes do not affect the result.

    Rows with a null id or map are ignored, null weights count as 0, and maps may have any size.
    Duplicate documents are separate candidates, and queries with the same id share one ranking. Other
    columns are ignored. The result is empty if either input is empty.
    """
    documents, _, n_postings = _assign_row_numbers(documents)
    queries, n_queries, _ = _assign_row_numbers(queries)
    n_shards = max(1, math.ceil((n_postings or 0) / shard_postings))
    min_blocks = min(
        n_queries,
        math.ceil(documents.sparkSession.sparkContext.defaultParallelism / n_shards),
    )
    partition_counts = {
        "shard": n_shards,
        "block": max(1, math.ceil(n_queries / block_queries), min_blocks),
    }

    def partition_and_replicate(df: DataFrame, partition_col: str, replica_col: str):
        partition_id = F.pmod(F.hash("number"), partition_counts[partition_col]).alias(
            partition_col
        )
        replica_id = F.explode(
            F.sequence(F.lit(0), F.lit(partition_counts[replica_col] - 1))
        ).alias(replica_col)
        return df.select("id", "terms", partition_id, replica_id).groupBy(
            "shard", "block"
        )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        hits = [np.empty((0, 3), np.int64)]
        if len(shard) and len(block):
            hits += Shard(shard).search_all(block, k, exclude_own_id)
        return pa.table(list(np.concatenate(hits).T), names=["query_id", "id", "score"])

    cogrouped = partition_and_replicate(documents, "shard", "block").cogroup(
        partition_and_replicate(queries, "block", "shard")
    )
    shard_hits = cogrouped.applyInArrow(
        search_shard, "query_id long, id long, score long"
    )
    top_hits = top_per_group(
        shard_hits, ["query_id"], [F.desc("score"), "id"], k, "rank"
    )
    return top_hits.select("query_id", "rank", "id", "score")


def _assign_row_numbers(df: DataFrame) -> tuple[DataFrame, int, int | None]:
    terms = F.map_filter("terms", lambda _, weight: weight != 0).alias("terms")
    numbered = df.select(
        F.col("id").cast("long"), terms, F.monotonically_increasing_id().alias("number")
    )
    metrics = F.count("*"), F.sum(F.size("terms") + _POSTINGS_PER_DOCUMENT)
    return materialize_with_metrics(numbered.dropna(), "vectors", *metrics)


class Shard:
    """In-memory inverted index for one shard, with the maximum and minimum weight of each posting list."""

    def __init__(self, documents: pa.Table) -> None:
        self._ids = documents["id"].to_numpy()
        terms, weights, offsets = _flatten_term_maps(documents)
        encoded = terms.dictionary_encode()
        self._terms = encoded.dictionary
        term_ids = encoded.indices.to_numpy()
        term_order = np.argsort(term_ids, kind="stable")
        doc_freqs = np.bincount(term_ids)
        self._bounds = sizes_to_offsets(doc_freqs)
        self._docs = parent_indices(offsets)[term_order]
        self._weights = weights[term_order]
        self._highest = np.maximum.reduceat(self._weights, self._bounds[:-1])
        self._lowest = np.minimum.reduceat(self._weights, self._bounds[:-1])
        # Also store frequent terms as dense columns, so lookups need no binary search.
        self._columns = {}
        for term in np.flatnonzero(doc_freqs * 4 >= len(self._ids)).tolist():
            column = np.zeros(len(self._ids), np.int64)
            self._traverse(term, 1, column)
            self._columns[term] = column

    def search_all(
        self, queries: pa.Table, k: int, exclude_own_id: bool
    ) -> list[np.ndarray]:
        """Return each query's top ``k`` hits as an array of (query id, document id, score) rows."""
        terms, weights, offsets = _flatten_term_maps(queries)
        term_ids = pc.index_in(terms, self._terms).fill_null(-1).to_numpy()
        hits = []
        for query_id, (start, end) in zip(
            queries["id"].to_numpy(), pairwise(offsets), strict=True
        ):
            in_vocabulary = start + np.flatnonzero(term_ids[start:end] >= 0)
            is_excluded = (self._ids == query_id) & exclude_own_id
            docs, scores = self.competitive(
                term_ids[in_vocabulary],
                weights[in_vocabulary],
                k + np.count_nonzero(is_excluded),
            )
            ids = self._ids[docs][~is_excluded[docs]]
            scores = scores[~is_excluded[docs]]
            top_indices = np.lexsort((ids, -scores))[:k]
            hits.append(
                np.column_stack(
                    [
                        np.full(len(top_indices), query_id),
                        ids[top_indices],
                        scores[top_indices],
                    ]
                )
            )
        return hits

    def competitive(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and scores of the top-``k`` candidates that remain after pruning."""
        upper_bounds = np.maximum(
            weights * self._highest[terms], weights * self._lowest[terms]
        ).clip(min=0)
        order = np.argsort(-upper_bounds)
        query = list(zip(terms[order].tolist(), weights[order].tolist(), strict=True))
        remaining_bounds = (
            upper_bounds.sum() - sizes_to_offsets(upper_bounds[order])
        ).tolist()

        # Terms are essential until the combined upper bound of the remaining terms falls below the threshold.
        scores = np.zeros(len(self._ids), np.int64)
        threshold = -math.inf
        n_essential = 0
        while n_essential < len(query) and remaining_bounds[n_essential] >= threshold:
            self._traverse(*query[n_essential], scores)
            n_essential += 1
            if n_essential == math.ceil(len(query) / 4):
                threshold = self._score_reached_by(k, scores, query[n_essential:])

        docs = np.flatnonzero(scores >= threshold - remaining_bounds[n_essential])
        scores = scores[docs]
        for (term, weight), remaining_bound in zip(
            query[n_essential:], remaining_bounds[n_essential + 1 :], strict=True
        ):
            scores += weight * self._probe(term, docs)
            candidate_indices = (scores >= threshold - remaining_bound).nonzero()
            docs = docs[candidate_indices]
            scores = scores[candidate_indices]
        return docs, scores

    def _score_reached_by(
        self, k: int, partial_scores: np.ndarray, remaining_terms: list[tuple[int, int]]
    ) -> float:
        """Return a lower bound on the k-th highest score by fully scoring the documents with the top partial scores."""
        n_seeds = k * _SEEDS_PER_HIT
        if n_seeds > len(partial_scores):
            return -math.inf
        seeds = np.argpartition(partial_scores, -n_seeds)[-n_seeds:]
        scores = partial_scores[seeds] + sum(
            weight * self._probe(term, seeds) for term, weight in remaining_terms
        )
        return int(np.sort(scores)[-k])

    def _postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        term_slice = slice(self._bounds[term], self._bounds[term + 1])
        return self._docs[term_slice], self._weights[term_slice]

    def _traverse(self, term: int, weight: int, scores: np.ndarray) -> None:
        if term in self._columns:
            scores += weight * self._columns[term]
        else:
            docs, weights = self._postings(term)
            scores[docs] += weight * weights

    def _probe(self, term: int, candidate_docs: np.ndarray) -> np.ndarray:
        if term in self._columns:
            return self._columns[term][candidate_docs]
        docs, weights = self._postings(term)
        positions = np.searchsorted(docs, candidate_docs).clip(max=len(docs) - 1)
        return np.where(docs[positions] == candidate_docs, weights[positions], 0)


def _flatten_term_maps(table: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    maps = pa.concat_arrays(table["terms"].chunks)
    return maps.keys, maps.items.cast(pa.int64()).to_numpy(), maps.offsets.to_numpy()
