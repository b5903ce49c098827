"""Ranked keyword search using BM25 with integer scores.

Documents are indexed within their input partitions, in shards of bounded size, so no text is shuffled
and frequent terms are spread across all shards. Within a shard, each term's postings are sorted by
impact. Term weights (IDF) are computed over the whole corpus. Every shard evaluates each query block
with NRA, and Spark merges the per-shard results.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlink.llm import nra
from leadlink.llm.batches import (
    with_arrow_columns,
    as_binary,
    as_lists,
    sizes_to_offsets,
    to_byte_buffer,
    map_batches,
    parent_indices,
    run_offsets,
    count_distinct_values,
    split_batches,
)
from leadlink.llm.words import ALPHANUMERIC_TOKEN_PATTERN, split_words
from leadlink.operators.ranking import top_per_group
from leadlink.operators.skew import broadcast_join_if_small
from leadlink.session import materialize, materialize_with_metrics

SHARD_POSTINGS, BLOCK_TERMS = 1 << 20, 1 << 18

_POSTINGS_SCHEMA = "shard long, term string, n_docs long, docs binary, impacts binary"
# Sentinel term whose row stores a shard's document ids and minimum impacts. Real terms are never empty.
_ALL_DOCS_TERM = ""


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation ``k1`` in tenths and length normalisation ``b`` in percent."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 cannot be negative, and b must lie between 0 and 100 percent"
            )


class LexicalIndex(NamedTuple):
    """Inverted index. ``lists`` has one row per shard and term; ``n_documents`` excludes documents without terms."""

    lists: DataFrame
    n_documents: int


class _Chunk(NamedTuple):
    doc_ids: np.ndarray
    lengths: np.ndarray
    vocabulary: pa.Array
    terms: np.ndarray
    docs: np.ndarray
    counts: np.ndarray


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    scoring: Bm25 = Bm25(),
    shard_postings: int = SHARD_POSTINGS,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Run ``build_index`` and ``search`` in one step, materializing only the posting lists the queries need."""
    index = _build_postings_index(docs, scoring, shard_postings)
    query_terms = _extract_query_terms(queries, block_terms)
    matched_postings = broadcast_join_if_small(
        index.lists, query_terms.select("term"), ["term"], "left_semi"
    )
    return _search(
        index._replace(lists=materialize(matched_postings, "lists")), query_terms, k
    )


def build_index(
    docs: DataFrame, *, scoring: Bm25 = Bm25(), shard_postings: int = SHARD_POSTINGS
) -> LexicalIndex:
    """Build a reusable inverted index over the full ``text`` of each ``doc_id``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. For a corpus
    of N documents and L tokens, a term with frequency tf in a document of n tokens has the impact
    ``10^9 tf div (1000 tf + k1_tenths m)``, where ``m = 100 - b_percent + b_percent n N div L``.
    ``shard_postings`` does not affect search results.

    Rows with null or empty text or a null id are ignored. Duplicate rows are indexed as separate
    documents. Other columns are ignored, and empty input produces an empty index.
    """
    index = _build_postings_index(docs, scoring, shard_postings)
    return index._replace(lists=materialize(index.lists, "lists"))


def search(
    index: LexicalIndex, queries: DataFrame, k: int, *, block_terms: int = BLOCK_TERMS
) -> DataFrame:
    """Return the top ``k`` documents for each query's ``text``: ``query_id``, ``rank``, ``doc_id``, ``score``.

    The score is the sum, over the query's distinct terms, of the impact times the IDF weight
    ``floor(1000 ln((2 N + 2) / (2 df + 1)))``. Only positive scores are returned, and ties go to the smaller id.
    Queries are processed in blocks of about ``block_terms`` terms, which does not affect the results.

    Rows with the same ``query_id``, including null, are merged into one query. A query without
    terms returns no rows, and long queries are not truncated. Other columns are ignored.
    """
    return _search(index, _extract_query_terms(queries, block_terms), k)


def _build_postings_index(
    docs: DataFrame, scoring: Bm25, shard_postings: int
) -> LexicalIndex:
    docs = docs.select("text", F.col("doc_id").cast("long")).filter(
        F.isnotnull("doc_id")
    )
    token_counts = docs.select(
        F.regexp_count("text", F.lit(ALPHANUMERIC_TOKEN_PATTERN)).alias("n")
    )
    n_documents, n_tokens = token_counts.agg(
        F.count_if(F.col("n") > 0), F.sum("n")
    ).first()

    def build_posting_lists(chunks: list[_Chunk]) -> dict:
        doc_ids, doc_lengths, vocabularies, term_ids, doc_indexes, term_freqs = zip(
            *chunks, strict=True
        )
        vocabulary = pa.concat_arrays(
            [*vocabularies, pa.array([_ALL_DOCS_TERM])]
        ).dictionary_encode()
        term_ids = vocabulary.indices.to_numpy()[
            _to_global_indexes(term_ids, vocabularies)
        ]
        doc_indexes = _to_global_indexes(doc_indexes, doc_ids)
        doc_ids, doc_lengths, term_freqs = map(
            np.concatenate, (doc_ids, doc_lengths, term_freqs)
        )
        # Use Python integers because this product can overflow 64 bits.
        relative_lengths = (
            doc_lengths.astype(object)
            * (scoring.b_percent * n_documents)
            // (n_tokens or 1)
        ).astype(np.int64)
        length_norms = scoring.k1_tenths * (100 - scoring.b_percent + relative_lengths)
        impacts = _compute_impact(term_freqs, length_norms[doc_indexes])
        id_order = np.argsort(doc_ids)
        posting_order = np.argsort((term_ids.astype(np.int64) << 32) - impacts)
        doc_freqs = np.bincount(term_ids)
        postings = {
            "docs": np.argsort(id_order).astype("<i4")[doc_indexes[posting_order]],
            "impacts": impacts[posting_order],
        }
        doc_metadata = {
            "docs": doc_ids[id_order].astype("<i8"),
            "impacts": _compute_impact(1, length_norms[id_order]),
        }
        return {"term": vocabulary.dictionary, "n_docs": np.append(doc_freqs, 0)} | {
            name: pa.concat_arrays(
                [
                    as_binary(values, sizes_to_offsets(doc_freqs)),
                    pa.array([doc_metadata[name].tobytes()]),
                ]
            )
            for name, values in postings.items()
        }

    def index_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_index, columns in enumerate(
            map(build_posting_lists, _group_chunks_by_shard(batches, shard_postings))
        ):
            shard_id = TaskContext.get().partitionId() << 32 | shard_index
            yield pa.record_batch(
                {"shard": np.full(len(columns["term"]), shard_id), **columns}
            )

    return LexicalIndex(map_batches(docs, index_shards, _POSTINGS_SCHEMA), n_documents)


def _compute_impact(
    term_freqs: np.ndarray | int, length_norms: np.ndarray
) -> np.ndarray:
    return (1_000_000_000 * term_freqs // (1000 * term_freqs + length_norms)).astype(
        "<i4"
    )


def _to_global_indexes(indexes: Iterable[np.ndarray], arrays: Iterable) -> np.ndarray:
    """Convert per-array indexes to indexes into the concatenation of ``arrays``."""
    offsets = sizes_to_offsets(list(map(len, arrays)))[:-1]
    return np.concatenate(
        [
            local_indexes + offset
            for local_indexes, offset in zip(indexes, offsets, strict=True)
        ]
    )


def _group_chunks_by_shard(
    batches: Iterable[pa.RecordBatch], shard_postings: int
) -> Iterator[list[_Chunk]]:
    chunks = []
    for batch in split_batches(batches, shard_postings):
        tokens = split_words(batch["text"], ALPHANUMERIC_TOKEN_PATTERN)
        term_doc_pairs, term_freqs = count_distinct_values(
            tokens.codes << 32 | parent_indices(tokens.bounds)
        )
        doc_ids = batch["doc_id"].to_numpy().copy()
        doc_lengths = np.diff(tokens.bounds)
        chunks.append(
            _Chunk(
                doc_ids,
                doc_lengths,
                tokens.vocabulary,
                term_doc_pairs >> 32,
                term_doc_pairs & 0xFFFFFFFF,
                term_freqs,
            )
        )
        if (
            sum(len(chunk.counts) + len(chunk.doc_ids) for chunk in chunks)
            >= shard_postings
        ):
            yield chunks
            chunks = []
    if chunks:
        yield chunks


def _extract_query_terms(queries: DataFrame, block_terms: int) -> DataFrame:
    """Return each query's distinct terms, plus the sentinel term, with its ``query`` surrogate key and ``block``."""

    def tokenize(texts: pa.Array) -> dict:
        tokens = split_words(texts, ALPHANUMERIC_TOKEN_PATTERN)
        return {"terms": as_lists(tokens.vocabulary.take(tokens.codes), tokens.bounds)}

    # Wrap the id in a struct to make the join null-safe.
    tokenized = with_arrow_columns(
        queries.select(F.struct("query_id").alias("key"), "text"),
        tokenize,
        "terms array<string>",
        "text",
    )
    query_keys = materialize(
        queries.select(F.struct("query_id").alias("key")).distinct(), "queries"
    )
    query_keys = materialize(
        query_keys.withColumn("query", F.monotonically_increasing_id()), "queries"
    )
    terms = tokenized.select(
        "key", F.explode(F.array_union("terms", F.lit([_ALL_DOCS_TERM]))).alias("term")
    ).distinct()
    terms, n_terms = materialize_with_metrics(
        terms.join(query_keys, "key"), "query_terms", F.count("*")
    )
    return terms.withColumn(
        "block",
        F.pmod(F.xxhash64("query"), F.lit(math.ceil((n_terms or 1) / block_terms))),
    )


def _search(index: LexicalIndex, query_terms: DataFrame, k: int) -> DataFrame:
    if k < 1:
        raise ValueError("k must be at least 1")
    idf = F.floor(
        1000 * F.ln(F.lit(2.0 * index.n_documents + 2) / (2 * F.sum("n_docs") + 1))
    )
    weights = broadcast_join_if_small(
        index.lists.select("term", "n_docs"),
        query_terms.select("term"),
        ["term"],
        "left_semi",
    )
    weights = weights.groupBy("term").agg(idf.alias("weight")).filter("weight > 0")
    queries_by_term = (
        query_terms.groupBy("block", "term")
        .agg(F.collect_list("query").alias("queries"))
        .join(weights, "term")
    )
    postings = broadcast_join_if_small(
        index.lists.drop("n_docs"),
        materialize(queries_by_term, "asked"),
        ["term"],
        "inner",
    )

    def search_block(table: pa.Table) -> pa.Table:
        return _search_query_block(table, k)

    shard_hits = postings.groupBy("shard", "block").applyInArrow(
        search_block, "query long, doc_id long, score long"
    )
    top_hits = top_per_group(
        shard_hits, ["query"], [F.desc("score"), "doc_id"], k, "rank"
    )
    with_query_ids = top_hits.join(
        query_terms.filter(F.col("term") == _ALL_DOCS_TERM), "query"
    )
    return with_query_ids.select("key.query_id", "rank", "doc_id", "score")


def _search_query_block(postings: pa.Table, k: int) -> pa.Table:
    """Return one shard's top ``k`` documents for each query in one block."""
    is_sentinel = pc.equal(postings["term"], _ALL_DOCS_TERM)
    (doc_metadata,), postings = postings.filter(
        is_sentinel
    ).to_pylist(), postings.filter(pc.invert(is_sentinel))
    (docs, byte_offsets), (impacts, _) = (
        to_byte_buffer(postings[name].combine_chunks()) for name in ("docs", "impacts")
    )
    shard = nra.Shard(
        docs.view("<i4"),
        impacts.view("<i4"),
        byte_offsets // 4,
        np.frombuffer(doc_metadata["impacts"], "<i4"),
    )
    doc_ids = np.frombuffer(doc_metadata["docs"], "<i8")
    weights = postings["weight"].to_numpy()

    queries_by_term = postings["queries"].combine_chunks()
    queries = queries_by_term.flatten().to_numpy()
    list_ids = pc.list_parent_indices(queries_by_term).to_numpy()
    order = np.argsort(queries)
    hits = [np.zeros((3, 0), np.int64)]
    for start, end in pairwise(run_offsets(queries[order])):
        query_list_ids = list_ids[order[start:end]]
        ranking = nra.top_documents(shard, query_list_ids, weights[query_list_ids], k)
        hits.append(
            np.stack(
                [
                    np.full(len(ranking.docs), queries[order[start]]),
                    doc_ids[ranking.docs],
                    ranking.scores,
                ]
            )
        )
    return pa.table(list(np.hstack(hits)), names=["query", "doc_id", "score"])
