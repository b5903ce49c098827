"""Detect and remove benchmark passages in training documents.

Each task splits its documents into shards and builds a word-level FM-index per shard. Benchmark
phrases are matched by backward search, and overlapping occurrences are merged into removal spans.
The corpus is read once and never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlink.llm.batches import (
    with_arrow_columns,
    as_lists,
    sizes_to_offsets,
    columns_except,
    parent_indices,
    ranges,
    broadcast_with_code,
    count_distinct_values,
)
from leadlink.llm.fm_index import FmIndex
from leadlink.llm.words import ALPHANUMERIC_TOKEN_PATTERN, TokenizedTexts, split_words
from leadlink.operators.ranking import with_running_total
from leadlink.session import materialize, materialize_with_metrics, release_materialized

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, spans {_SPANS_TYPE}, item_ids array<string>"
)
_SEPARATOR, _FIRST_WORD = 1, 2


class _Phrases(NamedTuple):
    """Benchmark phrases. Phrase ``i`` is ``words.codes[starts[i]:ends[i]]``, from item ``item_ids[items[i]]``."""

    words: TokenizedTexts
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    shard_bytes: int = 1 << 20,
    block_bytes: int = 8 << 20,
    blocks_per_pass: int = 4,
) -> DataFrame:
    """Add or replace the ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` columns of ``docs``.

    A phrase is ``window`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or the
    whole item if it is shorter. Matching ignores ASCII case and punctuation. ``n_hit`` counts the
    words covered by any match. ``spans`` holds the maximal runs of matched words as zero-based,
    end-exclusive word offsets. ``item_ids`` holds the distinct matched items, sorted as strings.

    The benchmark is broadcast in blocks of at most ``block_bytes`` plus one item. Each shard's index
    is built once per ``blocks_per_pass`` blocks. The shard, block and pass sizes do not affect the result.

    Null and empty texts have no words, and long texts are not truncated. Items with a null id still
    match but are omitted from ``item_ids``. Each row's result depends only on its text, so duplicate
    rows and null ids need no special handling. An empty benchmark matches nothing, and empty
    ``docs`` gives an empty result.
    """
    empty_match_columns = F.array().cast(_SPANS_TYPE).alias("spans"), F.array().cast(
        "array<string>"
    ).alias("item_ids")
    result_df = docs.select(
        *columns_except(docs, ["spans", "item_ids"]), *empty_match_columns
    )
    materialized_dfs = []
    blocks = (
        broadcast_with_code(docs.sparkSession, _extract_phrases(items, window))
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    for pass_index, pass_blocks in enumerate(
        iter(lambda: list(islice(blocks, blocks_per_pass)), [])
    ):
        if pass_index:
            result_df = materialize(result_df, "contamination")
            release_materialized(*materialized_dfs)
            materialized_dfs = [result_df]
        search = partial(_search_shard, pass_blocks)
        result_df = with_arrow_columns(
            result_df,
            search,
            _CONTAMINATION_SCHEMA,
            "text",
            "spans",
            "item_ids",
            max_bytes=shard_bytes,
        )
    return result_df


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_contamination`` finds no match."""
    contamination_df = find_contamination(
        docs.select("text", F.struct("*").alias("row")), benchmark, **options
    )
    return contamination_df.filter("n_hit = 0").select("row.*")


def remove_spans(contamination_df: DataFrame) -> DataFrame:
    """Add ``clean_text``, the text with its spans removed, to the output of ``find_contamination``. Nulls are preserved."""

    def strip_spans(text: str | None, spans: list[dict]) -> str | None:
        if not spans:
            return text
        word_offsets = [
            word.span() for word in re.finditer(ALPHANUMERIC_TOKEN_PATTERN, text)
        ]
        boundaries = [
            0,
            *(
                offset
                for span in spans
                for offset in (
                    word_offsets[span["start"]][0],
                    word_offsets[span["end"] - 1][1],
                )
            ),
            len(text),
        ]
        return "".join(
            text[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        )

    def clean_batch(texts: pa.Array, spans: pa.Array) -> dict:
        return {
            "clean_text": list(map(strip_spans, texts.to_pylist(), spans.to_pylist()))
        }

    return with_arrow_columns(
        contamination_df, clean_batch, "clean_text string", "text", "spans"
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items_df = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        F.col("text") != ""
    )
    item_bytes = F.octet_length(F.concat_ws("", "item_id", "text"))
    items_df, total_bytes = materialize_with_metrics(
        items_df, "items", F.sum(item_bytes)
    )
    if (total_bytes or 0) <= block_bytes:
        yield items_df.toArrow()
        return
    items_df = materialize(
        with_running_total(items_df, [], ["item_id"], item_bytes, "up_to"), "items"
    )
    for start in range(0, total_bytes, block_bytes):
        yield items_df.filter(
            F.col("up_to").between(start + 1, start + block_bytes)
        ).toArrow()


def _extract_phrases(items: pa.Table, window: int) -> _Phrases:
    words = split_words(items["text"].combine_chunks(), ALPHANUMERIC_TOKEN_PATTERN)
    word_counts = np.diff(words.bounds)
    phrase_lengths = np.minimum(word_counts, window)
    phrase_counts = np.where(word_counts > 0, word_counts - phrase_lengths + 1, 0)
    starts = ranges(words.bounds[:-1], phrase_counts)
    item_indices = parent_indices(sizes_to_offsets(phrase_counts))
    return _Phrases(
        words,
        starts,
        starts + phrase_lengths[item_indices],
        item_indices,
        items["item_id"].combine_chunks(),
    )


def _search_shard(
    blocks: list[Broadcast],
    texts: pa.Array,
    known_spans: pa.Array,
    known_items: pa.Array,
) -> dict:
    words = split_words(texts, ALPHANUMERIC_TOKEN_PATTERN)
    index = FmIndex(np.insert(words.codes + _FIRST_WORD, words.bounds[1:], _SEPARATOR))
    flat_spans = known_spans.flatten()
    doc_offsets = words.bounds[pc.list_parent_indices(known_spans).to_numpy()]
    intervals = [
        [doc_offsets + flat_spans.field(name).to_numpy() for name in ("start", "end")]
    ]
    item_ids = [set(ids) for ids in known_items.to_pylist()]
    for phrases in (block.value for block in blocks):
        starts, ends, matched_docs, matched_items = _find_occurrences(
            index, words, phrases
        )
        intervals.append([starts, ends])
        for doc_index, item_id in zip(
            matched_docs.tolist(),
            phrases.item_ids.take(matched_items).to_pylist(),
            strict=True,
        ):
            item_ids[doc_index].add(item_id)

    doc_indices, starts, ends = _merged(*np.hstack(intervals), words.bounds)
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return {
        "n_words": np.diff(words.bounds),
        "n_hit": np.bincount(doc_indices, ends - starts, len(texts)).astype(np.int64),
        "spans": as_lists(
            spans, sizes_to_offsets(np.bincount(doc_indices, minlength=len(texts)))
        ),
        "item_ids": [sorted(ids - {None}) for ids in item_ids],
    }


def _find_occurrences(
    index: FmIndex, words: TokenizedTexts, phrases: _Phrases
) -> tuple[np.ndarray, ...]:
    """Return each occurrence's start and end word offsets in the shard, then the distinct (document, item) pairs."""
    codes = (
        pc.index_in(phrases.words.vocabulary, words.vocabulary)
        .fill_null(-1)
        .to_numpy()[phrases.words.codes]
    )
    oov_prefix_counts = sizes_to_offsets(codes < 0)
    candidates = np.flatnonzero(
        oov_prefix_counts[phrases.starts] == oov_prefix_counts[phrases.ends]
    )
    rows, counts = index.search(
        codes + _FIRST_WORD, phrases.starts[candidates], phrases.ends[candidates]
    )

    # Items often share a phrase, so deduplicate the matches to locate each phrase only once.
    matches = np.column_stack(
        [rows, counts, (phrases.ends - phrases.starts)[candidates]]
    )[counts > 0]
    item_indices = phrases.items[candidates][counts > 0]
    distinct_matches, inverse = np.unique(matches, axis=0, return_inverse=True)
    rows, counts, phrase_lengths = distinct_matches.T
    positions = index.locate(ranges(rows, counts))
    phrase_indices = parent_indices(sizes_to_offsets(counts))
    n_docs = len(words.bounds) - 1
    doc_indices = (
        np.searchsorted(words.bounds + np.arange(n_docs + 1), positions, side="right")
        - 1
    )

    posting_phrases, posting_docs = np.divmod(
        count_distinct_values(phrase_indices * n_docs + doc_indices)[0], n_docs
    )
    doc_freqs = np.bincount(posting_phrases)
    pair_keys = (
        np.repeat(item_indices, doc_freqs[inverse]) * n_docs
        + posting_docs[ranges(sizes_to_offsets(doc_freqs)[inverse], doc_freqs[inverse])]
    )
    matched_items, matched_docs = np.divmod(count_distinct_values(pair_keys)[0], n_docs)
    return (
        positions - doc_indices,
        positions - doc_indices + phrase_lengths[phrase_indices],
        matched_docs,
        matched_items,
    )


def _merged(
    starts: np.ndarray, ends: np.ndarray, doc_bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent intervals per document. Return document indices and document-relative starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    doc_indices = np.searchsorted(doc_bounds, starts, side="right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    doc_indices = doc_indices[is_boundary[:-1]]
    return (
        doc_indices,
        starts[is_boundary[:-1]] - doc_bounds[doc_indices],
        ends[is_boundary[1:]] - doc_bounds[doc_indices],
    )
