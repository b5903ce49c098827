"""Exact counts of all frequent phrases in a corpus, mined level by level (Apriori).

The corpus is tokenized once and materialized as dictionary-encoded shards. For each phrase length, the
candidates are broadcast as double-array tries of bounded size. Each shard is matched against them from
every position, counting the accepting states and recording the hash of the word after each occurrence.
Summed over all shards, these next-word counts give an upper bound on the count of a longer phrase. That
phrase becomes a candidate only if the bound reaches the threshold and both its prefix and its suffix are
frequent, so no frequent phrase is pruned.

In this module a *token* is a word and its language joined by a space, so languages are counted separately.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlink.llm.batches import (
    as_binary,
    as_lists,
    to_byte_buffer,
    coalesce_batches,
    map_batches,
    run_offsets,
    broadcast_with_code,
    count_distinct_values,
    split_batches,
)
from leadlink.llm.double_array import PhraseTrie
from leadlink.llm.word_classes import compress_ints, decompress_ints
from leadlink.llm.words import split_words
from leadlink.operators.ranking import with_running_total
from leadlink.operators.skew import lookup
from leadlink.session import (
    materialize,
    materialize_with_metrics,
    release_materialized,
    get_parallelism,
)

UNKNOWN_LANGUAGE = "und"
BLOCK_BYTES = 1 << 24

# Phrases never span these characters, and words never contain them.
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_WORD_PATTERN = r"[^.,;:!?\x09-\x0D\x20]+"
_IS_BREAK = np.isin(np.arange(256), list(_PHRASE_DELIMITERS))
_IS_IN_WORD = ~np.isin(np.arange(256), list(_PHRASE_DELIMITERS + b" \t"))
# Separates the segments of a shard and terminates the last one. Its token is the empty string.
_DELIMITER_CODE = 0
_SHARD_BYTES = 5 << 20
_REPORT_BYTES = 16 << 20
_REPORTS_PER_PART = 1 << 20
# Partial count key: the high bits hold the candidate's offset in its block; the low bits, this flag and the next word's hash, or zero.
_FOLLOWED, _PLACE_SHIFT = 1 << 32, 33
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PhraseCounts(NamedTuple):
    """``phrases`` has columns ``lang``, ``words`` and ``count``. ``totals`` has the word count ``n`` per ``lang``."""

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame, min_count: int, max_words: int, *, block_bytes: int = BLOCK_BYTES
) -> PhraseCounts:
    """Count, per ``lang``, all phrases of 1 to ``max_words`` words that occur at least ``min_count`` times in ``text``.

    Texts are split into segments on ``.,;:!?`` and line breaks, then into words on spaces and tabs, with
    A-Z lowercased. Phrases never span segments, and overlapping occurrences are all counted.

    Candidates are collected to the driver in blocks of ``block_bytes``, and each block costs one scan of
    the materialized shards. The block size does not affect results; set it as high as driver memory allows.

    A null language becomes ``UNKNOWN_LANGUAGE``. Null and empty texts have no words, long texts are not truncated,
    and duplicate rows are all counted. Other columns are ignored. Empty input produces empty output.
    """
    if min(min_count, max_words, block_bytes) < 1 or block_bytes > 1 << 30:
        raise ValueError(
            "counts and sizes must be positive, and a block cannot exceed a gigabyte"
        )
    texts = docs.select(
        "text", F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    )
    shards = map_batches(
        texts, _encode_shards, "tokens array<string>, counts array<int>, codes binary"
    )
    shards = materialize(
        shards.withColumn("hashes", F.transform("tokens", lambda token: F.hash(token))),
        "shards",
    )
    token_counts = (
        shards.select(F.inline(F.arrays_zip("tokens", "counts")))
        .toDF("token", "n")
        .filter("token != ''")
    )
    token_counts = materialize(
        token_counts.groupBy("token").agg(F.sum("n").alias("bound")), "tokens"
    )
    totals = token_counts.groupBy(_extract_language(F.col("token")).alias("lang")).agg(
        F.sum("bound").alias("n")
    )

    candidates = token_counts.filter(F.col("bound") >= min_count).select(
        F.array("token").alias("tokens"), "bound"
    )
    levels = []
    for n_words in range(1, max_words + 1):
        candidate_blocks, n_blocks, n_occurrences = _assign_blocks(
            candidates, block_bytes
        )
        if not n_blocks:
            levels.append(
                candidate_blocks.select("tokens", F.col("bound").alias("count"))
            )
            break
        n_partitions = max(
            get_parallelism(docs.sparkSession),
            math.ceil(n_occurrences / n_blocks / _REPORTS_PER_PART),
        )
        count_extensions = n_words < max_words
        counts = (
            _count_block(
                shards,
                candidate_blocks,
                block,
                n_partitions,
                min_count,
                count_extensions,
            )
            for block in range(n_blocks)
        )
        counts = lookup(
            reduce(DataFrame.union, counts),
            candidate_blocks.drop("bound"),
            ["block", "place"],
            "inner",
        )
        counts = materialize(counts.drop("block", "place"), "phrases")
        release_materialized(candidate_blocks)
        levels.append(counts.filter(F.isnull("next_hash")).select("tokens", "count"))
        candidates = _extend_phrases(
            counts.filter(F.isnotnull("next_hash")), levels[0], levels[-1]
        )
    release_materialized(shards)

    words = F.transform("tokens", lambda token: F.substring_index(token, " ", 1))
    phrases = reduce(DataFrame.union, levels).select(
        _extract_language(F.col("tokens")[0]), words, "count"
    )
    return PhraseCounts(
        materialize(phrases.toDF("lang", "words", "count"), "phrases"), totals
    )


def _extract_language(token: Column) -> Column:
    return F.substr(token, F.instr(token, " ") + 1)


def _encode_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per shard with its distinct tokens, their counts, and the dictionary-encoded text."""
    for chunk in coalesce_batches(split_batches(batches), _SHARD_BYTES):
        words = split_words(chunk["text"], _WORD_PATTERN)
        languages = chunk["lang"].dictionary_encode()
        language_codes = np.repeat(languages.indices.to_numpy(), np.diff(words.bounds))
        encoded = pa.array(words.codes << 32 | language_codes).dictionary_encode()
        packed_pairs = encoded.dictionary.to_numpy()
        token_parts = words.vocabulary.take(
            packed_pairs >> 32
        ), languages.dictionary.take(packed_pairs & 0xFFFFFFFF)
        tokens = pa.concat_arrays(
            [pa.array([""]), pc.binary_join_element_wise(*token_parts, " ")]
        )
        codes = np.insert(
            encoded.indices.to_numpy() + 1,
            _segment_end_offsets(chunk["text"]),
            _DELIMITER_CODE,
        )
        columns = {"tokens": tokens, "counts": np.bincount(codes).astype(np.int32)}
        list_columns = {
            name: as_lists(values, [0, len(tokens)]) for name, values in columns.items()
        }
        yield pa.record_batch({**list_columns, "codes": [compress_ints(codes)]})


def _segment_end_offsets(texts: pa.Array) -> np.ndarray:
    """Return the word offset at which each segment ends."""
    data, offsets = to_byte_buffer(texts)
    in_word = _IS_IN_WORD.take(data)
    prev_in_word = np.append(False, in_word)
    prev_in_word[offsets] = False
    word_starts = np.flatnonzero(in_word & ~prev_in_word[:-1])
    return count_distinct_values(
        np.searchsorted(
            word_starts, np.append(np.flatnonzero(_IS_BREAK.take(data)), offsets)
        )
    )[0]


def _assign_blocks(
    candidates: DataFrame, block_bytes: int
) -> tuple[DataFrame, int, int]:
    """Return the materialized candidates with ``block`` and ``place``, the block count, and an upper bound on total occurrences."""
    size_bytes = F.octet_length(F.array_join("tokens", "")) + 4 * F.size("tokens") + 8
    start = F.col("end") - size_bytes
    candidate_blocks = with_running_total(
        candidates, [], ["tokens"], size_bytes, "end"
    ).select(
        "tokens",
        "bound",
        F.floor(start / block_bytes).alias("block"),
        (start % block_bytes).cast("int").alias("place"),
    )
    return materialize_with_metrics(
        candidate_blocks, "candidates", F.max("block") + 1, F.sum("bound")
    )


def _count_block(
    shards: DataFrame,
    candidate_blocks: DataFrame,
    block: int,
    n_partitions: int,
    min_count: int,
    count_extensions: bool,
) -> DataFrame:
    """Return the block's counts of at least ``min_count``, per candidate and per (candidate, ``next_hash``) pair."""
    spark = shards.sparkSession
    schema = "key long, count long"
    candidates = (
        candidate_blocks.filter(F.col("block") == block)
        .select("tokens", "place")
        .toArrow()
    )
    if not len(candidates):
        return _unpack_keys(spark.createDataFrame([], schema), block)
    trie_broadcast = broadcast_with_code(
        spark,
        (
            PhraseTrie(candidates["tokens"].combine_chunks()),
            candidates["place"].to_numpy(),
        ),
    )

    def count_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, offsets = trie_broadcast.value
        candidate_keys = offsets.astype(np.int64) << _PLACE_SHIFT
        for shard in (shard for batch in batches for shard in batch.to_struct_array()):
            codes = decompress_ints(shard["codes"].as_py())
            phrase_ids, ends = trie.find(shard["tokens"].values, codes)
            counts = np.bincount(phrase_ids, minlength=len(candidate_keys))
            shard_counts = [(candidate_keys[counts > 0], counts[counts > 0])]
            if count_extensions:
                hashes = shard["hashes"].values.to_numpy().view(np.uint32)
                next_codes = codes[ends]
                shard_counts.append(
                    count_distinct_values(
                        (candidate_keys[phrase_ids] | _FOLLOWED | hashes[next_codes])[
                            next_codes != _DELIMITER_CODE
                        ]
                    )
                )
            yield _partition_counts(
                *map(np.concatenate, zip(*shard_counts, strict=True)), n_partitions
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = counts = np.zeros(0, np.int64)
        for chunk in coalesce_batches(batches, _REPORT_BYTES):
            keys = np.append(keys, to_byte_buffer(chunk["keys"])[0].view("<i8"))
            counts = np.append(counts, to_byte_buffer(chunk["counts"])[0].view("<i4"))
            order = np.argsort(keys)
            run_starts = run_offsets(keys[order])[:-1]
            keys = keys[order[run_starts]]
            counts = np.add.reduceat(counts[order], run_starts)
        yield pa.record_batch(
            {"key": keys[counts >= min_count], "count": counts[counts >= min_count]}
        )

    hash_columns = ["hashes"] if count_extensions else []
    partial_counts = map_batches(
        shards.select("tokens", "codes", *hash_columns),
        count_matches,
        "part long, keys binary, counts binary",
    )
    total_counts = materialize(
        partial_counts.groupBy("part").applyInArrow(merge_counts, schema), "sums"
    )
    trie_broadcast.destroy()
    return _unpack_keys(total_counts, block)


def _partition_counts(
    keys: np.ndarray, counts: np.ndarray, n_partitions: int
) -> pa.RecordBatch:
    """Pack a shard's partial counts into one row per hash partition. Even a hot key is emitted only once per shard."""
    partition_ids = (
        (keys.view(np.uint64) * _HASH_MULTIPLIER >> 32) * np.uint64(n_partitions) >> 32
    ).astype(np.min_scalar_type(n_partitions))
    order = np.argsort(partition_ids, kind="stable")
    offsets = run_offsets(partition_ids[order])
    packed = as_binary(keys[order].astype("<i8"), offsets), as_binary(
        counts[order].astype("<i4"), offsets
    )
    return pa.record_batch(
        [partition_ids[order[offsets[:-1]]].astype(np.int64), *packed],
        names=["part", "keys", "counts"],
    )


def _unpack_keys(counts: DataFrame, block: int) -> DataFrame:
    low_bits = F.shiftright(F.shiftleft("key", 32), 32).cast("int")
    return counts.select(
        F.lit(block).cast("long").alias("block"),
        F.shiftright("key", _PLACE_SHIFT).cast("int").alias("place"),
        F.when(F.col("key").bitwiseAND(_FOLLOWED) != 0, low_bits).alias("next_hash"),
        "count",
    )


def _extend_phrases(
    extension_counts: DataFrame, frequent_words: DataFrame, frequent_phrases: DataFrame
) -> DataFrame:
    """Extend each phrase by every frequent word matching its ``next_hash``, keeping candidates with a frequent suffix."""
    hashed_words = frequent_words.select(
        F.col("tokens").alias("next"), F.hash(F.col("tokens")[0]).alias("next_hash")
    )
    candidates = lookup(extension_counts, hashed_words, ["next_hash"], "inner").select(
        F.concat("tokens", "next").alias("tokens"),
        F.concat(F.slice("tokens", 2, F.size("tokens")), "next").alias("ending"),
        F.col("count").alias("bound"),
    )
    suffixes = frequent_phrases.select(F.col("tokens").alias("ending"))
    return lookup(candidates, suffixes, ["ending"], "left_semi").drop("ending")
