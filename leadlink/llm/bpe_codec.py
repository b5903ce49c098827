"""Word-level BPE encoding and decoding, backed by a precompiled lexicon of the corpus's frequent words.

Words are counted across the whole corpus. The most frequent are BPE-encoded once and compiled into a
minimal finite-state transducer, whose file Spark distributes to every executor, including replacements
for lost ones. Tasks memory-map the file, look up each distinct word, and run BPE merges only on misses.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame

from leadlink.llm.batches import (
    CHUNK_BYTES,
    with_arrow_columns,
    as_lists,
    broadcast_with_code,
)
from leadlink.llm.transducer import Transducer, compile_transducer
from leadlink.llm.word_bpe import WordBpe, expand_word_ids, interleave
from leadlink.llm.word_counts import get_most_frequent_words, count_words
from leadlink.session import release_materialized, create_scratch_dir
from leadlink.sources import files


class Codec(NamedTuple):
    """A broadcast tokenizer and the ``SparkFiles`` name of its lexicon, valid for the lifetime of the session."""

    tokenizer: Broadcast
    lexicon_file: str


def compile_codec(
    docs: DataFrame, tokenizer: WordBpe, *, lexicon_words: int = 1 << 17
) -> Codec:
    """Compile a lexicon of the ``lexicon_words`` most frequent words in ``text``, breaking ties by code point.

    The lexicon is only a cache: token ids are the same regardless of its contents, even if it is empty.
    """
    spark = docs.sparkSession
    tokenizer_bc = broadcast_with_code(docs.sparkSession, tokenizer)
    word_counts = count_words(docs, lambda texts: tokenizer_bc.value.split(texts))
    frequent_words = get_most_frequent_words(word_counts, lexicon_words)[
        "word"
    ].combine_chunks()
    release_materialized(word_counts)
    file_name = f"lexicon-{uuid.uuid4().hex}.arrow"
    path = files.qualify_path(spark, f"{create_scratch_dir(spark)}/{file_name}")
    files.write_bytes(
        spark, path, compile_transducer(frequent_words, tokenizer.merge(frequent_words))
    )
    spark.sparkContext.addFile(path)
    return Codec(tokenizer_bc, file_name)


def encode_texts(docs: DataFrame, codec: Codec) -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of ``text``, matching the tokenizer library's output.

    No truncation, padding or extra tokens are applied, and special tokens in the text map to their ids.
    Texts and words may be of any length. Null, empty and blank texts yield no ids. Rows are encoded
    independently, so duplicates and null ids need no special handling. Empty input yields an empty result.
    """
    tokenizer_bc, lexicon_file = codec

    def encode(texts: pa.Array) -> dict:
        words = tokenizer_bc.value.split(texts)
        is_cached, cached_ids = Transducer(SparkFiles.get(lexicon_file)).look_up(
            words.vocabulary
        )
        uncached_ids = tokenizer_bc.value.merge(words.vocabulary.filter(~is_cached))
        return {
            "ids": as_lists(
                *expand_word_ids(words, interleave(is_cached, cached_ids, uncached_ids))
            )
        }

    return with_arrow_columns(docs, encode, "ids array<int>", "text")


def decode_ids(df: DataFrame, codec: Codec) -> DataFrame:
    """Add or replace the ``decoded`` column with the text for ``ids``, matching the tokenizer library's output.

    Tokens, including special tokens, are joined with spaces. Null and unknown ids are skipped, and
    a null or empty list decodes to an empty string.
    """
    tokenizer_bc = codec.tokenizer

    def decode(ids: pa.Array) -> dict:
        return {"decoded": tokenizer_bc.value.decode(ids)}

    return with_arrow_columns(
        df, decode, "decoded string", "ids", max_bytes=CHUNK_BYTES // 4
    )
