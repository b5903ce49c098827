"""Count word frequencies in a corpus and select a bounded number of the most frequent words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlink.llm.batches import map_batches, split_batches
from leadlink.llm.words import TokenizedTexts
from leadlink.session import materialize

MAX_VOCAB_WORD_BYTES = 64


def count_words(
    docs: DataFrame, tokenize: Callable[[pa.Array], TokenizedTexts]
) -> DataFrame:
    """Tokenize the ``text`` column and return a materialized DataFrame of each ``word`` and its count ``n``."""

    def count_per_chunk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            words = tokenize(chunk["text"])
            yield pa.record_batch(
                {"word": words.vocabulary, "n": np.bincount(words.codes)}
            )

    partial_counts = map_batches(
        docs.select("text"), count_per_chunk, "word string, n long"
    )
    return materialize(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "word_counts"
    )


def get_most_frequent_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` short words by descending count. A count cutoff is applied first to merge fewer rows."""
    short_words = word_counts.filter(F.octet_length("word") <= MAX_VOCAB_WORD_BYTES)
    # Safe to collect: a corpus of N tokens has fewer than sqrt(2 * N) distinct counts.
    histogram = (
        short_words.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    )
    cutoffs = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) >= limit
    ]
    top_words = (
        short_words.filter(F.col("n") >= int(cutoffs.max(initial=0)))
        .orderBy(F.desc("n"), "word")
        .limit(limit)
    )
    return top_words.toArrow().sort_by([("n", "descending"), ("word", "ascending")])
