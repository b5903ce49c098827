from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadlink.llm.decontamination import (
    remove_spans,
    drop_contaminated,
    find_contamination,
)
from leadlink.llm.fm_index import FmIndex, suffix_array
from leadlink.llm.queries import benchmark_hits
from tests.helpers import assert_same_rows, create_df, physical_plan, read_arrow_table
from tests.llm.corpora import documents, with_extra_columns, words_of

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, items):
    return create_df(spark, items, "item_id long, text string")


def brute_force_contamination(rows, items, window):
    for doc_id, text in rows:
        words, hits, matched_ids = words_of(text, WORD_PATTERN), set(), set()
        for item_id, item_words in (
            (item_id, words_of(item_text, WORD_PATTERN)) for item_id, item_text in items
        ):
            width = min(window, len(item_words))
            ngrams = {
                tuple(item_words[i : i + width])
                for i in range(len(item_words) - width + 1)
                if width
            }
            for i in (
                i for i in range(len(words)) if tuple(words[i : i + width]) in ngrams
            ):
                hits.update(range(i, i + width))
                matched_ids.add(str(item_id))
        starts = sorted(i for i in hits if i - 1 not in hits)
        ends = sorted(i + 1 for i in hits if i + 1 not in hits)
        yield doc_id, len(words), len(hits), starts, ends, sorted(matched_ids)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([1, 1, 1, 2, 5, 70_000]), min_size=1, max_size=200),
    st.data(),
)
def test_fm_index_finds_all_occurrences(symbols, data):
    text = [*symbols, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    phrase = data.draw(st.lists(st.sampled_from(symbols), min_size=1, max_size=5))
    index = FmIndex(np.array(symbols))
    (row,), (count,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(row, row + count))) == expected


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 300, "block_bytes": 150, "blocks_per_pass": 2}]
)
def test_hits_match_brute_force_across_shard_and_block_sizes(spark, sizes):
    rng = random.Random(5)

    def random_text(min_words, max_words):
        words = rng.choices(
            ["a", "A", "b", "c", "é", "É", "7"], k=rng.randint(min_words, max_words)
        )
        return "".join(
            word + rng.choice([" ", ", ", "_", "\n", "\0"]) for word in words
        )

    rows = [(i, random_text(0, 60)) for i in range(150)]
    items = [(i, random_text(2, 12)) for i in range(20)]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), window=4, **sizes
    )
    result_df = result_df.select(
        "doc_id", "n_words", "n_hit", "spans.start", "spans.end", "item_ids"
    )
    assert_same_rows(result_df, brute_force_contamination(rows, items, 4))


def test_sample_corpus_hits_match_brute_force(spark, test_data):
    data_dir = str(test_data / "sf0.001")
    rows, items = (
        [
            (row[id_col], row["text"])
            for row in read_arrow_table(data_dir, table_name).to_pylist()
        ]
        for table_name, id_col in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, _, _, item_ids in brute_force_contamination(
            rows, items, 10
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_hits(spark, data_dir), expected)


def test_span_removal_and_filtering_handle_edge_cases(spark):
    filler = "la " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, "..."),
        (None, "Né: RED fox!"),
        (5, "red"),
        (5, "fox"),
    ]
    rows += [(6, filler + "red fox, owl")]
    items = [
        (9, "red fox"),
        (10, "Red-Fox"),
        (10, "red fox"),
        (None, "owl"),
        (11, None),
        (12, ""),
        (13, "?"),
    ]
    docs = with_extra_columns(
        documents(spark, rows).coalesce(1), "spans", "N_HIT", "clean_text"
    )
    result_df = remove_spans(find_contamination(docs, benchmark(spark, items)))
    expected = [
        (1, 0, [], None),
        (2, 0, [], ""),
        (3, 0, [], "..."),
        (None, 2, ["10", "9"], "Né: !"),
        (5, 0, [], "red"),
        (5, 0, [], "fox"),
        (6, 3, ["10", "9"], filler),
    ]
    assert_same_rows(
        result_df.select("doc_id", "n_hit", "item_ids", "clean_text"), expected
    )

    clean_df = drop_contaminated(docs, benchmark(spark, items))
    assert (clean_df.columns, clean_df.count()) == (docs.columns, 5)
    assert physical_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(clean_df)


def test_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).count()
        == 0
    )
    result_df = find_contamination(
        documents(spark, [(1, "a b"), (2, None)]), benchmark(spark, [])
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit"), [(1, 2, 0), (2, 0, 0)]
    )
