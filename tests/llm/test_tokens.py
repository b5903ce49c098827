"""Test encoding, token files and token attribution against full-text output from the tokenizers library."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path
from statistics import mode
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadlink.llm import stream_vbyte, token_files, tokenizing
from leadlink.llm.queries import sentence_token_counts, token_file_digests
from leadlink.llm.token_attribution import (
    LINE_PATTERN,
    SENTENCE_PATTERN,
    attribute_tokens,
    concat_fields,
)
from leadlink.llm.token_files import read_file, read_token_files, write_token_files
from leadlink.llm.tokenizing import DEFAULT_TOKENIZER, Encoder
from leadlink.session import configured
from tests.helpers import assert_same_rows, create_df, to_tuples, read_arrow_table
from tests.llm.corpora import documents, random_words, with_extra_columns

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u2028",
    "\u3000",
    "'s",
    "'",
    "the",
    "7",
    ".",
    "é",
    "日本",
    "😀",
    "\0",
    "<|endoftext|>",
]
edge_case_texts = (
    st.none() | st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
)


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_ids_and_offsets_match_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_PIECES", 100)
    encoder = Encoder(tokenizer_file(name))
    tokenizer = Tokenizer.from_file(tokenizer_file(name))

    @settings(deadline=None, max_examples=300)
    @given(st.lists(edge_case_texts, min_size=1, max_size=6))
    def assert_matches_reference(texts):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False) for text in texts
        ]
        ids, bounds = encoder.encode(pa.array(texts, pa.string()))
        assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == [
            enc.ids for enc in expected
        ]
        shifts = accumulate((len(text or "") for text in texts), initial=0)
        offsets = [
            (start + shift, end + shift)
            for enc, shift in zip(expected, shifts)
            for start, end in enc.offsets
        ]
        assert (
            list(zip(*encoder.character_spans(pa.array(texts, pa.string()))[:2]))
            == offsets
        )

    assert_matches_reference()


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24])
    )
)
def test_stream_vbyte_round_trip(values):
    control, data = stream_vbyte.encode(np.array(values, np.uint32))
    assert stream_vbyte.data_size(control) == len(data)
    assert stream_vbyte.decode(control, data)[: len(values)].tolist() == values


def test_stream_vbyte_layout():
    control, data = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807]))
    assert (control.tolist(), data.tolist()) == ([0b11_10_01_00], list(range(1, 11)))


def test_token_files_contain_all_rows_in_order(spark, tmp_path, library):
    long_text = " ".join(random_words(random.Random(0), 120_000))
    rows = [
        (None, "no id"),
        (-3, ""),
        (1, None),
        (2, "twice"),
        (2, "twice"),
        (4, long_text),
        (5, "<|endoftext|>😀"),
    ]
    docs = with_extra_columns(documents(spark, rows[::-1]), "start", "ids")
    output_dir = str(tmp_path / "odd 100% name")
    write_token_files(docs, output_dir, Encoder(), end_id=2, tokens_per_file=5)

    ids = [[*library(text).ids, 2] for _, text in rows]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, start, len(tokens), tokens)
        for (doc_id, _), start, tokens in zip(rows, starts, ids)
    ]
    assert_same_rows(read_token_files(spark, output_dir), expected)

    largest_file = max(Path(output_dir).glob("*/*.svb"), key=os.path.getsize)
    with largest_file.open("rb") as stream:
        assert os.path.getsize(largest_file) < 1.3 * len(read_file(stream)[1].ids)
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, Encoder(), end_id=2)


def test_interrupted_export_can_restart_with_custom_order(spark, out, monkeypatch):
    rows = [
        (7, "a", 0),
        (None, "b", 1),
        (3, "c", 2),
        (None, None, 3),
        (7, "a", 4),
        (0, "d", 4),
    ]
    docs = create_df(spark, rows, "doc_id long, text string, turn int")
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(token_files, "stored_once", Mock(side_effect=InterruptedError))
        write_token_files(docs.union(docs), out, Encoder(), end_id=2)
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_files(docs, out, Encoder(), end_id=2, order_by="turn")
    assert [
        row.doc_id for row in read_token_files(spark, out).orderBy("start").collect()
    ] == [7, None, 3, None, 0, 7]


def test_empty_corpus_writes_empty_manifest(spark, out):
    write_token_files(documents(spark, []), out, Encoder(), end_id=2)
    assert read_token_files(spark, out).count() == 0


def test_sample_corpus_digests_and_counts_match_reference(spark, medium_dir, library):
    rows = read_arrow_table(medium_dir, "documents").sort_by("doc_id").to_pylist()
    ids = [np.array([*library(row["text"]).ids, 2], "<u4") for row in rows]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row["doc_id"], start, len(tokens), zlib.crc32(tokens))
        for row, start, tokens in zip(rows, starts, ids)
    ]
    assert_same_rows(token_file_digests(spark, medium_dir), expected)

    totals_df = (
        sentence_token_counts(spark, medium_dir)
        .groupBy("doc_id", "doc_tokens")
        .sum("n_tokens")
    )
    assert_same_rows(
        totals_df, [(doc_id, size - 1, size - 1) for doc_id, _, size, _ in expected]
    )


def allocate(offsets, sections, rule) -> list[float]:
    token_counts = [0.0] * len(sections)
    for token_start, token_end in offsets:
        overlaps = {
            i: min(token_end, end) - max(token_start, start)
            for i, (start, end) in enumerate(sections)
        }
        if matches := {i: overlap for i, overlap in overlaps.items() if overlap > 0}:
            selected = {
                "first": min(matches),
                "last": max(matches),
                "majority": max(matches, key=matches.get),
            }.get(rule)
            for i, overlap in matches.items():
                token_counts[i] += (
                    overlap / sum(matches.values())
                    if rule == "proportional"
                    else i == selected
                )
    return token_counts


@pytest.mark.parametrize("rule", ["majority", "first", "last", "proportional"])
def test_attribution_matches_brute_force(spark, library, rule):
    rng, rows = random.Random(2), []
    for _ in range(80):
        text = "".join(
            rng.choices(
                [" international", " of", *EDGE_CASE_FRAGMENTS], k=rng.randint(0, 25)
            )
        )
        bounds = sorted(rng.choices(range(len(text) + 1), k=rng.randint(0, 14)))
        rows.append(
            (
                text,
                [
                    {"start": start, "end": end}
                    for start, end in pairwise(bounds)
                    if rng.random() < 0.8
                ],
            )
        )
    docs = create_df(
        spark,
        rows,
        "text string, given array<struct<name: string, start: int, end: int>>",
    )
    for row in attribute_tokens(docs, Encoder(), F.col("given"), rule).collect():
        offsets = library(row.text).offsets
        sections = [(section.start, section.end) for section in row.given]
        expected = allocate(offsets, sections, rule)
        assert [section.tokens for section in row.sections] == pytest.approx(expected)
        assert (row.n_tokens, row.n_unattributed) == (
            len(offsets),
            len(offsets) - round(sum(expected)),
        )


def test_sample_corpus_sentence_token_counts_match_reference(spark, test_data, library):
    data_dir = str(test_data / "sf0.001")
    expected = []
    for row in read_arrow_table(data_dir, "documents").to_pylist():
        sentences = [
            sentence.span()
            for sentence in re.finditer(SENTENCE_PATTERN, row["text"] or "")
        ]
        char_to_sentence = [
            i for i, (start, end) in enumerate(sentences) for _ in range(start, end)
        ]
        token_counts = Counter(
            mode(char_to_sentence[start:end])
            for start, end in library(row["text"]).offsets
        )
        expected += [
            (row["doc_id"], i, *span, token_counts[i])
            for i, span in enumerate(sentences)
        ]
    result_df = sentence_token_counts(spark, data_dir).filter("sentence IS NOT NULL")
    assert_same_rows(
        result_df.select("doc_id", "sentence", "char_start", "char_end", "n_tokens"),
        expected,
    )


def test_attributes_tokens_that_span_field_separator(spark):
    docs = create_df(
        spark, [("Hello", "world again"), (None, "a")], "title string, text string"
    )
    fields = ["title", "text"]
    result_df = attribute_tokens(
        concat_fields(docs, fields, " "), Encoder(), F.col("sections")
    )
    expected = [
        ("Hello world again", fields, [1.0, 2.0], [0, 1]),
        (" a", fields, [0.0, 1.0], [0, 1]),
    ]
    assert (
        to_tuples(
            result_df.select(
                "text", "sections.name", "sections.tokens", "sections.n_crossing"
            )
        )
        == expected
    )


def test_attribution_handles_edge_case_sections_and_rows(spark):
    sections = [
        {"name": "b", "start": 3, "end": 99},
        None,
        {"name": "a", "start": -4, "end": 7},
    ]
    rows = [
        ("one two three", sections),
        ("one", None),
        (None, sections[:1]),
        ("", []),
        ("", []),
    ]
    docs = create_df(
        spark,
        rows,
        "text string, given array<struct<name: string, start: int, end: int>>",
    ).coalesce(1)
    result_df = attribute_tokens(
        with_extra_columns(docs, "n_tokens", "sections"), Encoder(), F.col("given")
    )
    expected = [
        (3, 0, ["a", None, "b"], [2.0, 0.0, 1.0]),
        (1, 1, [], []),
        (0, 0, ["b"], [0.0]),
        *[(0, 0, [], [])] * 2,
    ]
    assert (
        to_tuples(
            result_df.select(
                "n_tokens", "n_unattributed", "sections.name", "sections.tokens"
            )
        )
        == expected
    )

    (long_row,) = attribute_tokens(
        documents(spark, [(None, "one two\n" * 50_000)]), Encoder(), LINE_PATTERN
    ).collect()
    assert (
        len(long_row.sections),
        {section.tokens for section in long_row.sections},
    ) == (50_000, {3.0})
    assert attribute_tokens(documents(spark, []), Encoder(), LINE_PATTERN).count() == 0
    assert (
        attribute_tokens(documents(spark, [(1, None)]), Encoder(), LINE_PATTERN)
        .first()
        .sections
        == []
    )


def test_sentence_pattern_covers_full_text():
    assert re.findall(SENTENCE_PATTERN, "Is 3.5 ok?! Yes.\n\nline\nend.") == [
        "Is 3.5 ok?! ",
        "Yes.\n\n",
        "line\n",
        "end.",
    ]
