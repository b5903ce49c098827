from __future__ import annotations

import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leadlink.llm.batches import as_lists
from leadlink.llm.bpe_codec import compile_codec, decode_ids, encode_texts
from leadlink.llm.queries import bpe_digests
from leadlink.llm.tokenizing import DEFAULT_TOKENIZER
from leadlink.llm.transducer import Transducer, compile_transducer
from leadlink.llm.word_bpe import DEFAULT_WORD_TOKENIZER, WordBpe, expand_word_ids
from tests.helpers import assert_same_rows, create_df, read_arrow_table
from tests.llm.corpora import documents, random_words, with_extra_columns

# Synthetic edge cases for lowercasing, Unicode normalization and whitespace handling.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's ''s 'LL x'rea !'t",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|>́",
    "J̌ ǰ é ́",
    "İstanbul ΟΔΟΣ ǅ ẞ",
    "a\x1cb\x85c\xa0d e​f\0",
    "2024 ²½ 中文 😀👍🏽 한글",
    "a" * 47,
    "a" * 48,
    "a" * 49,
    "ha" * 30_000,
    "!" * 5_001,
]


@pytest.fixture(scope="module")
def tokenizer():
    return WordBpe()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_WORD_TOKENIZER))
    )


def encode_with_library(library, texts) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in library.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def encode_with_merges(tokenizer, texts) -> list[list[int]]:
    words = tokenizer.split(pa.array(texts, pa.string()))
    return as_lists(
        *expand_word_ids(words, tokenizer.merge(words.vocabulary))
    ).to_pylist()


def build_transducer(entries: dict, output_dir: Path) -> Transducer:
    words = pa.array(entries, pa.string())
    ids = pa.array(entries.values(), pa.list_(pa.int32()))
    (output_dir / "lexicon").write_bytes(compile_transducer(words, ids))
    return Transducer(str(output_dir / "lexicon"))


def test_encoding_matches_reference_tokenizer_across_code_points(tokenizer, library):
    texts = EDGE_CASE_TEXTS + [
        f"{c} A{c}b 1{c}{c}.{c}'s" for c in map(chr, range(0x3100))
    ]
    assert encode_with_merges(tokenizer, texts) == encode_with_library(library, texts)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text() | st.text("aeIlrstv' .1é́", max_size=120), max_size=6))
def test_encoding_matches_reference_tokenizer_on_arbitrary_text(
    tokenizer, library, texts
):
    assert encode_with_merges(tokenizer, texts) == encode_with_library(library, texts)


def test_transducer_accepts_exactly_the_lexicon_words(tmp_path):
    rng = random.Random(1)
    entries = {
        word: rng.choices(range(3), k=rng.randint(0, 4))
        for word in random_words(rng, 2_000)
    }
    query_words = ["", "k", *random_words(rng, 3_000), *entries]
    is_accepted, ids = build_transducer(entries, tmp_path).look_up(
        pa.array(query_words)
    )
    assert list(is_accepted) == [word in entries for word in query_words]
    assert ids.to_pylist() == [entries[word] for word in query_words if word in entries]


def test_transducer_has_minimal_state_count(tmp_path):
    stems = ("walk", "talk", "stalk", "wall")
    suffixes = ("", "s", "ed", "ing")
    entries = {
        stem + suffix: [i, 10 + j]
        for i, stem in enumerate(stems)
        for j, suffix in enumerate(suffixes)
    }

    def get_residual(prefix: str) -> frozenset:
        continuations = {
            word[len(prefix) :]: ids
            for word, ids in entries.items()
            if word.startswith(prefix)
        }
        n_emitted = len(os.path.commonprefix(list(continuations.values())))
        return frozenset(
            (suffix, tuple(ids[n_emitted:])) for suffix, ids in continuations.items()
        )

    prefixes = {word[:length] for word in entries for length in range(len(word) + 1)}
    assert (
        build_transducer(entries, tmp_path).n_states - 1
        == len(set(map(get_residual, prefixes)))
        < len(prefixes) / 2
    )


@pytest.mark.parametrize("lexicon_words", [0, 40, 100_000])
def test_token_ids_are_independent_of_lexicon_size(
    spark, tokenizer, library, lexicon_words
):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
        " ".join(random_words(rng, 400_000)),
    ]
    docs_df = with_extra_columns(
        documents(spark, [(None, text) for text in texts]),
        "ids",
        "decoded",
        "word",
        "n",
    )
    codec = compile_codec(docs_df, tokenizer, lexicon_words=lexicon_words)
    rows = decode_ids(encode_texts(docs_df, codec), codec).collect()
    expected = [
        (ids, library.decode(ids, skip_special_tokens=False), "x")
        for ids in encode_with_library(library, texts)
    ]
    assert [(row.ids, row.decoded, row.word) for row in rows] == expected


def test_codec_handles_invalid_ids_and_empty_input(spark, tokenizer):
    empty_df = documents(spark, [])
    codec = compile_codec(empty_df, tokenizer)
    assert decode_ids(encode_texts(empty_df, codec), codec).collect() == []
    ids_df = create_df(
        spark, [(None,), ([],), ([0, None, -1, 1 << 30, 49407],)], "ids array<int>"
    )
    assert [row.decoded for row in decode_ids(ids_df, codec).collect()] == [
        "",
        "",
        "! <|endoftext|>",
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        WordBpe(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)))


def test_sample_corpus_digests_match_reference_tokenizer(spark, medium_dir, library):
    def sha256_hex(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    docs = read_arrow_table(medium_dir, "documents").to_pydict()
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(library.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in zip(
            docs["doc_id"], encode_with_library(library, docs["text"]), strict=True
        )
    ]
    assert_same_rows(bpe_digests(spark, medium_dir), expected)
