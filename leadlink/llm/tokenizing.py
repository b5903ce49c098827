"""Batch tokenization of whole texts using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from leadlink.llm.batches import (
    as_binary,
    as_lists,
    sizes_to_offsets,
    to_byte_buffer,
    ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_REMEMBERED_PIECES = 2_000_000
_PIECES_PER_TEXT = 128
_TEXTS_PER_CALL = 16
_PIECES_PER_GATHER = 16_384
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_IN_WIDE_SPACE = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# The characters a byte-level vocabulary uses for the UTF-8 continuation bytes 0x80 to 0xBF.
_CONTINUATION = re.compile("[\xa1-\xbf\u0122-\u0143]")


class Tokens(NamedTuple):
    """Flattened token ids. The tokens of text ``i`` are ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray


class Encoder:
    """Produces the same ids as the library for each whole text, without truncation, padding or added special tokens.

    A byte-level BPE never merges across a word boundary, so the piece of text between two boundaries
    always encodes to the same ids. Each distinct piece is encoded once and cached.
    Other tokenizer types encode each text directly.
    """

    def __init__(
        self, path: str | None = None, *, special_tokens_as_text: bool = False
    ) -> None:
        """``path`` defaults to ``DEFAULT_TOKENIZER`` in the directory set by the TOKENIZER_DIR environment variable."""
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        self._special_tokens_as_text = special_tokens_as_text
        self._token_bytes = _token_bytes(json.loads(self._definition))
        self._pieces = pa.array([], pa.binary())
        self._piece_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> Tokens:
        """Tokenize each text. Null texts have no tokens."""
        if self._token_bytes is None:
            ids = [encoding.ids for encoding in self._encode_whole(texts)]
            return Tokens(
                np.fromiter(chain.from_iterable(ids), np.uint32),
                sizes_to_offsets(list(map(len, ids))),
            )
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = as_binary(data, piece_offsets).dictionary_encode()
        encoded = self._ids_of(pieces.dictionary)
        codes = pieces.indices.to_numpy()
        encoded_ids = encoded.values.to_numpy()
        encoded_offsets = encoded.offsets.to_numpy()
        sizes = np.diff(encoded_offsets)
        # Gather in small chunks so the indices stay in the CPU cache.
        chunks = np.array_split(codes, len(codes) // _PIECES_PER_GATHER + 1)
        ids = np.concatenate(
            [
                encoded_ids[ranges(encoded_offsets[chunk], sizes[chunk])]
                for chunk in chunks
            ]
        )
        return Tokens(
            ids,
            sizes_to_offsets(sizes[codes])[
                np.searchsorted(piece_offsets, text_offsets)
            ],
        )

    def character_spans(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token starts and ends, in characters from the start of the first text, and per-text token offsets."""
        if self._token_bytes is None:
            spans = [encoding.offsets for encoding in self._encode_whole(texts)]
            sizes = list(map(len, spans))
            text_starts = sizes_to_offsets(
                pc.utf8_length(texts).fill_null(0).to_numpy()
            )[:-1]
            starts, ends = (
                np.array(list(chain.from_iterable(spans)), np.int64).reshape(-1, 2).T
            )
            shifts = np.repeat(text_starts, sizes)
            return (
                starts + shifts,
                np.maximum(ends, starts + 1) + shifts,
                sizes_to_offsets(sizes),
            )
        (ids, offsets), (chars_started, chars_spanned) = (
            self.encode(texts),
            self._token_characters,
        )
        ends = np.cumsum(chars_started[ids], dtype=np.int32)
        return ends - chars_spanned[ids], ends, offsets

    @cached_property
    def _token_characters(self) -> np.ndarray:
        """For each byte-level BPE id, the number of characters that start in the token and the number it overlaps."""
        char_counts = np.zeros((2, len(self._token_bytes)), np.int32)
        for token, token_id in self._tokenizer.get_vocab(
            with_added_tokens=False
        ).items():
            chars_started = len(token) - len(_CONTINUATION.findall(token))
            char_counts[:, token_id] = chars_started, chars_started + bool(
                _CONTINUATION.match(token)
            )
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            char_counts[:, token_id] = len(added_token.content)
        return char_counts

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_tokens_as_text
        return tokenizer

    def _encode_whole(self, texts: pa.Array):
        return (
            self._tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return a list of token ids for each of the distinct ``pieces``, encoding and caching any cache misses."""
        if len(self._pieces) > _REMEMBERED_PIECES:
            # Evict the newer half of the cache, since frequent pieces tend to be seen first.
            half = _REMEMBERED_PIECES // 2
            self._pieces, self._piece_ids = self._pieces[:half], self._piece_ids[:half]
        input_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        new_pieces = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(new_pieces)
        )
        self._piece_ids = pa.concat_arrays(
            [self._piece_ids, self._encode_pieces(new_pieces)]
        )
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        return self._piece_ids.take(cache_indices)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces that meet at a word boundary as one text, then split the ids back out by byte offset."""
        data, offsets = to_byte_buffer(pieces)
        is_break = ~_find_word_boundaries(data)[offsets]
        is_break[::_PIECES_PER_TEXT] = True
        texts = as_binary(data, offsets[is_break]).cast(pa.string()).to_pylist()
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return as_lists(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a space or newline follows a character known not to be whitespace."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[1:-1] & (data[:-1] >= 0x80)) + 1
    is_boundary[after_multibyte] = ~np.isin(data[after_multibyte - 2], _IN_WIDE_SPACE)
    return is_boundary


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return the byte length of each token id for a plain byte-level BPE, or None for any other tokenizer."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type"), definition["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], np.int32
    )
