"""Split batches of texts into words without allocating a Python object per word."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from leadlink.llm.batches import to_byte_buffer

# Word patterns: anything between ASCII whitespace, or a run of ASCII letters, digits and non-ASCII characters.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. Text ``i`` consists of the words ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(
    texts: pa.Array, word: str = WHITESPACE_TOKEN_PATTERN, *, keep_case: bool = False
) -> TokenizedTexts:
    """Split each text into words, lower-casing A-Z unless ``keep_case`` is set. A null text yields no words.

    ``word`` must be a repeated regex character class that matches every non-ASCII character and no ASCII whitespace.
    """
    data, offsets = to_byte_buffer(texts)
    byte_map = bytes(
        byte if re.match(word, chr(byte)) else ord(" ") for byte in range(256)
    )
    normalized = pa.py_buffer(
        data.tobytes().translate(byte_map if keep_case else byte_map.lower())
    )
    trimmed = pc.ascii_trim_whitespace(
        pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), normalized)
    )
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    codes, word_offsets = (
        array.to_numpy().astype(np.int64)
        for array in (encoded.indices, word_lists.offsets)
    )
    return TokenizedTexts(encoded.dictionary.cast(pa.string()), codes, word_offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string that is deterministic across processes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
