"""A vectorised, lower-casing byte-pair encoding (BPE) tokenizer with end-of-word suffixes.

The vocabulary and merges are loaded from a ``tokenizers`` file. The library itself is only used to normalise and
pre-tokenize segments with characters from U+0300 up, whose character classes depend on its Unicode version.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers, pre_tokenizers

from leadlink.llm.batches import as_lists, sizes_to_offsets, to_byte_buffer, ranges
from leadlink.llm.words import TokenizedTexts, split_words

DEFAULT_WORD_TOKENIZER = "word_bpe_49k.json"

# Pre-tokenization pattern for normalised text: contractions, runs of letters, single digits, or runs of other symbols.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Lower-cased characters below the combining marks (U+0300). NFC normalisation never changes these.
_SIMPLE_CHARACTERS = sorted(set("".join(map(chr, range(0x300))).lower()))
_LETTERS, _NUMBERS = (
    "".join(c for c in _SIMPLE_CHARACTERS if unicodedata.category(c)[0] == category)
    for category in "LN"
)
_SIMPLE_WORD_PATTERN = (
    _WORD_PATTERN.replace(r"\p{L}", _LETTERS)
    .replace(r"\p{N}", _NUMBERS)
    .replace(r"\s", r"\t-\r \x85\xa0")
)
# Bytes that a byte-level vocabulary maps to their own code point. The rest map to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Vectorised merging needs one pass per merge, so longer words are merged individually using a heap.
_SHORT_WORD_BYTES = 48
_NO_MERGE = np.iinfo(np.int32).max


class WordBpe:
    """A BPE tokenizer loaded from a tokenizer file. Unsupported tokenizer configurations are rejected."""

    def __init__(self, path: str | None = None) -> None:
        """Load the tokenizer from ``path``, which defaults to ``DEFAULT_WORD_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_WORD_TOKENIZER))
        config = json.loads(path.read_text("utf-8"))
        if not _is_supported(config):
            raise ValueError(f"{path} is no lower-casing byte-level BPE with word ends")
        model = config["model"]
        vocab = model["vocab"]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )

        spare_code_points = iter(range(0x100, 0x200))
        byte_chars = [
            chr(byte if byte in _PRINTABLE_BYTES else next(spare_code_points))
            for byte in range(256)
        ]
        suffixes = "", model["end_of_word_suffix"]
        self._byte_ids = np.array(
            [[vocab[char + suffix] for char in byte_chars] for suffix in suffixes],
            np.int32,
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] * len(self._tokens) + vocab[right] for left, right in merges],
            np.int64,
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Split each text into normalised words. A special token becomes its own word, marked by a leading space.

        Words never span whitespace, so each distinct segment between ASCII whitespace is only split once.
        """
        segments = split_words(texts, keep_case=True)
        fallback_pattern = "|".join(
            [r"[^\x00-\x{2FF}]", *map(re.escape, self._special)]
        )
        is_simple = ~pc.match_substring_regex(
            segments.vocabulary, fallback_pattern
        ).to_numpy(zero_copy_only=False)
        fallback_words = list(
            map(self._split_piece, segments.vocabulary.filter(~is_simple).to_pylist())
        )
        simple_words = _split_simple_text(segments.vocabulary.filter(is_simple))
        segment_words = interleave(
            is_simple, simple_words, pa.array(fallback_words, simple_words.type)
        )
        words = segment_words.flatten().dictionary_encode()
        return TokenizedTexts(
            words.dictionary,
            *expand_word_ids(segments, as_lists(words.indices, segment_words.offsets)),
        )

    def merge(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word from ``split``. The lowest-ranked pair merges first, leftmost on ties."""
        special_index = pc.index_in(
            words, pa.array([f" {token}" for token in self._special], pa.string())
        )
        is_short = pc.and_(
            special_index.is_null(),
            pc.less_equal(pc.binary_length(words), _SHORT_WORD_BYTES),
        )
        is_short = is_short.to_numpy(zero_copy_only=False)
        fallback_ids = pa.array(
            map(self._merge_one, words.filter(~is_short).to_pylist()),
            pa.list_(pa.int32()),
        )
        return interleave(
            is_short, self._merge_together(words.filter(is_short)), fallback_ids
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each id list to space-separated tokens. Null and unknown ids are skipped; a null list gives ``""``."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        return pc.binary_join(as_lists(tokens, offsets), " ")

    def _split_piece(self, segment: str) -> list[str]:
        special_regex, normalizer, pre_tokenizer = self._library_steps
        words = []
        for i, part in enumerate(special_regex.split(segment)):
            if i % 2:
                words.append(f" {part}")
            else:
                words.extend(
                    word
                    for word, _ in pre_tokenizer.pre_tokenize_str(
                        normalizer.normalize_str(part)
                    )
                )
        return words

    @cached_property
    def _library_steps(self) -> tuple:
        special_pattern = (
            "|".join(map(re.escape, sorted(self._special, key=len, reverse=True)))
            or "(?!)"
        )
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        pre_tokenizer = pre_tokenizers.Split(
            Regex(_WORD_PATTERN), "removed", invert=True
        )
        return re.compile(f"({special_pattern})"), normalizer, pre_tokenizer

    def _ranks(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the merge rank of the symbol pair starting at each position, or ``_NO_MERGE`` if it has none."""
        ranks = self._pairs.get_indexer(
            symbols[positions].astype(np.int64) * len(self._tokens)
            + symbols[positions + 1]
        )
        return np.where(ranks < 0, _NO_MERGE, ranks)

    def _merge_together(self, words: pa.Array) -> pa.Array:
        """Encode words in vectorised passes. Each pass applies every word's best merge and removes finished words."""
        data, offsets = to_byte_buffer(words)
        is_last = np.zeros(len(data), np.uint8)
        is_last[offsets[1:] - 1] = 1
        symbols = self._byte_ids[is_last, data]
        ranks = np.full(len(data), _NO_MERGE)
        pair_starts = np.flatnonzero(1 - is_last)
        ranks[pair_starts] = self._ranks(symbols, pair_starts)
        active = np.arange(len(words))
        sizes = np.diff(offsets)
        finished = [(active[:0], sizes[:0], symbols[:0])]
        while len(active):
            offsets = sizes_to_offsets(sizes)
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best >> 32 < _NO_MERGE
            keep_mask = np.repeat(has_merge, sizes)
            finished.append(
                (active[~has_merge], sizes[~has_merge], symbols[~keep_mask])
            )
            pos = best[has_merge] & 0xFFFFFFFF
            # Write the merged symbol to both positions so it is adjacent to both neighbours. The first is dropped below.
            symbols[pos] = symbols[pos + 1] = self._merged[ranks[pos]]
            changed = np.append(
                pos[pos > offsets[:-1][has_merge]] - 1,
                pos[pos + 2 < offsets[1:][has_merge]] + 1,
            )
            ranks[changed] = self._ranks(symbols, changed)
            keep_mask[pos] = False
            active = active[has_merge]
            sizes = sizes[has_merge] - 1
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
        word_indices, sizes, symbols = map(np.concatenate, zip(*finished, strict=True))
        return as_lists(symbols, sizes_to_offsets(sizes)).take(np.argsort(word_indices))

    @cached_property
    def _rank_of(self) -> dict[tuple[int, int], int]:
        return {
            divmod(pair, len(self._tokens)): rank
            for rank, pair in enumerate(self._pairs.tolist())
        }

    def _merge_one(self, word: str) -> list[int]:
        """Encode one word using a None-terminated linked list of symbols and a min-heap of candidate merges."""
        if word.startswith(" "):
            return [self._special[word[1:]]]
        data = np.frombuffer(word.encode(), np.uint8)
        symbols = [
            *self._byte_ids[0, data[:-1]].tolist(),
            int(self._byte_ids[1, data[-1]]),
            None,
        ]
        prev_pos = list(range(-1, len(data)))
        next_pos = [*range(1, len(data) + 1), -1]
        heap = []

        def get_rank(pos: int) -> int | None:
            return self._rank_of.get((symbols[pos], symbols[next_pos[pos]]))

        def push_candidates(*positions: int) -> None:
            for pos in positions:
                if (rank := get_rank(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))

        push_candidates(*range(len(data)))
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                symbols[pos], symbols[next_pos[pos]] = int(self._merged[rank]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidates(prev_pos[pos], pos)
        return [symbol for symbol in symbols if symbol is not None]


def interleave(is_first: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Interleave two arrays, taking the next value from ``first`` where ``is_first`` is true, else from ``second``."""
    indices = (
        np.where(is_first, np.cumsum(is_first), len(first) + np.cumsum(~is_first)) - 1
    )
    return pa.concat_arrays([first, second]).take(indices)


def expand_word_ids(
    words: TokenizedTexts, ids_per_word: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Given an id list per distinct word, return the concatenated ids of all texts and the per-text offsets."""
    expanded = ids_per_word.take(words.codes)
    return expanded.values.to_numpy(), expanded.offsets.to_numpy()[words.bounds]


def _split_simple_text(segments: pa.Array) -> pa.Array:
    """Split each segment into words with a single regex scan over the newline-terminated segments."""
    data, offsets = to_byte_buffer(segments)
    lines = np.insert(data, offsets[1:], ord("\n")).tobytes().decode().lower()
    matches = pa.array(re.findall(f"\n|{_SIMPLE_WORD_PATTERN}", lines), pa.string())
    is_newline = pc.equal(matches, "\n").to_numpy(zero_copy_only=False)
    return as_lists(
        matches.filter(~is_newline),
        np.append(0, np.flatnonzero(is_newline) - np.arange(len(segments))),
    )


def _is_supported(config: dict) -> bool:
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    return (
        (config["normalizer"] or {}).get("normalizers")
        == [{"type": "NFC"}, collapse_whitespace, {"type": "Lowercase"}]
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0]
        == {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        and not (
            steps[1]["add_prefix_space"]
            or steps[1].get("use_regex", True)
            or config["decoder"]
        )
        and model["type"] == "BPE"
        and bool(model["end_of_word_suffix"])
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
    )
