"""Restore words obfuscated by leetspeak, inserted spacing or repeated characters.

This is a noisy-channel decoder. The channel model assigns each observed character its candidate
replacements and their costs, forming a lattice. The language model is a character 4-gram model
trained on the corpus itself. Viterbi decoding selects the lowest-cost path.

Any run of whitespace and filler characters may have been inserted inside a word. All such gaps are
scored in one vectorized pass, and the lattice is split at those the model would not remove. Words
with only one candidate decoding are left unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlink.llm.batches import (
    with_arrow_columns,
    sizes_to_offsets,
    map_batches,
    parent_indices,
    ranges,
    run_offsets,
    broadcast_with_code,
    split_batches,
)

# Maps each homoglyph to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "€": "e",
    "*": "aeiou",
}
# Non-whitespace characters inserted between the letters of a word. The last four are invisible.
FILLER_CHARACTERS = ".,-_*~/\u00ad\u200b\u200c\u200d"

# Channel costs, as negative log probabilities (natural log).
_LOOKALIKE_COST = 1.0
_FILLER_COST = 1.5
_DOUBLING_COST = 3.0
_STRETCH_COST = 0.3
# Whitespace next to a multi-letter token is almost always a real word boundary.
_SPLIT_COST = 3.5
# The model treats symbols as zero-cost gaps, so a word with no letters would always decode to itself.
# In such words, keeping a symbol costs as much as decoding it to a random letter.
_BARE_SYMBOL_COST = 4.5
_AMOUNT_PATTERN = re.compile(r"[$€+]?\d[\d .-]*[$€+]?")
_BACKOFF_WEIGHT = 8.0
_REMEMBERED_SPANS = 200_000
_REMEMBERED_LENGTH = 64
_CHARACTERS_PER_BATCH = 1 << 15
# Output code of a deletion (epsilon) arc. It lies outside the Unicode range.
_EPSILON_CODE = 0x110000

# Model alphabet: the word gap, a-z, one id for all digits, and four hash buckets for all other letters.
_GAP = 0
_DIGIT = 27
_OTHER_LETTERS = 28
_N_SYMBOLS = 32
_NGRAM_ORDER = 4
_N_CONTEXTS = _N_SYMBOLS ** (_NGRAM_ORDER - 1)
# Character class flags. Glyphs are letters or homoglyphs, symbols are non-digit homoglyphs, and words never cross a barrier.
_LETTER, _LOOKALIKE, _SYMBOL, _BLANK, _BARRIER, _REPEAT = (
    np.uint8(1 << bit) for bit in range(6)
)


def _symbol_id(character: str) -> int:
    if not character.isalpha():
        return _DIGIT if character.isdigit() else _GAP
    lower_code = ord(character.lower()[0])
    return (
        lower_code - ord("a") + 1
        if lower_code < 128
        else _OTHER_LETTERS + lower_code % 4
    )


def _classify_character(character: str) -> int:
    if character in HOMOGLYPHS:
        return _LOOKALIKE if character.isdigit() else _LOOKALIKE | _SYMBOL
    if character.isspace():
        return _BLANK
    return (
        _LETTER
        if character.isalpha()
        else 0 if character in FILLER_CHARACTERS else _BARRIER
    )


_SYMBOLS, _KINDS = (
    np.array([func(chr(code)) for code in range(1 << 16)], np.uint8)
    for func in (_symbol_id, _classify_character)
)
_HOMOGLYPH_TABLE = np.array(
    [[HOMOGLYPHS.get(chr(code), "")] for code in range(1 << 16)], "S"
).view(np.uint8)


class Deobfuscator:
    """A fixed-size character n-gram model and its Viterbi decoder."""

    def __init__(self, ngram_counts: np.ndarray) -> None:
        probs = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
        for order in range(1, _NGRAM_ORDER + 1):
            counts = ngram_counts.reshape(-1, *[_N_SYMBOLS] * order).sum(axis=0)
            probs = (counts + _BACKOFF_WEIGHT * probs) / (
                counts.sum(axis=-1, keepdims=True) + _BACKOFF_WEIGHT
            )
        self._costs = -np.log(probs).astype(np.float32).ravel()
        # Consecutive gaps cost the same as a single gap.
        self._costs[_GAP] = 0
        self._decoded: dict[str, str] = {}

    def restore(self, texts: pa.Array) -> list[str | None]:
        """Return the most likely decoding of each text. Nulls are preserved."""
        results = texts.to_pylist()
        joined = "\0".join(text or "" for text in [*results, ""])
        offsets = sizes_to_offsets([len(text or "") + 1 for text in results])
        starts, ends = self._open_spans(_code_points(joined))
        decodings = self._readings(
            [joined[start:end] for start, end in zip(starts, ends, strict=True)]
        )
        doc_indices = (np.searchsorted(offsets, starts, "right") - 1).tolist()
        parts_by_doc = {}
        cursors = offsets.tolist()
        for doc_index, start, end, decoding in zip(
            doc_indices, starts, ends, decodings, strict=True
        ):
            parts_by_doc.setdefault(doc_index, []).extend(
                [joined[cursors[doc_index] : start], decoding]
            )
            cursors[doc_index] = end
        for doc_index, parts in parts_by_doc.items():
            results[doc_index] = (
                "".join(parts) + joined[cursors[doc_index] : offsets[doc_index + 1] - 1]
            )
        return results

    def decode(self, spans: list[str]) -> list[str]:
        """Return the lowest-cost path through each span's lattice, using Viterbi vectorized across spans.

        A state is the last three symbols of the current word. Ties are broken alphabetically.
        """
        codes = _code_points("\0".join([*spans, ""]))
        arcs = _build_lattice_arcs(codes)
        is_end = codes[arcs.starts] == 0
        symbols = _SYMBOLS.take(arcs.readings, mode="clip")
        n_arcs = np.diff(arcs.bounds)
        has_output = arcs.readings != _EPSILON_CODE
        arc_positions = parent_indices(arcs.bounds)
        positions = np.append(0, np.flatnonzero(is_end)[:-1] + 1)
        backpointers = []
        contexts = np.zeros(len(positions), np.int64)
        costs = np.zeros(len(positions))
        while len(positions):
            parents = np.repeat(np.arange(len(positions)), n_arcs[positions])
            arc_indices = ranges(arcs.bounds[positions], n_arcs[positions])
            contexts = contexts[parents]
            symbol = symbols[arc_indices]
            is_emitted = has_output[arc_indices]
            ngrams = contexts * _N_SYMBOLS + symbol
            costs = (
                costs[parents]
                + arcs.costs[arc_indices]
                + self._costs[ngrams] * is_emitted
            )
            contexts = np.where(
                is_emitted, (ngrams & _N_CONTEXTS - 1) * (symbol != _GAP), contexts
            )
            best = _argmin_by_key(positions[parents] * _N_CONTEXTS + contexts, costs)
            backpointers.append(
                (parents[best].astype(np.int32), arc_indices[best].astype(np.int32))
            )
            best = best[~is_end[positions[parents[best]]]]
            positions = positions[parents[best]] + 1
            contexts = contexts[best]
            costs = costs[best]

        best_arcs = np.zeros(len(n_arcs), np.int64)
        path_states = np.zeros(0, np.int64)
        for parents, arc_indices in reversed(backpointers):
            has_ended = is_end[arc_positions[arc_indices]]
            path_states = np.append(
                np.flatnonzero(~has_ended)[path_states], np.flatnonzero(has_ended)
            )
            best_arcs[arc_positions[arc_indices[path_states]]], path_states = (
                arc_indices[path_states],
                parents[path_states],
            )
        decoded = codes.copy()
        decoded[arcs.starts] = arcs.readings[best_arcs]
        keep_mask = np.repeat(
            has_output[best_arcs], np.diff(arcs.starts, append=len(codes))
        )
        return decoded[keep_mask].tobytes().decode("utf-32-le").split("\0")[:-1]

    def cost(self, text: str) -> float:
        """Return the negative log-likelihood (natural log) of the words in ``text`` under the model."""
        return float(self._costs[_encode_ngrams(text)].sum())

    def _readings(self, spans: list[str]) -> list[str]:
        """Return each span's decoding. Distinct uncached spans are decoded once, in batches of similar length."""
        decodings = {
            span: span if _AMOUNT_PATTERN.fullmatch(span) else self._decoded.get(span)
            for span in set(spans)
        }
        uncached = sorted(
            (span for span, decoding in decodings.items() if decoding is None), key=len
        )
        for start, end in pairwise(
            run_offsets(np.cumsum(list(map(len, uncached))) // _CHARACTERS_PER_BATCH)
        ):
            decodings.update(
                zip(uncached[start:end], self.decode(uncached[start:end]), strict=True)
            )
        if len(self._decoded) < _REMEMBERED_SPANS:
            cacheable_words = (
                span
                for span in uncached
                if len(span) <= _REMEMBERED_LENGTH and " " not in span
            )
            self._decoded.update((word, decodings[word]) for word in cacheable_words)
        return [decodings[span] for span in spans]

    def _open_spans(self, codes: np.ndarray) -> tuple[list[int], list[int]]:
        """Return the start and end offsets of the spans that need decoding. ``codes`` must end with a barrier."""
        char_flags = _classify_in_context(codes)
        boundaries = np.flatnonzero(
            np.diff(char_flags & (_LETTER | _LOOKALIKE) != 0, prepend=False)
        )
        if not len(boundaries):
            return [], []
        segment_flags = np.bitwise_or.reduceat(char_flags, boundaries)
        starts = boundaries[::2]
        ends = boundaries[1::2]
        token_flags = segment_flags[::2]
        gap_flags = segment_flags[1:-1:2]

        is_single_char = ends - starts == 1
        has_letter = token_flags & _LETTER != 0
        has_homoglyph = token_flags & _LOOKALIKE != 0
        is_spelled_out = (
            is_single_char[:-1] & is_single_char[1:] & (gap_flags & _BARRIER == 0)
        )
        is_spelled_out &= _shift_array(is_spelled_out, -1) | _shift_array(
            is_spelled_out, 1
        )
        # A gap next to a token with a homoglyph cannot be scored until that token is decoded.
        is_ambiguous = has_homoglyph[:-1] | has_homoglyph[1:]
        is_ambiguous |= self._savings(codes, ends[:-1], starts[1:]) > _SPLIT_COST
        may_split_word = (gap_flags == _BLANK) & has_letter[:-1] & has_letter[1:]
        is_removable = (
            is_spelled_out | (gap_flags == 0) | (may_split_word & is_ambiguous)
        )
        # The context after a short token depends on the preceding gap, so the next gap is removable if that one is.
        is_resolved = (
            is_removable | ~may_split_word | (ends - starts >= _NGRAM_ORDER - 1)[:-1]
        )
        split_points = np.flatnonzero(
            ~is_removable[
                np.maximum.accumulate(np.arange(len(gap_flags)) * is_resolved)
            ]
        )

        first_tokens = np.append(0, split_points + 1)
        last_tokens = np.append(split_points, len(gap_flags))
        segment_flags = np.bitwise_or.reduceat(token_flags, first_tokens)
        starts = starts[first_tokens]
        ends = ends[last_tokens]
        needs_decoding = (segment_flags & _LETTER != 0) & (
            (segment_flags & (_LOOKALIKE | _REPEAT) != 0) | (last_tokens > first_tokens)
        )
        needs_decoding |= (segment_flags & _SYMBOL != 0) & (ends - starts > 1)
        return starts[needs_decoding].tolist(), ends[needs_decoding].tolist()

    def _savings(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the reduction in model cost from removing each gap. The merged word may continue past the next gap."""
        symbols = _SYMBOLS.take(codes, mode="clip")
        merged_ngrams = np.zeros(len(starts), np.int32)
        in_word = True
        for lag in range(_NGRAM_ORDER - 1):
            symbol = symbols.take(starts - 1 - lag, mode="wrap") * in_word
            merged_ngrams = merged_ngrams + symbol * np.int32(_N_SYMBOLS**lag)
            in_word = symbol != _GAP
        savings = self._costs[merged_ngrams * _N_SYMBOLS + _GAP]
        split_ngrams = np.zeros_like(merged_ngrams)
        in_word = True
        for lookahead in range(_NGRAM_ORDER - 1):
            symbol = symbols.take(ends + lookahead, mode="clip")
            split_ngrams = split_ngrams * _N_SYMBOLS + symbol
            merged_ngrams = (merged_ngrams & _N_CONTEXTS - 1) * _N_SYMBOLS + symbol
            cost_delta = self._costs[split_ngrams] - self._costs[merged_ngrams]
            savings += cost_delta * (in_word & ((symbol != _GAP) | (cost_delta > 0)))
            in_word = in_word & (symbol != _GAP)
        return savings


def train_deobfuscator(docs: DataFrame) -> Deobfuscator:
    """Train on the character 4-gram counts of ``text``. There are at most 32 ** 4 counts, regardless of corpus size."""

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_N_SYMBOLS**_NGRAM_ORDER, np.int64)
        for chunk in split_batches(batches):
            np.add.at(
                counts,
                _encode_ngrams("\n".join(chunk["text"].drop_null().to_pylist())),
                1,
            )
        observed_ngrams = np.flatnonzero(counts)
        yield pa.record_batch({"gram": observed_ngrams, "n": counts[observed_ngrams]})

    totals = (
        map_batches(docs.select("text"), count_ngrams, "gram long, n long")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
    )
    totals = totals.filter(F.col("gram") != _GAP).toArrow()
    return Deobfuscator(
        np.bincount(
            totals["gram"].to_numpy(), totals["n"].to_numpy(), _N_SYMBOLS**_NGRAM_ORDER
        )
    )


def restore_texts(docs: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Add or replace the ``restored_text`` column of ``docs``. It is null where ``text`` is null."""
    broadcast_model = broadcast_with_code(docs.sparkSession, deobfuscator)
    return with_arrow_columns(
        docs,
        lambda texts: {"restored_text": broadcast_model.value.restore(texts)},
        "restored_text string",
        "text",
    )


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the (candidate, channel cost) pairs for each glyph or separator run. An empty candidate is a deletion."""
    arcs = _build_lattice_arcs(_code_points(span + "\0"))
    for (start, end), (arc_start, arc_end) in zip(
        pairwise(arcs.starts), pairwise(arcs.bounds), strict=False
    ):
        alternatives = [
            "" if code == _EPSILON_CODE else chr(code)
            for code in arcs.readings[arc_start + 1 : arc_end]
        ]
        yield list(
            zip(
                [span[start:end], *alternatives],
                arcs.costs[arc_start:arc_end].tolist(),
                strict=True,
            )
        )


class _Arcs(NamedTuple):
    """Lattice arcs. Position ``i`` starts at character ``starts[i]``; its arcs start at ``bounds[i]``, identity arc first."""

    starts: np.ndarray
    bounds: np.ndarray
    readings: np.ndarray
    costs: np.ndarray


def _build_lattice_arcs(codes: np.ndarray) -> _Arcs:
    """Build the lattice for a sequence of NUL-terminated spans."""
    char_flags = _KINDS.take(codes, mode="clip")
    span_offsets = np.append(0, np.flatnonzero(codes == 0) + 1)
    span_indices = parent_indices(span_offsets)
    is_glyph = char_flags & (_LETTER | _LOOKALIKE) != 0
    has_mixed_chars = np.logical_or.reduceat(
        (codes != codes[span_offsets[span_indices]]) & (codes > ord(" ")),
        span_offsets[:-1],
    )
    is_bare_span = has_mixed_chars & (
        np.bitwise_or.reduceat(char_flags, span_offsets[:-1]) & _LETTER == 0
    )
    identity_costs = _BARE_SYMBOL_COST * (
        is_bare_span[span_indices] & (char_flags & _SYMBOL != 0)
    )

    is_repeat = is_glyph & (codes | 0x20 == _shift_array(codes, -1) | 0x20)
    is_elongated = is_repeat & (
        _shift_array(is_repeat, -1) | _shift_array(is_repeat, 1)
    )
    conditions = [
        np.isin(codes, list(map(ord, FILLER_CHARACTERS))),
        is_elongated,
        is_repeat,
    ]
    deletion_costs = np.select(
        conditions, [_FILLER_COST, _STRETCH_COST, _DOUBLING_COST], np.inf
    )

    is_separator = ~is_glyph & (codes != 0)
    boundaries = np.flatnonzero(np.diff(is_separator, prepend=False))
    gap_starts = boundaries[::2]
    has_whitespace = np.bitwise_or.reduceat(char_flags, boundaries)[::2] & _BLANK != 0
    is_spelled_out = ~is_glyph.take(gap_starts - 2, mode="wrap") & ~is_glyph.take(
        boundaries[1::2] + 1, mode="clip"
    )
    # Spelled-out words usually use the same separator throughout.
    separator_keys = np.add.reduceat(codes, boundaries, dtype=np.int64)[::2] + (
        span_indices[gap_starts] << 40
    )
    conditions = [
        is_spelled_out & (separator_keys == _shift_array(separator_keys, -1)),
        is_spelled_out | ~has_whitespace,
    ]
    deletion_costs[gap_starts] = np.select(
        conditions, [_STRETCH_COST, _FILLER_COST], _SPLIT_COST
    )

    starts = np.flatnonzero(~(is_separator & _shift_array(is_separator, -1)))
    letters = _HOMOGLYPH_TABLE.take(codes[starts], axis=0, mode="clip")
    candidates = np.column_stack(
        [codes[starts], letters, np.full(len(starts), _EPSILON_CODE, np.uint32)]
    )
    costs = np.column_stack(
        [
            identity_costs[starts],
            np.where(letters, _LOOKALIKE_COST, np.inf),
            deletion_costs[starts],
        ]
    )
    is_valid = costs < np.inf
    return _Arcs(
        starts,
        sizes_to_offsets(is_valid.sum(axis=1)),
        candidates[is_valid],
        costs[is_valid],
    )


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum-cost element for each key, in ascending key order."""
    order = np.argsort(keys, kind="stable")
    keys, costs = keys[order], costs[order]
    offsets = run_offsets(keys)
    min_indices = np.flatnonzero(
        costs == np.repeat(np.minimum.reduceat(costs, offsets[:-1]), np.diff(offsets))
    )
    return order[min_indices[run_offsets(keys[min_indices])[:-1]]]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _shift_array(values: np.ndarray, steps: int) -> np.ndarray:
    """Return ``values[i + steps]`` for each position ``i``, or zero where that is out of bounds."""
    padded = np.pad(values, abs(steps))
    return padded[abs(steps) + steps :][: len(values)]


def _encode_ngrams(text: str) -> np.ndarray:
    """Encode each symbol and its three predecessors as one integer. The context resets at each gap."""
    symbols = _SYMBOLS.take(_code_points(text + "\n"), mode="clip")
    ngrams, in_word = symbols.astype(np.int32), True
    for lag in range(1, _NGRAM_ORDER):
        lagged_symbols = _shift_array(symbols, -lag) * in_word
        ngrams += lagged_symbols * np.int32(_N_SYMBOLS**lag)
        in_word = lagged_symbols != _GAP
    return ngrams


def _classify_in_context(codes: np.ndarray) -> np.ndarray:
    """Return each character's class flags, marking repeated letters. A word-final ``!`` is treated as punctuation."""
    char_flags = _KINDS.take(codes, mode="clip")
    exclamation_indices = np.flatnonzero(codes == ord("!"))
    char_flags[
        exclamation_indices[
            (char_flags[exclamation_indices + 1] & (_LETTER | _LOOKALIKE) == 0)
            | (codes[exclamation_indices + 1] == ord("!"))
        ]
    ] = _BARRIER
    is_repeat = ((codes[1:] ^ codes[:-1]) | 0x20 == 0x20) & (char_flags[1:] == _LETTER)
    char_flags[1:] |= is_repeat * _REPEAT
    return char_flags
