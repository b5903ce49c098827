"""Token counts per field or section, computed from a single encoding of the whole document.

Encoding each section separately would give different tokens than the model sees, because tokens can
cross section boundaries. Instead, token character spans are interval-joined to section spans.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlink.llm.batches import (
    with_arrow_columns,
    as_lists,
    sizes_to_offsets,
    columns_except,
    parent_indices,
    ranges,
    run_offsets,
    broadcast_with_code,
)
from leadlink.llm.tokenizing import Encoder

Rule = Literal["majority", "first", "last", "proportional"]

# Each match of these patterns is one section, including its trailing whitespace.
LINE_PATTERN = r"[^\n]*\n|[^\n]+"
SENTENCE_PATTERN = r"(?=[\s\S])(?:[^.!?\n]++|[.!?]++(?!\s))*+[.!?]*\s*"

_TEXT_BYTES_PER_BATCH = 4 << 20
_COUNTS_SCHEMA = """
    n_tokens long, n_unattributed long,
    sections array<struct<name: string, start: long, end: long, tokens: double, n_crossing: long>>"""


def attribute_tokens(
    docs: DataFrame, encoder: Encoder, sections: Column | str, rule: Rule = "majority"
) -> DataFrame:
    """Add or replace the ``n_tokens``, ``n_unattributed`` and ``sections`` columns of ``docs``.

    ``sections`` is either a Python regex whose matches in ``text`` are the sections, named after their
    last named group, or an array of structs with ``name``, ``start`` and ``end`` (zero-based character
    offsets, end exclusive). Sections are returned in text order with ``tokens`` and ``n_crossing``,
    the number of tokens that only partly overlap the section. ``rule`` assigns each such token:

    * ``majority``: to the section containing most of its characters, the earliest on a tie;
    * ``first``, ``last``: to the earliest or latest section it overlaps;
    * ``proportional``: to every section it overlaps, in proportion to the overlap.

    Tokens that overlap no section are unattributed, so the counts always sum to ``n_tokens``.

    Null and empty texts have no tokens, and long texts are not truncated. A null array has no sections,
    a null offset is treated as 0, offsets are clipped to the text, and an overlap between sections goes
    to the one that starts first. Rows are processed independently, so duplicates and null ids need no
    special handling. Empty input gives empty output.
    """
    if rule not in get_args(Rule):
        raise ValueError(f"rule must be one of {get_args(Rule)}")
    broadcast_encoder = broadcast_with_code(docs.sparkSession, encoder)
    pattern, section_cols = (
        (re.compile(sections), []) if isinstance(sections, str) else (None, [sections])
    )

    def count_tokens(texts: pa.Array, section_lists: pa.Array | None = None) -> dict:
        names, starts, ends, section_offsets = (
            _sections_from_pattern(texts, pattern)
            if pattern
            else _sections_from_column(section_lists)
        )
        doc_indices = parent_indices(section_offsets)
        text_offsets = sizes_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())
        doc_starts = text_offsets[doc_indices]
        starts, ends = (
            doc_starts + np.clip(positions, 0, np.diff(text_offsets)[doc_indices])
            for positions in (starts, ends)
        )
        ends = np.maximum.accumulate(np.maximum(starts, ends))
        starts[1:] = np.maximum(starts[1:], ends[:-1])

        token_starts, token_ends, token_offsets = (
            broadcast_encoder.value.character_spans(texts)
        )
        section_spans = (
            positions.astype(token_ends.dtype) for positions in (starts, ends)
        )
        token_counts, n_crossing = _interval_join(
            token_starts, token_ends, *section_spans, rule
        )
        section_counts = pa.StructArray.from_arrays(
            [names, starts - doc_starts, ends - doc_starts, token_counts, n_crossing],
            ["name", "start", "end", "tokens", "n_crossing"],
        )
        n_tokens = np.diff(token_offsets)
        n_attributed = np.rint(
            np.bincount(doc_indices, token_counts, len(texts))
        ).astype(np.int64)
        return {
            "n_tokens": n_tokens,
            "n_unattributed": n_tokens - n_attributed,
            "sections": as_lists(section_counts, section_offsets),
        }

    return with_arrow_columns(
        docs,
        count_tokens,
        _COUNTS_SCHEMA,
        "text",
        *section_cols,
        max_bytes=_TEXT_BYTES_PER_BATCH,
    )


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate the string columns ``fields`` into ``text``, with their spans in ``sections``. Nulls count as empty."""
    values = [F.coalesce(field, F.lit("")) for field in fields]
    sections, start = [], F.lit(0)
    for field, value in zip(fields, values, strict=True):
        end = start + F.length(value)
        sections.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    new_cols = F.concat_ws(separator, *values).alias("text"), F.array(*sections).alias(
        "sections"
    )
    return df.select(*columns_except(df, ["text", "sections"]), *new_cols)


def _sections_from_pattern(texts: pa.Array, pattern: re.Pattern) -> tuple:
    matches_per_text = [
        list(pattern.finditer(text or "")) for text in texts.to_pylist()
    ]
    all_matches = [match for matches in matches_per_text for match in matches]
    starts, ends = (
        np.fromiter(map(getter, all_matches), np.int64, len(all_matches))
        for getter in (re.Match.start, re.Match.end)
    )
    names = pa.array([match.lastgroup for match in all_matches], pa.string())
    return names, starts, ends, sizes_to_offsets(list(map(len, matches_per_text)))


def _sections_from_column(sections: pa.Array) -> tuple:
    offsets = sizes_to_offsets(pc.list_value_length(sections).fill_null(0).to_numpy())
    flattened = sections.flatten()
    starts, ends = (
        pc.struct_field(flattened, name).cast(pa.int64()).fill_null(0).to_numpy()
        for name in ("start", "end")
    )
    order = np.lexsort((starts, parent_indices(offsets)))
    return (
        pc.struct_field(flattened, "name").cast(pa.string()).take(order),
        starts[order],
        ends[order],
        offsets,
    )


def _interval_join(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: Rule,
) -> tuple[np.ndarray, np.ndarray]:
    """Count each section's tokens and boundary-crossing tokens. Both sides are sorted, which allows binary search."""
    first = np.searchsorted(token_ends, starts, side="right")
    last = np.where(starts < ends, np.searchsorted(token_starts, ends), first)
    first_inside = np.minimum(np.searchsorted(token_starts, starts), last)
    last_inside = np.clip(
        np.searchsorted(token_ends, ends, side="right"), first_inside, last
    )

    n_before = first_inside - first
    n_after = last - last_inside
    token_indices = np.concatenate(
        [ranges(first, n_before), ranges(last_inside, n_after)]
    )
    section_indices = np.concatenate(
        [
            parent_indices(sizes_to_offsets(n_before)),
            parent_indices(sizes_to_offsets(n_after)),
        ]
    )
    overlap = np.minimum(token_ends[token_indices], ends[section_indices]) - np.maximum(
        token_starts[token_indices], starts[section_indices]
    )
    if rule == "proportional":
        weights = overlap / np.bincount(token_indices, overlap)[token_indices]
    else:
        sort_key = {
            "majority": -overlap,
            "first": section_indices,
            "last": -section_indices,
        }[rule]
        order = np.lexsort((section_indices, sort_key, token_indices))
        weights = np.zeros(len(token_indices))
        weights[order[run_offsets(token_indices[order])[:-1]]] = 1
    attributed_crossing = np.bincount(section_indices, weights, len(starts)).astype(
        float
    )
    return last_inside - first_inside + attributed_crossing, n_before + n_after
