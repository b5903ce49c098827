"""A memory-mappable minimal acyclic transducer from words to lists of ids (Mihov and Maurel, 2001).

Each arc consumes one byte and emits the common prefix of the remaining outputs of all words that use it.
Because output is emitted as early as possible, states with the same remaining inputs and outputs are
equivalent and are stored once. Words therefore share suffixes as well as prefixes.

The file format is Arrow IPC. Each state has a 256-bit bitmap of its arc labels, and the number of
arcs before each 64-bit block of that bitmap. A popcount then locates an arc without a search.
"""

from __future__ import annotations

from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from leadlink.llm.batches import (
    as_lists,
    sizes_to_offsets,
    to_byte_buffer,
    parent_indices,
    ranges,
)

# UTF-8 never uses this byte. Its arc ends a word and leads to state 0, which has no arcs.
_END_MARKER = 0xFF


def compile_transducer(words: pa.Array, ids: pa.Array) -> bytes:
    """Build and serialize a transducer that maps each word to its list of ``ids``. ``words`` must be distinct and short."""
    states: dict[tuple, int] = {(): 0}

    def build_state(
        entries: list[tuple[bytes, tuple]], n_consumed: int, n_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(entries, lambda entry: entry[0][n_consumed]):
            arc_entries = list(group)
            prefix = commonprefix([output for _, output in arc_entries])
            arcs.append(
                (
                    label,
                    (
                        0
                        if label == _END_MARKER
                        else build_state(arc_entries, n_consumed + 1, len(prefix))
                    ),
                    prefix[n_emitted:],
                )
            )
        return states.setdefault(tuple(arcs), len(states))

    keys = (word.encode() + bytes([_END_MARKER]) for word in words.to_pylist())
    build_state(sorted(zip(keys, map(tuple, ids.to_pylist()), strict=True)), 0, 0)

    arcs = list(chain.from_iterable(states))
    bit_indices = parent_indices(
        sizes_to_offsets(list(map(len, states)))
    ) * 256 + np.array([arc[0] for arc in arcs], np.int64)
    label_bitmaps = np.zeros(len(states) * 4, np.uint64)
    np.bitwise_or.at(
        label_bitmaps,
        bit_indices >> 6,
        np.uint64(1) << (bit_indices & 63).astype(np.uint64),
    )
    arrays = {
        "labels": label_bitmaps,
        "arcs_before": sizes_to_offsets(np.bitwise_count(label_bitmaps)).astype(
            np.int32
        ),
        "targets": np.array([arc[1] for arc in arcs], np.int32),
        "output_bounds": sizes_to_offsets([len(arc[2]) for arc in arcs]).astype(
            np.int32
        ),
        "outputs": np.fromiter(chain.from_iterable(arc[2] for arc in arcs), np.int32),
    }
    batch = pa.record_batch(
        {name: as_lists(values, [0, len(values)]) for name, values in arrays.items()}
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


class Transducer:
    """A memory-mapped compiled transducer. All workers on a machine share its pages."""

    def __init__(self, path: str) -> None:
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        arrays = (
            column.values.to_numpy(zero_copy_only=True) for column in batch.columns
        )
        (
            self._labels,
            self._arcs_before,
            self._targets,
            self._output_bounds,
            self._outputs,
        ) = arrays
        self.n_states = len(self._labels) // 4

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of the accepted words, and their ids. Traversal is vectorized across words, one byte per step."""
        data, offsets = to_byte_buffer(words)
        data = np.insert(data, offsets[1:], _END_MARKER)
        active = np.arange(len(words))
        is_accepted = np.zeros(len(words), bool)
        # States are numbered in post-order, so the start state has the highest id.
        positions = offsets[:-1] + active
        states = np.full(len(words), self.n_states - 1)
        emissions = [(active[:0], active[:0])]
        while len(active):
            labels = data[positions]
            block_indices = states * 4 + (labels >> 6)
            bits_up_to_label = self._labels[block_indices] << (63 - (labels & 63))
            matched = np.flatnonzero(bits_up_to_label >> 63)
            arcs = (
                self._arcs_before[block_indices]
                + np.bitwise_count(bits_up_to_label)
                - 1
            )[matched]
            active = active[matched]
            positions = positions[matched] + 1
            states = self._targets[arcs]
            has_output = self._output_bounds[arcs + 1] > self._output_bounds[arcs]
            emissions.append((active[has_output], arcs[has_output]))
            is_accepted[active[states == 0]] = True
            active = active[states > 0]
            positions = positions[states > 0]
            states = states[states > 0]

        word_indices, arcs = map(np.concatenate, zip(*emissions, strict=True))
        word_indices, arcs = (
            word_indices[is_accepted[word_indices]],
            arcs[is_accepted[word_indices]],
        )
        starts = self._output_bounds[arcs]
        order = np.argsort(word_indices, kind="stable")
        sizes = self._output_bounds[arcs + 1] - starts
        n_ids = np.bincount(word_indices, sizes, len(words))[is_accepted]
        return is_accepted, as_lists(
            self._outputs[ranges(starts[order], sizes[order])], sizes_to_offsets(n_ids)
        )
