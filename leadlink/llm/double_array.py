"""A double-array trie (Aoe, 1989) of equal-length phrases, with matching vectorized across all text positions.

State ``s`` transitions on label ``c`` to ``base[s] + c`` if ``check`` at that cell equals ``s``. Each word is encoded
as the hexadecimal digits of its id, which keeps a state's arcs within 16 cells so that they pack tightly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadlink.llm.batches import sizes_to_offsets, run_offsets

_DIGIT_BITS = 4
_N_LABELS = 1 << _DIGIT_BITS
# No arc targets the first cells, so the failure state is a sink.
_FAILED, _ROOT = 0, 1


class PhraseTrie:
    """A trie of one or more distinct ``phrases`` (word lists), using at most 16 cells per phrase plus one per arc."""

    def __init__(self, phrases: pa.Array) -> None:
        words = phrases.flatten().dictionary_encode()
        word_ids = words.indices.to_numpy().reshape(len(phrases), -1) + 1
        self.vocabulary = words.dictionary
        self.n_words = word_ids.shape[1]
        self._shifts = range(0, len(self.vocabulary).bit_length(), _DIGIT_BITS)[::-1]
        self._base = np.zeros(_N_LABELS, np.int32)
        self._check = np.full(_N_LABELS, -1, np.int32)

        order = np.lexsort(word_ids.T[::-1])
        states = np.full(len(order), _ROOT)
        is_new_prefix = np.arange(len(order)) == 0
        for word_column in word_ids[order].T:
            for shift in self._shifts:
                labels = word_column >> shift & _N_LABELS - 1
                is_new_prefix[1:] |= labels[1:] != labels[:-1]
                states = self._add_arcs(states[is_new_prefix], labels[is_new_prefix])[
                    np.cumsum(is_new_prefix) - 1
                ]
        # Accepting states have no outgoing arcs, so reuse their base to store the phrase index.
        self._base[states] = order
        self._grow(_N_LABELS)

    def find(
        self, vocabulary: pa.Array, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and exclusive end position of every match in the words ``vocabulary[codes]``."""
        word_ids = pc.index_in(vocabulary, self.vocabulary).fill_null(-1).to_numpy() + 1
        text = np.append(word_ids[codes], np.int32(0))
        # The first transition depends only on the word, so compute it once per vocabulary entry.
        states = self._read_word(np.full(len(word_ids), _ROOT, np.int32), word_ids)[
            codes
        ]
        ends = np.flatnonzero(states)
        states, ends = states[ends], ends + 1
        for _ in range(1, self.n_words):
            states = self._read_word(states, text[ends])
            active = np.flatnonzero(states)
            states, ends = states[active], ends[active] + 1
        return self._base[states], ends

    def _read_word(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        for shift in self._shifts:
            cells = self._base.take(states) + (word_ids >> shift & _N_LABELS - 1)
            states = np.where(self._check.take(cells) == states, cells, _FAILED)
        return states

    def _add_arcs(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Insert arcs grouped by parent and return the child states. Sibling groups are appended; single children reuse free cells."""
        offsets = run_offsets(parents)
        min_labels = labels[offsets[:-1]]
        widths = labels[offsets[1:] - 1] - min_labels + 1
        free_cells = _N_LABELS + np.flatnonzero(self._check[_N_LABELS:] < 0)
        single_child_groups = np.flatnonzero(widths == 1)[: len(free_cells)]
        widths[single_child_groups] = 0
        starts = len(self._check) + sizes_to_offsets(widths)[:-1]
        starts[single_child_groups] = free_cells[: len(single_child_groups)]
        self._grow(widths.sum())
        self._base[parents[offsets[:-1]]] = starts - min_labels
        children = self._base[parents] + labels
        self._check[children] = parents
        return children

    def _grow(self, n_cells: int) -> None:
        self._base = np.pad(self._base, (0, n_cells))
        self._check = np.pad(self._check, (0, n_cells), constant_values=-1)
