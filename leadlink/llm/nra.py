"""Top-k over impact-ordered posting lists with no random access (NRA; Fagin, Lotem and Naor, 2003)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from leadlink.llm.batches import sizes_to_offsets, ranges

# Read postings in exponentially growing batches so the score bounds are recomputed only a few times.
_FIRST_STRETCH, _GROWTH = 32, 4


class Shard(NamedTuple):
    """Posting lists of one shard. List ``i`` is ``docs[bounds[i]:bounds[i + 1]]``, sorted by descending ``impacts``.

    Documents are indexed from 0. ``least_impacts`` holds a lower bound on the impacts of each document's postings.
    """

    docs: np.ndarray
    impacts: np.ndarray
    bounds: np.ndarray
    least_impacts: np.ndarray


class Ranking(NamedTuple):
    docs: np.ndarray
    scores: np.ndarray
    postings_read: int


def top_documents(
    shard: Shard, list_ids: np.ndarray, weights: np.ndarray, k: int
) -> Ranking:
    """Return the ``k`` documents with the highest positive sum of weight times impact; ties go to the smaller index.

    All posting lists are scanned sequentially in lockstep. A document's lower bound is its accumulated
    score. Its upper bound adds the next weighted impact of every list that may still contain it. A
    candidate is pruned when its upper bound cannot displace the k-th best lower bound. A list is closed
    once it cannot contribute to any candidate, so the final top-k set, ties and scores are exact.
    """
    cursors = shard.bounds[list_ids]
    ends = shard.bounds[list_ids + 1]
    min_impacts = shard.least_impacts
    lower_bounds = np.zeros(len(min_impacts), np.int64)
    is_candidate = np.ones(len(min_impacts), bool)
    seen_lists = seen_docs = np.zeros(0, np.int64)
    batch_size, postings_read = _FIRST_STRETCH, 0
    while (sizes := np.minimum(ends - cursors, batch_size)).any():
        positions = ranges(cursors, sizes)
        batch_lists = np.repeat(np.arange(len(list_ids)), sizes)
        np.add.at(
            lower_bounds,
            shard.docs[positions],
            weights[batch_lists] * shard.impacts[positions],
        )
        cursors = cursors + sizes
        batch_size = batch_size * _GROWTH
        postings_read = postings_read + len(positions)
        next_impacts = np.where(
            cursors < ends, shard.impacts.take(cursors, mode="clip"), -1
        )

        # A list may still contain any document not yet seen in it whose minimum impact is at most the list's next impact.
        seen_lists = np.append(seen_lists, batch_lists)
        seen_docs = np.append(seen_docs, shard.docs[positions])
        affects_bound = is_candidate[seen_docs] & (
            next_impacts[seen_lists] >= min_impacts[seen_docs]
        )
        seen_lists = seen_lists[affects_bound]
        seen_docs = seen_docs[affects_bound]
        impact_order = np.argsort(-next_impacts)
        max_contributions = weights * next_impacts
        n_possible_lists = np.searchsorted(
            -next_impacts[impact_order], -min_impacts, side="right"
        )
        upper_bounds = (
            lower_bounds
            + sizes_to_offsets(max_contributions[impact_order])[n_possible_lists]
        )
        np.subtract.at(upper_bounds, seen_docs, max_contributions[seen_lists])

        top_docs = _top_k_indices(lower_bounds, k)
        if len(top_docs) == k:
            is_candidate &= upper_bounds >= lower_bounds[top_docs[-1]] + (
                np.arange(len(min_impacts)) > top_docs[-1]
            )
        candidates_per_list = np.count_nonzero(is_candidate) - np.cumsum(
            np.bincount(n_possible_lists[is_candidate], minlength=len(cursors) + 1)
        )
        seen_per_list = np.bincount(
            seen_lists[is_candidate[seen_docs]], minlength=len(cursors)
        )
        closed_lists = impact_order[
            candidates_per_list[:-1] == seen_per_list[impact_order]
        ]
        cursors[closed_lists] = ends[closed_lists]
    top_docs = _top_k_indices(lower_bounds, k)
    return Ranking(top_docs, lower_bounds[top_docs], postings_read)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    kth_best = np.partition(scores, -k)[-k] if len(scores) > k else 0
    candidates = np.flatnonzero(scores >= max(kth_best, 1))
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
