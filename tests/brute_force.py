"""Brute-force reference implementations used to verify the library's results."""

from __future__ import annotations

import math
import unicodedata


def normalize(text: str | None) -> str | None:
    cleaned = "".join(
        char if unicodedata.category(char)[0] in "LMN" else " "
        for char in (text or "").lower()
    )
    return " ".join(cleaned.split()) or None


def edit_distance(first: str, second: str, substitution: int = 1) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[j - 1] + 1,
                    prev_row[j - 1] + substitution * (a != b),
                )
            )
    return row[-1]


def _token_set_pairs(first: str, second: str) -> list[tuple[str, str]]:
    a, b = set(first.split()), set(second.split())
    intersection, combined_a, combined_b = (
        " ".join(sorted(a & b) + sorted(diff)) for diff in (set(), a - b, b - a)
    )
    return [
        (intersection, combined_a),
        (intersection, combined_b),
        (combined_a, combined_b),
    ]


def token_set_score(first: str | None, second: str | None) -> float | None:
    if first is None or second is None:
        return None
    if not first.split() or not second.split():
        return 0.0
    return max(
        1 - edit_distance(x, y) / max(len(x), len(y))
        for x, y in _token_set_pairs(first, second)
    )


def ratio(first: str, second: str) -> float:
    return 100 - 100 * edit_distance(first, second, substitution=2) / (
        len(first) + len(second)
    )


def token_sort_ratio(first: str, second: str) -> float:
    return ratio(" ".join(sorted(first.split())), " ".join(sorted(second.split())))


def token_set_ratio(first: str, second: str) -> float:
    return max(ratio(x, y) for x, y in _token_set_pairs(first, second))


def partial_ratio(first: str, second: str) -> float:
    scores = []
    for shorter, longer in ((first, second), (second, first)):
        if len(shorter) <= len(longer):
            starts = range(1 - len(shorter), len(longer))
            scores += [
                ratio(shorter, longer[max(start, 0) : start + len(shorter)])
                for start in starts
            ]
    return max(scores)


def weighted_ratio(first: str, second: str) -> float:
    length_ratio = max(len(first), len(second)) / min(len(first), len(second))
    if length_ratio < 1.5:
        return max(
            ratio(first, second),
            0.95 * token_sort_ratio(first, second),
            0.95 * token_set_ratio(first, second),
        )
    a, b = first.split(), second.split()
    token_score = 100.0
    if not set(a) & set(b):
        token_score = max(
            partial_ratio(
                " ".join(sorted(container(a))), " ".join(sorted(container(b)))
            )
            for container in (list, set)
        )
    scale = 0.9 if length_ratio < 8 else 0.6
    return max(
        ratio(first, second),
        scale * partial_ratio(first, second),
        0.95 * scale * token_score,
    )


def jaro_winkler(first: str | None, second: str | None) -> float | None:
    if first is None or second is None:
        return None
    window = max(max(len(first), len(second)) // 2 - 1, 0)
    matched_idx, matched_chars = [], []
    for i, char in enumerate(first):
        candidates = [
            j
            for j, other in enumerate(second)
            if other == char and abs(i - j) <= window and j not in matched_idx
        ]
        if candidates:
            matched_idx.append(candidates[0])
            matched_chars.append(char)
    if not matched_idx:
        return float(first == second)
    transpositions = (
        sum(
            char != second[j]
            for char, j in zip(matched_chars, sorted(matched_idx), strict=True)
        )
        // 2
    )
    jaro = (
        len(matched_idx) / len(first)
        + len(matched_idx) / len(second)
        + (len(matched_idx) - transpositions) / len(matched_idx)
    ) / 3
    prefix_len = 0
    while (
        prefix_len < min(len(first), len(second), 4)
        and first[prefix_len] == second[prefix_len]
    ):
        prefix_len += 1
    return jaro + 0.1 * prefix_len * (1 - jaro) if jaro > 0.7 + 1e-9 else jaro


def km(lat1: float, lng1: float, lat2: float, lng2: float) -> float:
    """Return the great-circle distance in kilometres, computed from the chord length."""

    def to_unit_vector(lat: float, lng: float) -> tuple[float, float, float]:
        lat, lng = math.radians(lat), math.radians(lng)
        return (
            math.cos(lat) * math.cos(lng),
            math.cos(lat) * math.sin(lng),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(
            min(
                math.dist(to_unit_vector(lat1, lng1), to_unit_vector(lat2, lng2)) / 2, 1
            )
        )
    )


def area_under_roc(labels: list[int], scores: list[float]) -> float:
    positives, negatives = (
        [score for label, score in zip(labels, scores, strict=True) if label == target]
        for target in (1, 0)
    )
    return sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )


def connected_components(
    edges: list[tuple[str, str]],
) -> list[tuple[str, str, int, int]]:
    component_by_id = {row_id: {row_id} for edge in edges for row_id in edge}
    for left, right in edges:
        merged = component_by_id[left] | component_by_id[right]
        component_by_id.update(dict.fromkeys(merged, merged))
    right_ids = {right for _, right in edges}
    return [
        (row_id, min(members), len(members), len(members & right_ids))
        for row_id, members in component_by_id.items()
    ]


def greedy_assignment(pairs: list[tuple]) -> list[tuple]:
    """Greedily select non-conflicting pairs. Each tuple starts with lead, record, source, priority and confidence."""
    assigned = []
    for pair in sorted(pairs, key=lambda pair: (pair[3], -pair[4], pair[0], pair[1])):
        if not any(
            other[0] == pair[0] or other[1:3] == pair[1:3] for other in assigned
        ):
            assigned.append(pair)
    return assigned
