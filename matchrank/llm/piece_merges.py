"""Express a BPE model's merges as conditions on lattice edges.

A span of text merges independently of its context until a merge crosses one of its boundaries, so a piece is
always formed from the same left and right halves. It forms at the end of a text if and only if, when its merge is
applied, the prefix before its right half ends in its left half. This holds when the last piece of that prefix,
encoded on its own, is the left half or is derived from it by later merges. Pieces are numbered so that these
candidates form a contiguous range.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple


class MergeCondition(NamedTuple):
    """``piece`` can end a path if the piece ending ``back`` characters earlier has a number in ``[low, high]``."""

    piece: str
    number: int
    back: int = 0
    low: int = 0
    high: int = 0


def merge_conditions(scores: Mapping[str, float]) -> list[MergeCondition]:
    """Return the conditions for all characters and all pieces reachable by merging, numbered from 1.

    Higher scores merge first, with ties broken left to right. Raises ``ValueError`` if a piece would be merged
    before one of its halves.
    """
    merge_pairs = {
        piece: pair
        for piece in scores
        if (pair := _find_final_merge_pair(piece, scores))
    }
    children = defaultdict(list)
    for piece in sorted(merge_pairs, key=scores.get):
        left, right = merge_pairs[piece]
        if any(
            half in merge_pairs and scores[half] < scores[piece]
            for half in (left, right)
        ):
            raise ValueError(f"The piece {piece!r} would be merged before its halves")
        children[right].append(piece)

    numbers, subtree_end = {}, {}

    def number_subtree(piece: str) -> None:
        numbers[piece] = len(numbers) + 1
        for child in children[piece]:
            number_subtree(child)
        subtree_end[piece] = len(numbers)

    def build_condition(piece: str) -> MergeCondition:
        if piece not in merge_pairs:
            return MergeCondition(piece, numbers[piece])
        left, right = merge_pairs[piece]
        num_later_merges = bisect_left(children[left], scores[piece], key=scores.get)
        high = (
            subtree_end[children[left][num_later_merges - 1]]
            if num_later_merges
            else numbers[left]
        )
        return MergeCondition(piece, numbers[piece], len(right), numbers[left], high)

    for character in sorted(set("".join(scores))):
        number_subtree(character)
    return [build_condition(piece) for piece in numbers]


def _find_final_merge_pair(
    piece: str, scores: Mapping[str, float]
) -> tuple[str, str] | None:
    """Return the two symbols whose merge produces ``piece``, or None if its characters do not reduce to a pair."""
    symbols = list(piece)
    while len(symbols) > 2:
        pair_scores = [
            scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        best_idx = pair_scores.index(max(pair_scores))
        if pair_scores[best_idx] == -math.inf:
            return None
        symbols[best_idx : best_idx + 2] = [symbols[best_idx] + symbols[best_idx + 1]]
    return tuple(symbols) if len(symbols) == 2 else None
