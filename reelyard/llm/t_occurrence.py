"""T-occurrence search: find the sets that appear in at least T of a query's posting lists.

DivideSkip (Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches", 2008) sets the
L longest lists aside. A match must appear at least T - L times in the remaining lists, which are merged using a heap.
Only those candidates are then looked up in the long lists by binary search.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np

from reelyard.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from reelyard.session import register_module_by_value

register_module_by_value(__name__)

# The paper's coefficient mu. It is small because a vectorised probe is much cheaper than a heap operation.
_PROBE_COST = 0.001


class InvertedIndex:
    """Maps each token to a sorted posting list of the ids of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        list_starts = np.flatnonzero(run_start_mask(tokens[order]))
        self._set_count = len(sets)
        self._tokens = tokens[order[list_starts]]
        self._offsets = np.append(list_starts, len(tokens))
        self._lengths = np.diff(self._offsets)
        self._postings = np.repeat(
            np.arange(len(sets)), [len(token_set) for token_set in sets]
        )[order]
        # Encode all posting lists as one sorted array, so a single call can search any number of them.
        self._searchable = parent_indices(self._offsets) * len(sets) + self._postings

    def divide_skip(
        self, query: np.ndarray, threshold: int, is_eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlap counts of eligible sets sharing at least ``threshold`` tokens with ``query``."""
        positions = np.searchsorted(self._tokens, query)
        list_ids = positions[self._tokens.take(positions, mode="clip") == query]
        if len(list_ids) < threshold:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
        max_length = self._lengths[list_ids[0]]
        n_long_lists = min(
            threshold - 1, int(threshold / (_PROBE_COST * math.log2(max_length) + 1))
        )

        merged = merge_skip(
            self._read(list_ids[n_long_lists:], is_eligible), threshold - n_long_lists
        )
        candidates, overlaps = np.array(merged, np.int64).reshape(-1, 2).T
        probes = list_ids[:n_long_lists, None] * self._set_count + candidates
        hits = (
            self._searchable.take(
                np.searchsorted(self._searchable, probes), mode="clip"
            )
            == probes
        )
        overlaps = overlaps + hits.sum(axis=0)
        return candidates[overlaps >= threshold], overlaps[overlaps >= threshold]

    def _read(self, list_ids: np.ndarray, is_eligible: np.ndarray) -> list[list[int]]:
        postings = self._postings[
            concat_ranges(self._offsets[list_ids], self._lengths[list_ids])
        ]
        mask = is_eligible[postings]
        eligible_postings = postings[mask].tolist()
        offsets = lengths_to_offsets(mask)[
            lengths_to_offsets(self._lengths[list_ids])
        ].tolist()
        return [eligible_postings[start:stop] for start, stop in pairwise(offsets)]


def merge_skip(
    posting_lists: Sequence[Sequence[int]], threshold: int
) -> list[tuple[int, int]]:
    """Return ``(value, occurrences)`` for values in at least ``threshold`` lists. Lists must be strictly ascending."""
    heap = [
        (postings[0], list_id, 0)
        for list_id, postings in enumerate(posting_lists)
        if postings
    ]
    heapify(heap)
    matches = []
    while len(heap) >= threshold:
        value, popped = heap[0][0], []
        while heap and heap[0][0] == value:
            popped.append(heappop(heap))
        if len(popped) >= threshold:
            matches.append((value, len(popped)))
            target = value + 1
        else:
            # Values below the new heap minimum cannot meet the threshold, so the popped lists skip ahead to it.
            popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, list_id, position in popped:
            postings = posting_lists[list_id]
            position = bisect_left(postings, target, position)
            if position < len(postings):
                heappush(heap, (postings[position], list_id, position))
    return matches
