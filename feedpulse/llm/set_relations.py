"""Exact set similarity join within a single task, with index-level and answer-level skipping.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(2017). Index-level skipping stops scanning a block at the first entry that fails the position
filter. Answer-level skipping derives a set's matches from those of a highly similar set and the
few tokens in which the two differ, without probing the index again.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from feedpulse.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, run_starts


class SkippingIndex:
    """Inverted index with posting lists in blocks by set size, each sorted by token position."""

    def __init__(self, sets: Ragged):
        self.sizes = sets.lengths
        self._span = self.sizes.max() + 1
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)

        # Renumber tokens by ascending frequency and sort each set in that order.
        _, tokens, counts = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        ranks = np.argsort(np.argsort(counts, kind="stable"))
        tokens = np.sort(set_ids * len(ranks) + ranks[tokens]) % len(ranks)
        self.sets = Ragged(tokens, sets.offsets)
        self._marks = np.zeros(len(ranks), bool)

        positions = np.arange(len(tokens)) - sets.offsets[set_ids]
        block_keys = tokens * self._span + self.sizes[set_ids]
        order = np.lexsort((positions, block_keys))
        self._lists = Ragged(set_ids[order], lengths_to_offsets(np.sort(counts)))
        self._block_starts = run_starts(block_keys[order])
        self._block_keys = block_keys[order[self._block_starts]]
        block_lengths = np.diff(self._block_starts, append=len(order))
        block_ids = np.repeat(np.arange(len(block_lengths)), block_lengths)
        self._entry_keys = block_ids * self._span + positions[order]

    def candidates(self, set_id: int, threshold: Fraction) -> np.ndarray:
        """Return ids of sets passing the length, prefix and position filters for ``threshold``."""
        size = int(self.sizes[set_id])
        min_size = math.ceil(threshold * size)
        max_size = min(size // threshold, self._span - 1)
        prefix = self.sets[set_id][: size - min_size + 1] * self._span
        first_blocks = np.searchsorted(self._block_keys, prefix + min_size)
        counts = (
            np.searchsorted(self._block_keys, prefix + max_size, side="right")
            - first_blocks
        )
        block_ids = concat_ranges(first_blocks, counts)

        sizes = self._block_keys[block_ids] % self._span
        overlap_ratio = threshold / (1 + threshold)
        min_overlaps = -(
            -overlap_ratio.numerator * (size + sizes) // overlap_ratio.denominator
        )
        can_match = size - np.repeat(np.arange(len(prefix)), counts) >= min_overlaps
        block_ids = block_ids[can_match]
        max_positions = (sizes - min_overlaps)[can_match]
        starts = self._block_starts[block_ids]
        stops = np.searchsorted(
            self._entry_keys, block_ids * self._span + max_positions, "right"
        )
        return np.flatnonzero(
            np.bincount(self._lists.values[concat_ranges(starts, stops - starts)])
        )

    def overlaps(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        other_sets = self.sets.take(other_ids)
        is_shared = self._holds(set_id, other_sets.values)
        return np.add.reduceat(is_shared, other_sets.offsets[:-1], dtype=np.int64)

    def overlap_changes(self, pivot_id: int, probe_id: int) -> np.ndarray:
        """Return each set's overlap with ``probe_id`` minus its overlap with ``pivot_id``."""
        return self._holders_of_extras(probe_id, pivot_id) - self._holders_of_extras(
            pivot_id, probe_id
        )

    def _holders_of_extras(self, set_id: int, other_id: int) -> np.ndarray:
        difference = self.sets[set_id][~self._holds(other_id, self.sets[set_id])]
        return np.bincount(
            self._lists.take(difference).values, minlength=len(self.sets)
        )

    def _holds(self, set_id: int, tokens: np.ndarray) -> np.ndarray:
        self._marks[self.sets[set_id]] = True
        is_member = self._marks.take(tokens)
        self._marks[self.sets[set_id]] = False
        return is_member


def similar_sets(
    sets: Ragged, probe_ids: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe id with all sets, including itself, of Jaccard similarity >= ``threshold``.

    Jaccard distance is a metric, so probing with a pivot at a threshold lowered by some radius
    finds all matches for every set within that radius of the pivot. Sets must be non-empty.
    """
    index = SkippingIndex(sets)
    radius = min(1 - threshold, threshold / 2)
    pending = np.zeros(len(sets), bool)
    pending[probe_ids] = True

    def is_similar(
        min_jaccard: Fraction, set_id: int, other_ids: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        union_sizes = index.sizes[set_id] + index.sizes[other_ids] - overlaps
        return overlaps * min_jaccard.denominator >= union_sizes * min_jaccard.numerator

    for pivot_id in probe_ids:
        if not pending[pivot_id]:
            continue
        candidates = index.candidates(pivot_id, threshold - radius)
        overlaps = index.overlaps(pivot_id, candidates)
        is_near = is_similar(threshold - radius, pivot_id, candidates, overlaps)
        candidates, overlaps = candidates[is_near], overlaps[is_near]
        for probe_id in candidates[
            pending[candidates] & is_similar(1 - radius, pivot_id, candidates, overlaps)
        ]:
            pending[probe_id] = False
            deltas = (
                0
                if probe_id == pivot_id
                else index.overlap_changes(pivot_id, probe_id)[candidates]
            )
            yield probe_id, candidates[
                is_similar(threshold, probe_id, candidates, overlaps + deltas)
            ]
