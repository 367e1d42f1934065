"""NumPy idioms for ragged data, used inside tasks."""

from dataclasses import dataclass

import numpy as np


def hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one 64-bit hash of each integer."""
    # The increment, multipliers and shifts of the SplitMix64 generator.
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(30)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(27)
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where consecutive runs of these ``lengths`` start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` up to each length, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours starts."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return np.flatnonzero(differs)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order; on small arrays faster than ``np.unique``."""
    values = np.sort(values)
    return values[run_starts(values)]


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place in the sorted, non-empty ``keys`` for each wanted value, and whether it is there."""
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return places, keys[places] == wanted


def split_by_weight(weights: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Consecutive index ranges, each weighing less than ``limit`` without its last item."""
    bounds = [
        *run_starts(lengths_to_offsets(weights)[:-1] // limit).tolist(),
        len(weights),
    ]
    return list(zip(bounds, bounds[1:]))


@dataclass(frozen=True)
class Ragged:
    """Lists of different lengths in one array; list ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        return self.values[self.offsets[number] : self.offsets[number + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self, places: np.ndarray) -> np.ndarray:
        """The list that holds each of these places in ``values``."""
        return np.searchsorted(self.offsets, places, side="right") - 1

    def take(self, numbers: np.ndarray) -> "Ragged":
        starts = self.offsets[numbers]
        lengths = self.offsets[numbers + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )


class HashIndex:
    """Finds the few of many hashes that equal stored ones; a bitmap turns most away at once."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes)
        self._keys = hashes[self._order]
        self._seen = np.zeros(1 << max(12, (16 * len(hashes)).bit_length()), bool)
        self._seen[self._slots(hashes)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & hashes.dtype.type(len(self._seen) - 1)).astype(np.intp)

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every equal pair, its place in ``hashes``, ascending, and among the stored ones."""
        places = np.flatnonzero(self._seen.take(self._slots(hashes)))
        if not len(places):
            return places, places
        first = np.searchsorted(self._keys, hashes[places])
        counts = np.searchsorted(self._keys, hashes[places], side="right") - first
        return np.repeat(places, counts), self._order[concat_ranges(first, counts)]
