"""A compressed set of places in a text that tells how many lie before a place, and where the k-th is.

Places are kept in containers of 65,536 neighbouring ones, each in the smallest of three forms: a sorted
array, a bitmap or a list of runs. Running totals of their sizes lead to the container with the k-th
place; the search ends within it. All questions are answered for many places at once.
"""

from __future__ import annotations

import numpy as np

CONTAINER = 1 << 16
_WORD = 64


class _Array:
    """Few places: each as its two-byte distance from the container's start."""

    def __init__(self, values: np.ndarray):
        self.values = values.astype(np.uint16)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.values[ranks].astype(np.int64)

    def rank(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.values, places.astype(np.uint16), "right")


class _Bitmap:
    """Many scattered places: a bit each, with running totals for each 64 of them."""

    def __init__(self, values: np.ndarray):
        bits = np.zeros(CONTAINER, np.uint8)
        bits[values] = 1
        self.words = np.packbits(bits, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, ranks, "right") - 1
        bits = np.unpackbits(self.words[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        inside = np.cumsum(bits, axis=1, dtype=np.uint8) > (ranks - self.before[word])[:, None]
        return word * _WORD + inside.argmax(axis=1)

    def rank(self, places: np.ndarray) -> np.ndarray:
        word = places // _WORD
        up_to = np.uint64((1 << _WORD) - 1) >> (_WORD - 1 - places % _WORD).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & up_to)


class _Runs:
    """Places in long rows: the start of each run, with running totals of their lengths."""

    def __init__(self, starts: np.ndarray, lengths: np.ndarray):
        self.starts = starts
        self.before = np.concatenate([[0], np.cumsum(lengths)])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, ranks, "right") - 1
        return self.starts[run] + ranks - self.before[run]

    def rank(self, places: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.starts, places, "right") - 1
        inside = np.minimum(self.before[run] + places - self.starts[run] + 1, self.before[run + 1])
        return np.where(run < 0, 0, inside)


def _container(values: np.ndarray) -> _Array | _Bitmap | _Runs:
    begins = np.flatnonzero(np.diff(values, prepend=-2) != 1)
    sizes = {_Runs: 4 * len(begins), _Array: 2 * len(values), _Bitmap: CONTAINER // 8}
    form = min(sizes, key=sizes.get)
    return form(values[begins], np.diff(begins, append=len(values))) if form is _Runs else form(values)


class BoundarySet:
    """The places in `values`, which are sorted and all different."""

    def __init__(self, values: np.ndarray):
        self.keys, first = np.unique(values // CONTAINER, return_index=True)
        self.before = np.append(first, len(values)).astype(np.int64)
        self.containers = [_container(part % CONTAINER) for part in np.split(values, first[1:])] if len(values) else []

    def _answer(self, method: str, places: np.ndarray, containers: np.ndarray) -> np.ndarray:
        found = np.zeros(len(places), np.int64)
        for number in np.unique(containers):
            asked = containers == number
            found[asked] = getattr(self.containers[number], method)(places[asked])
        return found

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The places that have `ranks` others before them."""
        container = np.searchsorted(self.before, ranks, "right") - 1
        return self.keys[container] * CONTAINER + self._answer("select", ranks - self.before[container], container)

    def rank(self, places: np.ndarray) -> np.ndarray:
        """How many places of the set are at or before each of `places`."""
        container = np.searchsorted(self.keys, places // CONTAINER)
        found, inside = self.before[container].copy(), np.zeros(len(places), bool)
        known = container < len(self.keys)
        inside[known] = self.keys[container[known]] == places[known] // CONTAINER
        found[inside] += self._answer("rank", places[inside] % CONTAINER, container[inside])
        return found
