"""Words, shingles and their hashes for whole Arrow text columns, without a Python object per word.

Texts are read as the UTF-8 bytes of an Arrow column. Splitting, lower-casing and hashing are numpy
operations over many documents at once; a null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
LOWER_CASE = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
# Runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
# Runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | ((_BYTES >= 65) & (_BYTES <= 90)) | (_BYTES >= 128)

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, 2 * CHUNK_BYTES)
        steps = np.full(size, _BASE, np.uint64)
        back = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        steps[0] = back[0] = 1
        _powers, _inverses = np.cumprod(steps), np.cumprod(back)
    return _powers, _inverses


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RunHashes:
    """Hashes of runs values[start:end], equal for equal runs wherever they stand."""

    def __init__(self, values: np.ndarray):
        powers, self.inverses = _power_tables(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run values[start:end], equal for equal runs wherever they stand."""
    return RunHashes(values)(starts, ends)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the bounds of each row in them."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), bounds


class Words:
    """The words of some consecutive rows: spans in `data`, hashes, and `bounds` of each row's words."""

    def __init__(self, data: np.ndarray, rows: np.ndarray, is_word: np.ndarray):
        self.data, self.rows = data, rows
        inside = is_word[data]
        before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = rows[(rows > 0) & (rows < len(data))]
        before[edges] = False
        after[edges - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.bounds = np.searchsorted(self.starts, rows)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return run_hashes(self.data.astype(np.uint64) + np.uint64(1), self.starts, self.ends)

    def windows(self, size: int) -> np.ndarray:
        """The first word of every run of `size` words within one row."""
        room = np.maximum(self.counts - size + 1, 0)
        firsts = np.repeat(self.bounds[:-1] - np.concatenate([[0], np.cumsum(room)[:-1]]), room)
        return firsts + np.arange(room.sum())


def word_chunks(
    column: pa.Array, is_word: np.ndarray, lower: bool = False, limit: int = CHUNK_BYTES
) -> Iterator[tuple[int, int, Words]]:
    """(first row, end row, words) for groups of whole rows of about `limit` bytes."""
    data, bounds = text_bytes(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        part = data[bounds[row] : bounds[end]]
        yield row, end, Words(LOWER_CASE[part] if lower else part, bounds[row : end + 1] - bounds[row], is_word)
        row = end


def list_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A list column from the rows' values one after another and their lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def list_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column without nulls, and the bounds of each row in them."""
    bounds = np.asarray(column.offsets).astype(np.int64)
    return np.asarray(column.values), bounds
