"""Verbatim matches between documents and benchmark items, found in suffix arrays of the documents.

The documents are indexed shard by shard: a suffix array lists the word positions of a shard in the
order of the word sequences that begin there. Every suffix of the benchmark is looked up in it by
binary search, which gives all places of a match at once. Suffixes with a word that the benchmark
doesn't have within the length of a match are left out, as no search could end there.

The benchmark travels to the tasks in blocks of bounded size, so it may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typewise.llm.rows import beside_rows
from typewise.llm.words import ALPHANUMERIC, Words, word_chunks

BLOCK_BYTES = 16 << 20
SHARD_BYTES = 2 << 20


class _Block:
    """Some benchmark items: their distinct words in hash order, and their suffixes by match length."""

    def __init__(self, ids: list[str | None], texts: list[str], size: int):
        names = sorted({x for x in ids if x is not None})
        place = {x: k for k, x in enumerate(names)}
        self.names = pa.array(names, pa.string())
        items = np.array([place.get(x, -1) for x in ids], np.int64)
        (_, _, words), *rest = word_chunks(pa.array(texts), ALPHANUMERIC, lower=True, limit=1 << 40)
        hashes = words.hashes()
        self.vocabulary, ranks = np.unique(hashes, return_inverse=True)
        lengths = np.minimum(words.counts, size)
        self.suffixes = {}
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            room = words.counts[rows] - length + 1
            at = np.repeat(words.bounds[rows] - np.cumsum(room) + room, room) + np.arange(room.sum())
            self.suffixes[int(length)] = _keys(ranks + 1, at, length), np.repeat(items[rows], room), at


def _keys(ranks: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The words ranks[i : i + length] for each i as bytes that sort like the word sequence."""
    table = ranks.astype(">u4")[at[:, None] + np.arange(length)]
    return np.ascontiguousarray(table).view(f"S{4 * length}").ravel()


def _matches(words: Words, hashes: np.ndarray, block: _Block) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(length, document word, benchmark word, item) of all matches of windows of each length."""
    if not len(block.vocabulary):
        return
    rank = np.minimum(np.searchsorted(block.vocabulary, hashes), len(block.vocabulary) - 1)
    known = block.vocabulary[rank] == hashes
    so_far = np.concatenate([[0], np.cumsum(known)])
    for length, (keys, items, places) in block.suffixes.items():
        starts = words.windows(length)
        starts = starts[so_far[starts + length] - so_far[starts] == length]
        if not len(starts):
            continue
        suffixes = _keys(rank + 1, starts, length)
        order = np.argsort(suffixes, kind="stable")
        low = np.searchsorted(suffixes, keys, "left", sorter=order)
        count = np.searchsorted(suffixes, keys, "right", sorter=order) - low
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        yield length, starts[order[at]], np.repeat(places, count), np.repeat(items, count)


def _overlap(blocks: list, size: int):
    def compute(column: pa.Array) -> Iterator[tuple[int, int, list[pa.Array]]]:
        for first, end, words in word_chunks(column, ALPHANUMERIC, lower=True, limit=SHARD_BYTES):
            hashes, rows = words.hashes(), end - first
            depth = np.zeros(len(hashes) + 1, np.int64)
            longest, longest_at = np.zeros(rows, np.int64), np.full(rows, -1, np.int64)
            lists, names = [[] for _ in range(rows)], []
            for shared in blocks if len(hashes) else []:
                block = shared.value
                for length, at, place, item in _matches(words, hashes, block):
                    depth += np.bincount(at, minlength=len(depth)) - np.bincount(at + length, minlength=len(depth))
                    # A longer match is a chain of windows that move on together in both texts.
                    order = np.lexsort((at, at - place))
                    at, place, item = at[order], place[order], item[order]
                    new = np.ones(len(at) + 1, bool)
                    new[1:-1] = (at[1:] != at[:-1] + 1) | (place[1:] != place[:-1] + 1) | (length < size)
                    begins = np.flatnonzero(new)
                    run, start = np.diff(begins) + length - 1, at[begins[:-1]]
                    owner = np.searchsorted(words.bounds, start, "right") - 1
                    best = np.lexsort((-start, run))
                    better = run[best] > longest[owner[best]]
                    longest[owner[best[better]]] = run[best[better]]
                    longest_at[owner[best[better]]] = (start - words.bounds[owner])[best[better]]
                    owner = np.searchsorted(words.bounds, at, "right") - 1
                    for row, name in np.unique(np.stack([owner, item])[:, item >= 0], axis=1).T:
                        lists[row].append(block.names[int(name)].as_py())
            hit = np.concatenate([[0], np.cumsum(np.cumsum(depth[:-1]) > 0)])
            yield first, end, [
                pa.array(words.counts.astype(np.int64)),
                pa.array(hit[words.bounds[1:]] - hit[words.bounds[:-1]]),
                pa.array([sorted(set(x)) for x in lists], pa.list_(pa.string())),
                pa.array(longest),
                pa.array(longest_at),
            ]

    return compute


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Each row of `docs` (text and any other columns) as `row`, with what it has of the benchmark.

    Words are runs of letters, digits and characters beyond ASCII, in lower case. A match is a run of
    `size` words of an item of `benchmark` (item_id, text), or the whole of a shorter item. n_words and
    n_hit count the document's words and those within a match; `items` lists the items with a match,
    once each, in string order; `longest` is the length in words of the longest match and `longest_at`
    its first word (0 and -1 without one). Null and empty texts have no words and match nothing. An
    item without an id counts for n_hit but isn't listed; rows with the same id are one item.
    """
    context = docs.sparkSession.sparkContext
    blocks, ids, texts, held = [], [], [], 0
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    for name, text in items.toLocalIterator():
        ids.append(name)
        texts.append(text)
        held += len(text)
        if held >= BLOCK_BYTES:
            blocks.append(context.broadcast(_Block(ids, texts, size)))
            ids, texts, held = [], [], 0
    if ids:
        blocks.append(context.broadcast(_Block(ids, texts, size)))
    outputs = "n_words long, n_hit long, items array<string>, longest long, longest_at long"
    return beside_rows(docs, "text", outputs, _overlap(blocks, size))
