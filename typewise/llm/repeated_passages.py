"""Removal of passages that already stand in an earlier document, found through suffix trees.

A passage of `size` words that two documents share is an inner node of depth `size` in the suffix
tree of all texts. The tree is built in pieces that Spark can spread and that never need a whole
prefix group in memory:

1. Suffixes are split by prefix. The prefix of a window is its word sequence of ten words with the
   least hash, so neighbouring windows mostly have the same one and are handled as one region, and
   equal windows fall under the same prefix. A prefix found in one region only has no inner node.
2. Under a prefix, equal regions are a deep node at once: all their windows repeat. This settles
   copies and long common passages without looking at single windows.
3. Regions that differ are split by a longer prefix, the full windows. Suffixes that share one meet
   in a node, and its first document keeps the passage.

Nodes are told apart by two hashes of 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typewise.llm.rows import row_schema, with_keys
from typewise.llm.staging import Stage
from typewise.llm.words import NOT_SPACE, Words, list_rows, run_hashes, text_bytes, word_chunks

PREFIX_WORDS = 10


def _window_prefixes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the first word of every window, and each window's prefix: its least gram hash."""
    hashes = words.hashes()
    firsts = words.windows(size)
    if not len(firsts):
        return hashes, firsts, np.zeros(0, np.uint64)
    gram = min(PREFIX_WORDS, size)
    starts = np.arange(len(hashes) - gram + 1)
    least, width, wanted = run_hashes(hashes, starts, starts + gram), 1, size - gram + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return hashes, firsts, least[firsts]


def _changes(*keys: np.ndarray) -> np.ndarray:
    new = np.ones(len(keys[0]), bool)
    new[1:] = False
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return new


def _known_repeats(doc: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Which rows have the same keys as a row of an earlier document among them."""
    order = np.lexsort((doc, *keys))
    new = _changes(*(x[order] for x in keys))
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    known = np.zeros(len(doc), bool)
    known[order] = doc[order] > doc[order][first]
    return known


def _spread(key: str) -> Column:
    """Where a row meets the others of its key; known repeats have their answer and go anywhere.

    So a passage that very many documents share sends few rows to one task.
    """
    return F.when(F.col("known"), F.xxhash64("doc_id", "start")).otherwise(F.col(key))


def _regions(size: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for row, _, words in word_chunks(batch.column(1), NOT_SPACE):
                hashes, firsts, prefix = _window_prefixes(words, size)
                if not len(firsts):
                    continue
                new = np.concatenate([[True], (prefix[1:] != prefix[:-1]) | (firsts[1:] != firsts[:-1] + 1)])
                at = np.flatnonzero(new)
                count = np.diff(np.append(at, len(firsts)))
                owner = np.searchsorted(words.bounds, firsts[at], "right") - 1
                region = run_hashes(hashes, firsts[at], firsts[at] + count + size - 1)
                doc = ids[row + owner]
                yield pa.record_batch(
                    [
                        pa.array(prefix[at].view(np.int64)),
                        pa.array(region.view(np.int64)),
                        pa.array(doc),
                        pa.array((firsts[at] - words.bounds[owner]).astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                        pa.array(_known_repeats(doc, region, prefix[at])),
                    ],
                    ["prefix", "region", "doc_id", "start", "count", "known"],
                )

    return find


def _compare_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From regions ordered by (prefix, region, doc_id): which repeat whole, and which stay open.

    A region repeats if an earlier document holds the same one. The others stay open if their
    prefix also begins other regions. What is carried to the next batch are the rows of the last
    prefix that later rows can still be compared with: those of its first and its last region
    that stand in the region's first document.
    """
    held = None
    for batch in batches:
        columns = [np.asarray(x) for x in batch.columns]
        sent = np.zeros(batch.num_rows, bool)
        if held is not None:
            columns = [np.concatenate(x) for x in zip(held[0], columns, strict=True)]
            sent = np.concatenate([held[1], sent])
        prefix, region, doc, start, count, known = columns
        if not len(prefix):
            continue
        new_prefix, new_region = _changes(prefix), _changes(prefix, region)
        first = np.flatnonzero(new_region)[np.cumsum(new_region) - 1]
        repeats = known | (doc > doc[first])
        group = np.cumsum(new_prefix) - 1
        many = np.bincount(group, new_region)[group] > 1
        is_open = many & ~repeats
        last = group == group[-1]
        out = (repeats | is_open) & ~sent
        sent = sent | out
        lone = np.flatnonzero(new_prefix)[group]
        keep = last & ~repeats & ((first == first[-1]) | (np.arange(len(doc)) == lone))
        held = [x[keep] for x in columns], sent[keep]
        yield pa.record_batch(
            [pa.array(doc[out]), pa.array(start[out]), pa.array(count[out]), pa.array(is_open[out])],
            ["doc_id", "start", "count", "open"],
        )


def _open_windows(size: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0))
            spans, span_bounds = list_rows(batch.column(2))
            for row, end, words in word_chunks(batch.column(1), NOT_SPACE):
                hashes, firsts, prefix = _window_prefixes(words, size)
                mine = spans[span_bounds[row] : span_bounds[end]]
                count = mine & 0xFFFFFFFF
                owner = np.repeat(np.arange(end - row), np.diff(span_bounds[row : end + 1]))
                at = np.repeat(words.bounds[owner] + (mine >> 32) - np.cumsum(count) + count, count) + np.arange(count.sum())
                doc = ids[row + np.repeat(owner, count)]
                first = words.bounds[np.repeat(owner, count)]
                window, prefix = run_hashes(hashes, at, at + size), prefix[np.searchsorted(firsts, at)]
                yield pa.record_batch(
                    [
                        pa.array(window.view(np.int64)),
                        pa.array(prefix.view(np.int64)),
                        pa.array(doc),
                        pa.array((at - first).astype(np.int32)),
                        pa.array(_known_repeats(doc, prefix, window)),
                    ],
                    ["window", "prefix", "doc_id", "start", "known"],
                )

    return windows


def _later_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From windows ordered by (window, prefix, doc_id): those that an earlier document has too."""
    held = None
    for batch in batches:
        columns = [np.asarray(x) for x in batch.columns]
        if held is not None:
            columns = [np.append(x, y) for x, y in zip(held, columns, strict=True)]
        window, prefix, doc, start, known = columns
        if not len(window):
            continue
        new = _changes(window, prefix)
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = known | (doc > doc[first])
        held = [*(x[first[-1] : first[-1] + 1] for x in columns[:-1]), np.zeros(1, bool)]
        yield pa.record_batch([pa.array(doc[later]), pa.array(start[later])], ["doc_id", "start"])


def _cut(size: int, place: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0)
            data, bounds = text_bytes(rows.field(place))
            spans, span_bounds = list_rows(batch.column(1))
            text, n_words, n_removed = [], [], []
            for k in range(batch.num_rows):
                words = data[bounds[k] : bounds[k + 1]].tobytes().split()
                n_words.append(len(words))
                mine = spans[span_bounds[k] : span_bounds[k + 1]]
                if len(mine):
                    start = mine >> 32
                    end = start + (mine & 0xFFFFFFFF) + size - 1
                    depth = np.bincount(start, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                text.append(b" ".join(words))
            yield pa.record_batch(
                [rows, pa.array(text, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                ["row", "kept", "n_words", "n_removed"],
            )

    return cut


def without_repeated_passages(docs: DataFrame, stage: Stage, size: int = 50) -> DataFrame:
    """Each row of `docs` as `row`, with its text without repeated passages as `kept`.

    `docs` has doc_id, text and any other columns. Words are runs of characters other than ASCII white
    space. A word goes if it lies in a run of `size` words that also stands in an earlier document, as
    the texts came in; the first document keeps its passage, and so does a document that only repeats
    itself. Documents are in the order of doc_id, those without one last; each row is a document of its
    own, also if its doc_id is repeated. `kept` joins the other words by one space. n_words
    and n_removed count words. A null, empty or shorter text loses nothing; null gives an empty `kept`.
    """
    rows = with_keys(docs, stage)
    texts = rows.select(F.col("key").alias("doc_id"), "row.text")
    order = ["prefix", "region", "doc_id", "start"]
    found = stage(
        texts.mapInArrow(_regions(size), "prefix long, region long, doc_id long, start int, count int, known boolean")
        .repartition(_spread("prefix"))
        .sortWithinPartitions(*order)
        .mapInArrow(_compare_regions, "doc_id long, start int, count int, open boolean")
    )
    span = F.expr("shiftleft(bigint(start), 32) + count").alias("span")
    still_open = found.where("open").select("doc_id", span).groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    later = stage(
        texts.join(still_open, "doc_id")
        .select("doc_id", "text", "spans")
        .mapInArrow(_open_windows(size), "window long, prefix long, doc_id long, start int, known boolean")
        .repartition(_spread("window"))
        .sortWithinPartitions("window", "prefix", "doc_id")
        .mapInArrow(_later_windows, "doc_id long, start int")
    )
    cuts = (
        found.where("not open")
        .select("doc_id", span)
        .union(later.withColumn("count", F.lit(1)).select("doc_id", span))
        .groupBy("doc_id")
        .agg(F.collect_list("span").alias("spans"))
    )
    cut_rows = rows.join(cuts, rows.key == cuts.doc_id, "left").select(
        "row", F.coalesce("spans", F.array().cast("array<long>")).alias("spans")
    )
    schema = row_schema(docs, "kept string, n_words long, n_removed long")
    return cut_rows.mapInArrow(_cut(size, docs.columns.index("text")), schema)
