"""Counts of the terms that occur in enough documents of their group, without counting all the others.

Most different terms of a large collection are rare. Counting them all only to drop them would shuffle
far more than is kept. Instead the beginnings of terms are counted first, level by level: a beginning
that occurs in too few documents is given up with all terms that have it, the others are extended. Only
complete terms whose beginnings all pass are counted by name.

The beginnings that pass travel to the next level as marks in a table of fixed size. Two of them may
share a mark. That only lets some rare terms stay until the exact count at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typewise.llm.marks import is_marked, marks_of
from typewise.llm.words import CHUNK_BYTES, LOWER_CASE, RunHashes, Words, mix, word_chunks

# Lengths in bytes of the beginnings that are counted. Shorter ones are nearly all frequent.
LEVELS = (6, 12)
# Entries that a task gathers before it passes them on.
GATHERED = 1 << 18

_BYTES = np.arange(256)
LETTERS = ((LOWER_CASE >= 97) & (LOWER_CASE <= 122)) | (_BYTES >= 128)


class _OpenWords:
    """The words of some documents that have a marked beginning: their places `at` and documents `rows`."""

    def __init__(self, words: Words, groups: np.ndarray, marks: np.ndarray | None, length: int):
        self.words, self.groups = words, groups
        self.hashes = RunHashes(words.data.astype(np.uint64) + np.uint64(1))
        self.at, self.rows = np.arange(len(words.starts)), np.repeat(np.arange(len(groups)), words.counts)
        if marks is not None:
            passed = is_marked(marks, self.beginnings(length))
            self.at, self.rows = self.at[passed], self.rows[passed]

    def beginnings(self, length: int) -> np.ndarray:
        """A hash of the first `length` bytes of each word and its document's group."""
        starts, ends = self.words.starts[self.at], self.words.ends[self.at]
        return mix(self.hashes(starts, np.minimum(starts + length, ends)) ^ self.groups[self.rows])


def _tally(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys, the number of rows that have each, and how often each occurs; rows ascend."""
    order = np.argsort(keys, kind="stable")
    keys, rows = keys[order], rows[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    new = np.ones(len(keys), np.int64)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    docs = np.add.reduceat(new, first) if len(keys) else new
    return keys[first], docs, np.diff(first, append=len(keys))


def _gathered(tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """The counts `n` of each `hash` added up, as far as they fit into memory together."""

    def added(parts: list[pa.Table]) -> pa.Table:
        found = pa.concat_tables(parts).group_by("hash", use_threads=False).aggregate([("n", "sum")])
        return found.select(["hash", "n_sum"]).rename_columns(["hash", "n"])

    held, size = [], 0
    for table in tables:
        held.append(table)
        size += len(table)
        if size > GATHERED:
            held = [added(held)]
            size = len(held[0])
            if size > GATHERED // 2:
                yield from held[0].to_batches()
                held, size = [], 0
    if held:
        yield from added(held).to_batches()


def _beginning_counts(docs: DataFrame, length: int, marks: np.ndarray | None, before: int) -> DataFrame:
    """hash and n, the number of documents, of each beginning of `length` bytes that extends a marked one."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            groups = np.asarray(batch["key"]).view(np.uint64)
            for first, end, words in word_chunks(batch["text"], LETTERS, lower=True):
                open_words = _OpenWords(words, groups[first:end], marks, before)
                found, docs_with, _ = _tally(open_words.beginnings(length), open_words.rows)
                yield pa.table({"hash": found.view(np.int64), "n": docs_with})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _gathered(counts(batches))

    return docs.select("key", "text").mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _chosen(words: Words, at: np.ndarray) -> pa.DictionaryArray:
    """The words with the numbers `at` as strings."""
    lengths = words.ends[at] - words.starts[at]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    data = words.data[np.repeat(words.starts[at] - bounds[:-1], lengths) + np.arange(bounds[-1])]
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.LargeStringArray.from_buffers(len(at), *buffers[1:]).dictionary_encode()


def _term_counts(docs: DataFrame, marks: np.ndarray, length: int) -> DataFrame:
    """Documents and occurrences of each complete term with a marked beginning, by lang and source."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, source = (batch[x].dictionary_encode() for x in ("lang", "source"))
            width = max(len(source.dictionary), 1)
            cells = np.asarray(lang.indices).astype(np.int64) * width + np.asarray(source.indices)
            groups = np.asarray(batch["key"]).view(np.uint64)
            for first, end, words in word_chunks(batch["text"], LETTERS, lower=True, limit=2 * CHUNK_BYTES):
                open_words = _OpenWords(words, groups[first:end], marks, length)
                rows, terms = open_words.rows, _chosen(words, open_words.at)
                size = max(len(terms.dictionary), 1)
                found, n_docs, n = _tally(cells[first:end][rows] * size + np.asarray(terms.indices), rows)
                cell = found // size
                columns = [
                    lang.dictionary.take(pa.array(cell // width)),
                    source.dictionary.take(pa.array(cell % width)),
                    terms.dictionary.take(pa.array(found % size)).cast(pa.string()),
                ]
                yield pa.record_batch([*columns, pa.array(n_docs), pa.array(n)], ["lang", "source", "term", "docs", "n"])

    found = docs.select("lang", "source", "key", "text").mapInArrow(run, "lang string, source string, term string, docs long, n long")
    return found.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))


def frequent_term_counts(docs: DataFrame, least: int) -> DataFrame:
    """Counts of terms by lang and source, for all terms in `least` or more documents of their lang.

    `docs` has the columns lang, source and text without nulls. A term is a run of ASCII letters, in lower
    case, and characters beyond ASCII. Columns: lang, source, term, docs, n (occurrences). Some rarer terms
    are there as well; the sum of `docs` over a lang tells them apart.
    """
    docs = docs.select("lang", "source", "text", F.xxhash64("lang").alias("key"))
    marks, before = None, 0
    for length in LEVELS:
        marks = marks_of(_beginning_counts(docs, length, marks, before).where(F.col("n") >= least))
        before = length
    return _term_counts(docs, marks, before)
