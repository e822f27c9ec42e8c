"""A log-bilinear language model, trained with noise-contrastive estimation, that scores texts.

The most frequent words are symbols of their own; every other word belongs to one of a number of
classes by its last letters. The model predicts the next symbol from the vector of the one before
it. A word within a class gets its share of the class by add-one counts, with one share for all
unseen words. As there is a bounded number of symbols, one batch of matrix products gives the
normalised log-probabilities of every symbol after every other, and a text is scored by lookup.

Counts cover all training texts: words are counted in Spark, and pairs of neighbouring symbols are
summed over all partitions. Frequent words travel to the tasks as a table of bounded size; the counts
of all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typewise.llm.rows import beside_rows
from typewise.llm.staging import Stage
from typewise.llm.words import NOT_SPACE, Words, list_column, mix, word_chunks

OWN_SYMBOLS = 511
CLASSES = 128
END = OWN_SYMBOLS + CLASSES
SYMBOLS = END + 1
TABLE_WORDS = 400_000
VECTOR_SIZE = 32


def _classes(words: Words) -> np.ndarray:
    """Each word's class: a hash of its last three bytes."""
    last = np.zeros(len(words.ends), np.uint64)
    for back in (1, 2, 3):
        at = words.ends - back
        last = last * np.uint64(256) + np.where(at >= words.starts, words.data[np.maximum(at, 0)], 0).astype(np.uint64)
    return (mix(last) % np.uint64(CLASSES)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, kinds = [], []
        for _, _, words in word_chunks(batch.column(0), NOT_SPACE, lower=True):
            found.append(words.hashes())
            kinds.append(_classes(words))
        if found:
            words, first, counts = np.unique(np.concatenate(found), return_index=True, return_counts=True)
            kind = np.concatenate(kinds)[first]
            yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(kind), pa.array(counts)], ["word", "kind", "n"])


@dataclass
class _Vocabulary:
    """The most frequent words with their counts and symbols, in hash order."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray  # -1: the word has only its class

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, count (-1: not in the table) and symbol of each word."""
        hashes = words.hashes()
        if not len(self.words):
            return hashes, np.full(len(hashes), -1), OWN_SYMBOLS + _classes(words)
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[place] == hashes
        symbol = np.where(known, self.symbols[place], -1)
        return hashes, np.where(known, self.counts[place], -1), np.where(symbol >= 0, symbol, OWN_SYMBOLS + _classes(words))


def _with_ends(words: Words, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols with an end after each row, and the place of each row's end."""
    rows = len(words.counts)
    ends = words.bounds[1:] + np.arange(rows)
    out = np.full(len(symbols) + rows, END, np.int64)
    out[np.arange(len(symbols)) + np.repeat(np.arange(rows), words.counts)] = symbols
    return out, ends


def _count_pairs(vocabulary: _Vocabulary):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**2, np.int64)
        for batch in batches:
            for _, _, words in word_chunks(batch.column(0), NOT_SPACE, lower=True):
                symbols, _ = _with_ends(words, vocabulary.find(words)[2])
                before = np.append(END, symbols[:-1])
                total += np.bincount(before * SYMBOLS + symbols, minlength=len(total))
        pairs = np.flatnonzero(total)
        yield pa.record_batch([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    return count


def fit_symbols(pairs: np.ndarray, steps: int = 300, noise: int = 10) -> np.ndarray:
    """log10 of the chance of each symbol (column) after each other (row), from counts of pairs.

    Noise-contrastive estimation: the model learns to tell a pair of the corpus from `noise` symbols
    drawn by frequency. The gradient is taken over all pairs and the whole noise distribution at once.
    """
    share = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * SYMBOLS)
    # Rare contexts weigh more than their share, else they keep their random vectors.
    rows = pairs.sum(axis=1, keepdims=True)
    seen = pairs / np.maximum(rows, 1) * np.sqrt(rows / max(rows.sum(), 1))
    drawn = noise * share * np.sqrt(rows / max(rows.sum(), 1))
    random = np.random.default_rng(7)
    parts = [random.normal(0, 0.1, (SYMBOLS, VECTOR_SIZE)), random.normal(0, 0.1, (SYMBOLS, VECTOR_SIZE)), np.log(share)]
    first, second = [np.zeros_like(x) for x in parts], [np.zeros_like(x) for x in parts]
    offset = np.log(noise * share)
    for step in range(1, steps + 1):
        context, target, bias = parts
        real = 1 / (1 + np.exp(-np.clip(context @ target.T + bias - offset, -50, 50)))
        slope = seen * (1 - real) - drawn * real
        slopes = slope @ target - 1e-6 * context, slope.T @ context - 1e-6 * target, slope.sum(axis=0)
        for k, value in enumerate(slopes):
            first[k] += 0.1 * (value - first[k])
            second[k] += 0.01 * (value**2 - second[k])
            move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-9)
            parts[k] = parts[k] + 0.05 * (1 - step / (steps + 1)) * move
    scores = parts[0] @ parts[1].T + parts[2]
    top = scores.max(axis=1, keepdims=True)
    return (scores - top - np.log(np.exp(scores - top).sum(axis=1, keepdims=True))) / np.log(10)


def _score(vocabulary: _Vocabulary, table: np.ndarray, class_shares: np.ndarray, end_count: int):
    def score(column: pa.Array) -> Iterator[tuple[int, int, list[pa.Array]]]:
        for first, end, words in word_chunks(column, NOT_SPACE, lower=True):
            hashes, counts, own = vocabulary.find(words)
            symbols, ends = _with_ends(words, own)
            chances = table[np.append(END, symbols[:-1]), symbols]
            known = counts >= 0
            log_counts = np.log10(np.where(known, counts, 0) + 1.0)
            inside = np.where(own >= OWN_SYMBOLS, log_counts - class_shares[np.maximum(own - OWN_SYMBOLS, 0)], 0.0)

            def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])

            rare = np.concatenate([[0], np.cumsum(~known)])[words.bounds]
            yield first, end, [
                pa.array(words.counts.astype(np.int64) + 1),
                pa.array(sums(known, words.bounds).astype(np.int64) + int(end_count > 0)),
                pa.array(sums(log_counts, words.bounds) + np.log10(end_count + 1)),
                pa.array(sums(chances, np.append(0, ends + 1)) + sums(inside, words.bounds)),
                list_column(hashes[~known].view(np.int64), np.diff(rare)),
            ]

    return score


def text_scores(docs: DataFrame, examples: DataFrame, stage: Stage) -> DataFrame:
    """Each row of `docs` (doc_id, text and any other columns) as `row`, with its log10 probabilities.

    The model learns from every text of `examples` (text). Tokens are lower-cased words and one end per
    text, so a null or empty text has one token. n_tokens counts them and n_known those that occur in
    `examples`; train_tokens is their number there. base_score is the score by add-one word counts alone,
    score that of the model. doc_id has to be unique and not null.
    """
    examples = examples.select("text")
    counts = stage(
        examples.mapInArrow(_count_words, "word long, kind long, n long").groupBy("word", "kind").agg(F.sum("n").alias("n"))
    )
    level = F.floor(8 * F.log2("n"))
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    end_count, lowest, held = examples.count(), None, 0
    for x in sorted(levels, reverse=True):
        if (held := held + x.words) > TABLE_WORDS:
            break
        lowest = x.level
    in_table = level >= (lowest if lowest is not None else 1 << 20)
    frequent = counts.where(in_table).toPandas().sort_values(["n", "word"], ascending=[False, True])
    frequent["symbol"] = np.where(np.arange(len(frequent)) < OWN_SYMBOLS, np.arange(len(frequent)), -1)
    tokens, size = sum(x.n for x in levels) + end_count, sum(x.words for x in levels) + int(end_count > 0)
    frequent["word"] = frequent["word"].to_numpy(np.int64).view(np.uint64)
    frequent = frequent.sort_values("word")
    vocabulary = _Vocabulary(*(frequent[x].to_numpy() for x in ("word", "n", "symbol")))

    class_shares = np.ones(CLASSES)
    for x in counts.groupBy("kind").agg(F.sum(F.col("n") + 1).alias("n")).collect():
        class_shares[x.kind] += x.n
    own = frequent[frequent.symbol >= 0]
    np.subtract.at(class_shares, own["kind"].to_numpy(np.int64), own["n"].to_numpy() + 1)
    pairs = np.zeros(SYMBOLS**2)
    found = examples.mapInArrow(_count_pairs(vocabulary), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs[found["pair"].to_numpy(np.int64)] = found["n"]
    table = fit_symbols(pairs.reshape(SYMBOLS, SYMBOLS))

    scored = stage(
        beside_rows(
            docs,
            "text",
            "n_tokens long, n_known long, base double, chance double, rare array<long>",
            _score(vocabulary, table, np.log10(class_shares), end_count),
        )
    )
    rare = (
        scored.select(F.col("row.doc_id").alias("id"), F.explode("rare").alias("word"))
        .join(counts.where(~in_table).select("word", "n"), "word")
        .groupBy("id")
        .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("added"))
    )
    added = F.coalesce("added", F.lit(0.0))
    return scored.join(rare, F.col("row.doc_id") == rare.id, "left").select(
        "row",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + added - F.col("n_tokens") * F.log10(F.lit(float(tokens + size + 1)))).alias("base_score"),
        (F.col("chance") + added).alias("score"),
    )
