"""Language identification with hyperdimensional profiles.

Every letter has a vector of ones and minus ones, drawn by a hash of its code point. A run of three letters is the product of
their vectors, each rotated by its place, so that order matters. The sum of a text's runs is its
profile; the sum over all texts of a language is the language's prototype. A text gets the language
whose prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typewise.llm.rows import beside_rows
from typewise.llm.words import CHUNK_BYTES, mix, text_bytes

SIZE = 512
SYMBOLS = 0x40000
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """The symbol of each character up to U+3FFFF: the code point of a letter in lower case, 0 for all else.

    There are no letters beyond, so the last entry stands for all other characters.
    """
    table = np.zeros(SYMBOLS, np.int32)
    for code in range(len(table)):
        if (char := chr(code)).isalpha():
            table[code] = ord(char.lower()[0])
    return table


def _run_vectors(runs: np.ndarray) -> np.ndarray:
    """The vector of each run: the product of its symbols' vectors, each rotated by its place."""
    places = np.stack([runs // SYMBOLS**2, runs // SYMBOLS % SYMBOLS, runs % SYMBOLS])
    symbols, at = np.unique(places, return_inverse=True)
    first, second, third = at.reshape(places.shape)
    words = SIZE // 64
    bits = mix((1 + symbols[:, None] * words + np.arange(words)).astype(np.uint64))
    vectors = np.unpackbits(bits.view(np.uint8), axis=1).astype(np.float32) * 2 - 1
    return np.roll(vectors, 2, axis=1)[first] * np.roll(vectors, 1, axis=1)[second] * vectors[third]


def _runs(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, end row, row of each run, run, letters of each row); spaces count, two in a row don't."""
    data, bounds = text_bytes(column)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, "right")) - 1)
        part = data[bounds[first] : bounds[end]]
        codes = np.frombuffer(part.tobytes().decode().encode("utf-32-le"), np.uint32)
        starts = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])[bounds[first : end + 1] - bounds[first]]
        symbols = _letters()[np.minimum(codes, len(_letters()) - 1)]
        letters = np.diff(np.concatenate([[0], np.cumsum(symbols > 0)])[starts])
        rows = np.repeat(np.arange(end - first), np.diff(starts))
        # Each text begins and ends with a space; all else but letters is one space.
        places = np.arange(len(symbols)) + 2 * rows + 1
        padded = np.zeros(len(symbols) + 2 * (end - first), np.int64)
        padded[places] = symbols
        owner = np.repeat(np.arange(end - first), np.diff(starts) + 2)
        keep = np.ones(len(padded), bool)
        keep[1:] = (padded[1:] > 0) | (padded[:-1] > 0) | (owner[1:] != owner[:-1])
        padded, owner = padded[keep], owner[keep]
        runs = (padded[:-2] * SYMBOLS + padded[1:-1]) * SYMBOLS + padded[2:]
        whole = owner[:-2] == owner[2:]
        yield first, end, owner[:-2][whole], runs[whole], letters
        first = end


def _profiles(groups: np.ndarray, runs: np.ndarray, count: int) -> np.ndarray:
    """The sum of the run vectors of each of `count` groups."""
    known, place = np.unique(runs, return_inverse=True)
    total = np.zeros((count, SIZE), np.float32)
    table = np.bincount(groups * len(known) + place, minlength=count * len(known)).reshape(count, -1).astype(np.float32)
    for at in range(0, len(known), 8192):
        total += table[:, at : at + 8192] @ _run_vectors(known[at : at + 8192])
    return total


def language_prototypes(examples: DataFrame) -> dict[str, np.ndarray]:
    """The prototype of each language in `examples` (text, lang), from every row whose lang isn't null."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for first, end, rows, runs, _ in _runs(batch.column(0)):
                names = sorted(set(langs[first:end]))
                group = np.array([names.index(x) for x in langs[first:end]])
                for name, vector in zip(names, _profiles(group[rows], runs, len(names)), strict=True):
                    sums[name] = sums.get(name, 0) + vector.astype(np.float64)
        yield pa.record_batch([pa.array(list(sums), pa.string()), pa.array([list(x) for x in sums.values()], pa.list_(pa.float64()))], ["lang", "sums"])

    rows = (
        examples.where("lang is not null")
        .select("text", "lang")
        .mapInArrow(bundle, "lang string, sums array<double>")
        .select("lang", F.posexplode("sums").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "value"))), lambda x: x.value).alias("sums"))
        .collect()
    )
    return {x.lang: np.array(x.sums) for x in rows}


def predicted_languages(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Each row of `docs` (text and any other columns) as `row`, with its language as `lang_pred`.

    `score` is the cosine with the language's prototype, at least 0. Texts without a letter and null
    texts get `und` and 0, as do all if `examples` (text, lang) name no language. Of equal cosines the
    first language in string order wins.
    """
    prototypes = language_prototypes(examples)
    names = sorted(name for name, vector in prototypes.items() if vector.any())
    table = np.array([prototypes[x] / np.linalg.norm(prototypes[x]) for x in names]).reshape(-1, SIZE)

    def predict(column: pa.Array) -> Iterator[tuple[int, int, list[pa.Array]]]:
        for first, end, rows, runs, letters in _runs(column):
            profiles = _profiles(rows, runs, end - first)
            cosines = profiles @ table.T / np.maximum(np.linalg.norm(profiles, axis=1), 1e-9)[:, None]
            clear = letters > 0 if names else np.zeros(end - first, bool)
            best = cosines.argmax(axis=1) if names else np.zeros(end - first, int)
            score = np.clip(cosines[np.arange(end - first), best], 0, 1) if names else np.zeros(end - first)
            langs = [names[k] if ok else UNKNOWN for k, ok in zip(best, clear, strict=True)]
            yield first, end, [pa.array(langs, pa.string()), pa.array(np.where(clear, score, 0.0).astype(float))]

    return beside_rows(docs, "text", "lang_pred string, score double", predict)
