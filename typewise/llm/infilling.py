"""Rearranging documents so that a model learns to fill in a missing middle.

A document is cut between two of its words into prefix, middle and suffix, and the middle moves to the
end, behind marks that tell the parts apart. The ends of the words of many documents are kept in one
compressed boundary set, which answers both cuts of all these documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typewise.llm.boundaries import BoundarySet
from typewise.llm.rows import packed, row_schema
from typewise.llm.words import CHUNK_BYTES, NOT_SPACE, Words, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
_MARKS = [x.encode() for x in (PREFIX, SUFFIX, MIDDLE)]
_OUTPUTS = "n long, form string, prefix_chars long, middle_chars long, output string"


def _draws(seed: int) -> list[Column]:
    """Four numbers below 2**32 that the seed and the row's doc_id alone decide."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row.doc_id").cast("string"), F.lit("")))
    digits = F.sha2(name, 256)
    return [F.conv(F.substring(digits, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]


def word_ends(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the tokens of each text end: a word with the white space before it, or white space at the end."""
    words = Words(data, bounds, NOT_SPACE)
    return np.union1d(words.ends, bounds[1:][np.diff(bounds) > 0])


def _cut(data: np.ndarray, bounds: np.ndarray, draws: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of tokens of each text, and where its prefix and its middle end."""
    ends = BoundarySet(word_ends(data, bounds))
    # No token reaches from one text into the next: those that end by a text's start are tokens of earlier texts.
    before = ends.rank(bounds)
    counts = np.diff(before)
    cuts = np.sort(np.stack([draws[0] % (counts + 1), draws[1] % (counts + 1)]), axis=0)
    places = np.tile(bounds[:-1], (2, 1))
    inside = cuts > 0
    places[inside] = ends.select((before[:-1] + cuts - 1)[inside])
    return counts, places[0], places[1]


def _infilled(column: pa.Array, draws: list[np.ndarray], percent: int, suffix_first: int) -> Iterator[tuple[int, int, list[pa.Array]]]:
    data, bounds = text_bytes(column)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, "right")) - 1)
        part, rows = data[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        drawn = [x[first:end] for x in draws]
        counts, prefix_end, middle_end = _cut(part, rows, drawn)
        chars = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
        text, forms, outputs = part.tobytes(), [], []
        for k, (start, stop) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist())):
            whole = text[start:stop]
            if not whole or drawn[2][k] % 100 >= percent or any(x in whole for x in _MARKS):
                forms.append(PLAIN)
                outputs.append(whole)
                continue
            prefix = PREFIX.encode() + text[start : prefix_end[k]]
            suffix = SUFFIX.encode() + text[middle_end[k] : stop]
            middle = MIDDLE.encode() + text[prefix_end[k] : middle_end[k]]
            forms.append(SUFFIX_FIRST if drawn[3][k] % 100 < suffix_first else PREFIX_FIRST)
            outputs.append(suffix + prefix + middle if forms[-1] == SUFFIX_FIRST else prefix + suffix + middle)
        plain = np.array([x == PLAIN for x in forms])
        yield first, end, [
            pa.array(counts),
            pa.array(forms, pa.string()),
            pa.array(chars[prefix_end] - chars[rows[:-1]], mask=plain),
            pa.array(chars[middle_end] - chars[prefix_end], mask=plain),
            pa.array(outputs, pa.binary()).view(pa.string()),
        ]
        first = end


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Each row of `docs` (doc_id, text and any other columns) as `row`, with its text rearranged as `output`.

    `percent` of the texts are cut at two places that `seed` and doc_id alone decide, so that a repeated run
    gives the same output; of those, `suffix_first` percent begin with the suffix (form `spm`), the others
    with the prefix (`psm`). The rest stay as they are (`plain`), as do empty texts and texts that hold one of
    the marks. `n` counts the text's tokens: words with the white space before them, and white space at the
    end. `prefix_chars` and `middle_chars` are lengths in code points, null for plain texts. A null text
    counts as an empty one; rows without a doc_id share one draw, rows with the same doc_id too.
    """
    schema, place = row_schema(docs, _OUTPUTS), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, *draws = batch.columns
            for first, end, arrays in _infilled(row.field(place), [np.asarray(x) for x in draws], percent, suffix_first):
                yield pa.record_batch([row.slice(first, end - first), *arrays], schema.names)

    return packed(docs).select("row", *_draws(seed)).mapInArrow(run, schema)


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(F.col(form) == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
        .when(F.col(form) == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1]))
        .otherwise(F.col(output))
    )
