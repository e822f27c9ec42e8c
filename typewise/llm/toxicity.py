"""Toxicity scores of texts from boosted trees over a few dense features.

The lexicon of insults is learned from labelled texts: words that occur far more often in toxic
ones. Features of a text are the density and number of lexicon words, also when letters are replaced
by look-alike digits and signs, how many stand near a second-person pronoun, and the rates of
capitals, exclamation and question marks and of words that mix letters with digits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typewise.llm.boosting import BoostedTrees
from typewise.llm.rows import beside_rows
from typewise.llm.words import ALPHANUMERIC, word_chunks

# Digits and signs that stand for letters in disguised words.
LOOK_ALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre ti tú usted ustedes vos".split()
# Characters beyond ASCII that are no part of a word, such as typographic quotes, for RE2.
OTHER_SIGNS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"
NEAR_WORDS = 5
LEAST_RATIO = 20


def _hashes(words: list[str]) -> np.ndarray:
    return np.unique(np.concatenate([x.hashes() for _, _, x in word_chunks(pa.array(words, pa.string()), ALPHANUMERIC)] or [np.zeros(0, np.uint64)]))


def _features(lexicon: np.ndarray, pronouns: np.ndarray):
    disguise = np.arange(256, dtype=np.uint8)
    for sign, letter in LOOK_ALIKES.items():
        disguise[ord(sign)] = ord(letter)
    with_signs = ALPHANUMERIC.copy()
    with_signs[[ord("@"), ord("$")]] = True
    letters = ALPHANUMERIC.copy()
    letters[48:58] = False
    marks = np.zeros(256, bool)
    marks[[ord("!"), ord("?")]] = True

    def rate(flags: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[rows])

    def compute(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
        for first, end, cased in word_chunks(column, ALPHANUMERIC):
            lowered = pc.utf8_lower(pc.replace_substring_regex(column.slice(first, end - first), OTHER_SIGNS, " "))
            ((_, _, words),) = word_chunks(lowered, ALPHANUMERIC, limit=1 << 40)
            ((_, _, disguised),) = word_chunks(lowered, with_signs, limit=1 << 40)
            hashes = words.hashes()
            insult = np.isin(hashes, lexicon)
            near = np.concatenate([[0], np.cumsum(np.isin(hashes, pronouns))])
            at = np.flatnonzero(insult)
            owner = np.searchsorted(words.bounds, at, "right") - 1
            low = np.maximum(at - NEAR_WORDS, words.bounds[owner])
            high = np.minimum(at + NEAR_WORDS + 1, words.bounds[owner + 1])
            beside = np.bincount(owner[near[high] > near[low]], minlength=end - first)
            hits = rate(insult, words.bounds)
            has_digit = np.concatenate([[0], np.cumsum(~letters[disguised.data])])
            has_digit = has_digit[disguised.ends] > has_digit[disguised.starts]
            disguised.data = disguise[disguised.data]
            hidden = np.isin(disguised.hashes(), lexicon) & has_digit
            total, size = np.maximum(words.counts, 1), np.maximum(np.diff(words.rows), 1)
            hidden_hits = rate(hidden, disguised.bounds)
            yield first, end, np.stack(
                [
                    hits / total,
                    np.log1p(hits),
                    hidden_hits / total,
                    np.log1p(hidden_hits),
                    beside / total,
                    rate((cased.data >= 65) & (cased.data <= 90), cased.rows) / size,
                    rate(marks[cased.data], cased.rows) / size,
                    rate(has_digit, disguised.bounds) / total,
                    np.log1p(words.counts),
                ],
                axis=1,
            )

    return compute


def insult_lexicon(examples: DataFrame) -> list[str]:
    """The words that mark toxic rows of `examples` (text, toxic) clearly.

    A word counts once a text. It is listed if its share of toxic texts is ten times its share of the
    others or more, and if chance can't explain this: a likelihood ratio of LEAST_RATIO or more.
    """
    words = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+"))).alias("word")
    counts = (
        examples.select(words, "toxic")
        .where("word <> ''")
        .groupBy("word")
        .agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))
        .where("bad > 0")
    )
    sizes = examples.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    odds = F.expr(f"(bad / {max(sizes[0], 1)}) / ((good + 0.5) / {max(sizes[1], 1)})")
    rate = min(max(sizes[0] / max(sum(sizes), 1), 1e-6), 1 - 1e-6)
    ratio = F.expr(
        f"2 * (bad * ln(bad / ((bad + good) * {rate})) + good * ln(greatest(good, 1) / ((bad + good) * {1 - rate})))"
    )
    return [x.word for x in counts.where((odds >= 10) & (ratio >= LEAST_RATIO)).select("word").collect()]


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = 50_000) -> DataFrame:
    """The texts to learn from: id, text and toxic of about `most` labelled rows of `docs` (doc_id, text).

    `labels` has id and toxic. The rows are chosen by a hash of the id before any text is read, so only this
    short list travels, never the texts. All are taken if there are no more than `most`.
    """
    labels = labels.where("id is not null and toxic in (0, 1)").select("id", "toxic")
    share = min(1.0, most / max(labels.count(), 1))
    chosen = labels.where(F.expr(f"pmod(xxhash64(id, 'labelled'), 1000000) < {round(share * 1_000_000)}"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("id", "text", "toxic")


def toxicity_scores(docs: DataFrame, examples: DataFrame, most_examples: int = 20_000) -> DataFrame:
    """Each row of `docs` (text and any other columns) as `row`, with the chance that it is toxic as `score`.

    `examples` (id, text, toxic) are the labelled texts to learn from; rows with a null text or label
    are left out. All others teach the lexicon; the trees are fitted on about `most_examples` of them at
    most, chosen by a hash of the id. Null and empty texts get the score of a text without any word.
    Without examples every score is 0.
    """
    examples = examples.where("text is not null and toxic in (0, 1)")
    features = _features(_hashes(insult_lexicon(examples)), _hashes(SECOND_PERSON))
    share = min(1.0, most_examples / max(examples.count(), 1))
    examples = examples.where(F.expr(f"pmod(xxhash64(id), 1000000) < {round(share * 1_000_000)}")).select("text", "toxic")

    def listed(column: pa.Array) -> Iterator[tuple[int, int, list[pa.Array]]]:
        for first, end, values in features(column):
            yield first, end, [pa.array(list(values), pa.list_(pa.float64()))]

    rows = beside_rows(examples, "text", "features array<double>", listed).select("features", "row.toxic").toPandas()
    model = BoostedTrees()
    if len(rows):
        model.fit(np.stack(rows.features.to_numpy()), rows.toxic.to_numpy())

    def score(column: pa.Array) -> Iterator[tuple[int, int, list[pa.Array]]]:
        for first, end, values in features(column):
            yield first, end, [pa.array(model.predict(values))]

    return beside_rows(docs, "text", "score double", score)
