"""Operators that learn: held-out accuracy, normalised chances and odd rows."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from tests.llm.conftest import invented
from tests.llm.test_texts import SPACE, lower
from typewise.llm.boosting import BoostedTrees
from typewise.llm.language_id import predicted_languages
from typewise.llm.language_model import SYMBOLS, fit_symbols, text_scores
from typewise.llm.toxicity import insult_lexicon, labelled_texts, toxicity_scores


def test_toxicity_on_unseen_texts(spark, docs, rows):
    # Made-up insults, one of them disguised.
    def text(k: int) -> str:
        return f"{invented(k, 40)} you {('gronk', 'plimbo')[k // 4 % 2]} {invented(k + 500, 20)}" if k % 4 == 0 else invented(k, 60)

    examples = spark.createDataFrame([(k, text(k), int(k % 4 == 0)) for k in range(600)] + [(900, None, 1), (901, "x", None)], "id long, text string, toxic int")
    unseen = spark.createDataFrame([(k, text(k)) for k in range(1000, 1100)] + [(7, "you gr0nk")], "doc_id long, text string")
    found = {x.row.doc_id: x.score for x in toxicity_scores(unseen, examples).collect()}
    assert all((found[k] >= 0.7) == (k % 4 == 0) for k in range(1000, 1100))
    odd = toxicity_scores(docs, examples).collect()
    assert len(odd) == len(rows) and all(0 <= x.score < 0.7 for x in odd)


def test_every_insult_is_listed(spark):
    # Made-up insults.
    insults = [f"gronk{k}" for k in range(300)]
    rows = [(f"{invented(k, 20)} {' '.join(insults) if k % 2 else ''}", k % 2) for k in range(80)]
    assert set(insults) <= set(insult_lexicon(spark.createDataFrame(rows, "text string, toxic int")))


def test_insults_too_rare_for_the_sample_count(spark):
    # Made-up insults, each in ten of the labelled texts.
    def text(k: int) -> str:
        return f"{invented(k, 40)} you gronk{k // 4 % 30} {invented(k + 5000, 20)}" if k % 4 == 0 else invented(k, 60)

    examples = spark.createDataFrame([(k, text(k), int(k % 4 == 0)) for k in range(1200)], "id long, text string, toxic int")
    unseen = spark.createDataFrame([(k, text(k)) for k in range(6000, 6120)], "doc_id long, text string")
    found = {x.row.doc_id: x.score for x in toxicity_scores(unseen, examples, most_examples=200).collect()}
    assert all((score >= 0.7) == (k % 4 == 0) for k, score in found.items())


def test_toxicity_without_examples(spark, docs):
    examples = spark.createDataFrame([], "id long, text string, toxic int")
    assert {x.score for x in toxicity_scores(docs, examples).collect()} == {0.0}


def test_boosted_trees_learn_an_interaction():
    dice = np.random.default_rng(3)
    x = dice.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(int)
    model = BoostedTrees().fit(x[:3000], y[:3000])
    chance = model.predict(x[3000:])
    assert ((chance > 0.5) == y[3000:]).mean() > 0.95 and chance.min() >= 0 and chance.max() <= 1


def test_languages(spark, docs, rows):
    alphabets = {"aa": "abcde", "bb": "abxyz", "cc": "БГДЖЗ"}
    dice = np.random.default_rng(4)

    def text(lang: str) -> str:
        return " ".join("".join(dice.choice(list(alphabets[lang]), 5)) for _ in range(20))

    examples = [(text(lang), lang) for lang in alphabets for _ in range(30)] + [(None, "aa"), ("abc", None)]
    unseen = spark.createDataFrame([(k, text(lang).upper(), lang) for k, lang in enumerate([*alphabets] * 10)], "doc_id long, text string, lang string")
    table = spark.createDataFrame(examples, "text string, lang string")
    found = predicted_languages(unseen, table).collect()
    assert all(x.lang_pred == x.row.lang and 0 < x.score <= 1 for x in found)
    odd = {x.row.doc_id: x.lang_pred for x in predicted_languages(docs, table).collect()}
    assert [odd[i] == "und" for i, _ in rows] == [not any(c.isalpha() for c in text or "") for _, text in rows]
    assert {x.lang_pred for x in predicted_languages(docs, table.limit(0)).collect()} == {"und"}


def test_accented_letters_tell_languages_apart(spark):
    # Made-up languages that differ in one letter.
    examples = [(" ".join(f"{a}{letter}{b}" for a in "abc" for b in "abc"), letter) for letter in "éjñr"]
    table = spark.createDataFrame(examples, "text string, lang string")
    found = predicted_languages(table, table).collect()
    assert all(x.lang_pred == x.row.lang and x.score > 0.99 for x in found)


def test_symbol_chances_add_up_and_follow_pairs():
    pairs = np.zeros((SYMBOLS, SYMBOLS))
    pairs[0, 1] = pairs[1, 0] = pairs[2, 3] = pairs[3, 2] = 1000
    table = fit_symbols(pairs)
    assert np.allclose((10**table).sum(axis=1), 1)
    assert table[0, 1] > table[0, 3] and table[2, 3] > table[2, 1]


def test_base_scores(docs, rows, stage):
    def tokens(text: str | None) -> list[str | None]:
        return [*(x for x in SPACE.split(lower(text)) if x), None]

    counts = Counter(x for i, text in rows if i % 2 for x in tokens(text))
    total, size = counts.total(), len(counts)
    found = {x.row.doc_id: x for x in text_scores(docs, docs.where("doc_id % 2 = 1"), stage).collect()}
    for i, text in rows:
        base = sum(math.log10((counts[x] + 1) / (total + size + 1)) for x in tokens(text))
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(tokens(text)), sum(counts[x] > 0 for x in tokens(text)), total)
        assert math.isclose(found[i].base_score, base, rel_tol=1e-9) and found[i].score < 0


def test_insults_beside_typographic_signs_and_in_capitals_count(spark):
    # Made-up insults.
    def text(k: int) -> str:
        return f"{invented(k, 40)} you ärgronk {invented(k + 500, 20)}" if k % 4 == 0 else invented(k, 60)

    examples = spark.createDataFrame([(k, text(k), int(k % 4 == 0)) for k in range(600)], "id long, text string, toxic int")
    said = [f"{invented(k, 30)} you {insult} {invented(k + 900, 20)}" for k, insult in enumerate(["“ärgronk”", "ärgronk…", "Ärgronk", "—ärgronk—"])]
    unseen = spark.createDataFrame([(k, x) for k, x in enumerate(said)], "doc_id long, text string")
    assert all(x.score >= 0.7 for x in toxicity_scores(unseen, examples).collect())


def test_labelled_texts_are_bounded(spark, docs, rows):
    labels = spark.createDataFrame([(i, k % 2) for k, (i, _) in enumerate(rows)] + [(None, 1), (1, None)], "id long, toxic int")
    assert {x.id for x in labelled_texts(docs, labels).collect()} == {i for i, _ in rows}
    assert labelled_texts(docs, labels, most=4).count() < len(rows)


def test_flags_are_no_letters(spark):
    # A flag made of tag characters, which lie beyond all letters.
    flag = "\U0001f3f4\U000e0067\U000e0062\U000e0065\U000e006e\U000e0067\U000e007f"
    examples = spark.createDataFrame([("some text", "en"), ("ein Text", "de")], "text string, lang string")
    found = predicted_languages(spark.createDataFrame([(1, flag), (2, "𠀀")], "doc_id long, text string"), examples).collect()
    assert {x.row.doc_id: x.lang_pred == "und" for x in found} == {1: True, 2: False}
