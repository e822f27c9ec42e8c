"""Rearranged texts against a plain version, and boundary sets against sorted lists."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from tests.llm.conftest import SCHEMA, invented
from typewise.llm.boundaries import BoundarySet
from typewise.llm.infilling import fill_in_middle, restored

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@pytest.mark.parametrize(
    "places",
    [
        [],
        [0],
        [65535, 65536, 131071],
        range(3, 70000, 7),
        range(0, 200000, 2),
        range(1000, 190000),
        [5, *range(65536 * 3, 65536 * 3 + 900), 65536 * 5 + 1],
    ],
)
def test_boundary_sets_answer_like_a_list(places):
    values = np.array(places, np.int64)
    known = BoundarySet(values)
    assert known.select(np.arange(len(values))).tolist() == values.tolist()
    asked = np.unique(np.concatenate([[0, 1, 400000], values, values + 1, np.maximum(values - 1, 0), values + 70000]))
    assert known.rank(asked).tolist() == np.searchsorted(values, asked, "right").tolist()


def plain_version(doc_id: int | None, text: str | None):
    text = text or ""
    tokens = TOKEN.findall(text)
    digits = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digits[8 * k : 8 * k + 8], 16) for k in range(4))
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted([h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)])
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h4 % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_text_is_cut_where_its_id_says(spark, rows):
    texts = [t for _, t in rows] + ["  x", "x  ", "<", "S>", "<<P", "a <M> b", "P> ä<S", "日本 語\n", invented(31, 60000)]
    given = [(k, t) for k, t in enumerate(texts * 12)] + [(None, "no id at all"), (7, "a second row of this id")]
    docs = spark.createDataFrame([(i, t, "r", 0.5, None, "k", 7) for i, t in given], SCHEMA).repartition(3)
    found = fill_in_middle(docs).withColumn("back", restored()).collect()
    assert len(found) == len(given)
    for x in found:
        assert (x.n, x.form, x.prefix_chars, x.middle_chars, x.output) == plain_version(x.row.doc_id, x.row.text)
        assert x.back == (x.row.text or "")
    assert {x.form for x in found} == {"plain", "psm", "spm"}


def test_no_documents_give_no_rows(no_docs):
    assert fill_in_middle(no_docs).collect() == []
