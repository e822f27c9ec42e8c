"""Stages of the corpus preparation on rows whose doc_id is null or repeated."""

from __future__ import annotations

from collections import Counter

import pytest

from corpus_pipeline import cut_repeated_passages, drop_near_copies, run
from tests.llm.conftest import invented

SCHEMA = "doc_id long, text string, n_chars long"


@pytest.fixture(scope="module")
def unkeyed(spark):
    texts = [(None, invented(21, 80)), (None, invented(22, 80)), (5, invented(23, 80)), (5, invented(23, 80)), (5, invented(24, 80))]
    texts += [(None, invented(23, 80)), (2, invented(25, 80)), (None, invented(25, 80)), (None, None), (7, None)]
    return spark.createDataFrame([(i, t, len(t or "")) for i, t in texts], SCHEMA).repartition(3)


def test_one_document_of_each_group_stays(spark, unkeyed):
    found = Counter((x.doc_id, x.text) for x in drop_near_copies(spark, unkeyed, "").collect())
    wanted = [(None, invented(21, 80)), (None, invented(22, 80)), (5, invented(23, 80)), (5, invented(24, 80)), (2, invented(25, 80)), (None, None), (7, None)]
    assert found == Counter(wanted)


def test_passages_stay_once(spark, unkeyed):
    found = Counter((x.doc_id, x.text) for x in cut_repeated_passages(spark, unkeyed, "").collect())
    wanted = [(None, invented(21, 80)), (None, invented(22, 80)), (5, invented(23, 80)), (5, ""), (5, invented(24, 80))]
    wanted += [(None, ""), (2, invented(25, 80)), (None, ""), (None, None), (7, None)]
    assert found == Counter(wanted)


@pytest.fixture
def folder(spark, scratch):
    """Made-up documents with columns named like the stages' own, their labels and a benchmark item."""
    insult = [f"{invented(k, 40)} you gronk {invented(k + 600, 20)}" for k in range(40)]
    clean = [invented(k + 100, 70) for k in range(160)]
    quoted = f"{invented(700, 30)} {invented(701, 12)} {invented(702, 30)}"
    passage = invented(703, 55)
    others = [clean[0] + " more", quoted, f"{invented(704, 40)} {passage}", f"{invented(705, 40)} {passage}", None, ""]
    rows = [(k, text, len(text or ""), "a", "b", "c", k) for k, text in enumerate(insult + clean + others)]
    schema = "doc_id long, text string, n_chars long, ids string, decoded string, `a.b` string, row long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, int(k < 40)) for k in range(190)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("x", invented(701, 12))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_every_stage_does_its_work(spark, folder):
    found = {x.doc_id: x for x in run(spark, folder).collect()}
    assert set(found) == {*range(40, 200), 202, 203, 204, 205}
    assert found[50].text == invented(110, 70) == found[50].decoded and len(found[50].ids) > 70
    assert found[202].text == f"{invented(704, 40)} {invented(703, 55)}"
    assert found[203].text == found[203].decoded == invented(705, 40) and found[203].n_chars == len(found[203].text)
    assert (found[204].text, found[204].decoded, found[204].ids, found[204]["a.b"], found[204].row) == (None, "", [], "c", 204)
