"""Operators on texts against plain versions that compare everything with everything."""

from __future__ import annotations

import os
import re

import pytest
import sentencepiece

from tests.llm.conftest import invented
from typewise.llm.benchmark_overlap import benchmark_overlap
from typewise.llm.pieces import decode_pieces, encode_pieces
from typewise.llm.repeated_passages import without_repeated_passages
from typewise.llm.similar_sets import similar_set_groups
from typewise.llm.staging import stager

SPACE = re.compile("[ \t-\r]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def plain_groups(rows, size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in rows:
        words = [x for x in SPACE.split(lower(text)) if x]
        sets[i] = {tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, min(len(words), 1)))}
    root = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_groups_of_similar_documents(docs, rows, stage, size, percent):
    found = similar_set_groups(docs, stage, size, percent).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == plain_groups(rows, size, percent)


def test_chains_of_edits_are_one_group(spark, stage):
    # Made-up copies of copies: neighbours in the chain are similar, its ends aren't.
    words, rows = invented(9, 150).split(" "), []
    for k in range(40):
        words[3 * k % 150] = f"edit{k}"
        rows.append((100 - k, " ".join(words)))
    found = similar_set_groups(spark.createDataFrame(rows, "doc_id long, text string"), stage).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == plain_groups(rows, 3, 90)


def test_passages_stay_in_the_first_document(docs, rows, stage):
    size, first, split = 50, {}, {}
    for i, text in sorted(rows):
        split[i] = [x for x in SPACE.split(text or "") if x]
        for k in range(len(split[i]) - size + 1):
            first.setdefault(tuple(split[i][k : k + size]), i)
    wanted = {}
    for i, words in split.items():
        cut = {k + n for k in range(len(words) - size + 1) if first[tuple(words[k : k + size])] < i for n in range(size)}
        wanted[i] = (" ".join(x for k, x in enumerate(words) if k not in cut), len(words), len(cut))
    found = without_repeated_passages(docs, stage, size).select("row.doc_id", "kept", "n_words", "n_removed").collect()
    assert {x.doc_id: (x.kept, x.n_words, x.n_removed) for x in found} == wanted
    assert sum(x.n_removed for x in found) > 200


def test_benchmark_matches(spark, docs, rows):
    known = dict(rows)
    items = [("b", " ".join(known[1].split(" ")[30:50])), ("a", "ONE!"), (None, "two words"), ("c", None), ("c", ""), ("a", "a a")]
    found = benchmark_overlap(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    by_id = {x.row.doc_id: x for x in found}
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        hit, names = set(), set()
        for name, item in items:
            wanted = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(item))
            length = min(10, len(wanted))
            windows = {tuple(wanted[k : k + length]) for k in range(len(wanted) - length + 1)} if length else set()
            for k in range(len(words) - length + 1):
                if tuple(words[k : k + length]) in windows:
                    hit.update(range(k, k + length))
                    names |= {name} - {None}
        assert (by_id[i].n_words, by_id[i].n_hit, by_id[i]["items"]) == (len(words), len(hit), sorted(names))
    assert (by_id[1].longest, by_id[1].longest_at) == (20, 30)


def test_pieces_equal_the_library(docs, rows):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = encode_pieces(docs, model).selectExpr("row.doc_id", "ids")
    found = {x.row.doc_id: (x.row.ids, x.decoded) for x in decode_pieces(encoded, model).collect()}
    wanted = {i: library.encode(text or "") for i, text in rows}
    assert found == {i: (ids, library.decode(ids)) for i, ids in wanted.items()}


def test_empty_tables(spark, no_docs, stage):
    nothing = spark.createDataFrame([], "item_id string, text string")
    assert similar_set_groups(no_docs, stage).collect() == []
    assert without_repeated_passages(no_docs, stage).collect() == []
    assert benchmark_overlap(no_docs, nothing).collect() == []


def test_nothing_matches_an_empty_benchmark(spark, docs, rows):
    nothing = spark.createDataFrame([], "item_id string, text string")
    assert [x.n_hit for x in benchmark_overlap(docs, nothing).collect()] == [0] * len(rows)


def test_large_groups_of_near_copies_with_outsiders(spark, stage):
    # Made-up copies with one edit each, more than are compared at once, and one too far from most of them.
    words = invented(11, 150).split(" ")
    rows = [(k, " ".join([*words[: k % 140], f"edit{k}", *words[k % 140 + 1 :]])) for k in range(2600)]
    far = [f"far{k}" if k % 19 == 0 else x for k, x in enumerate(words)]
    rows += [(5000, " ".join(far)), (5001, " ".join([*far[:70], "again", *far[71:]]))]
    found = similar_set_groups(spark.createDataFrame(rows, "doc_id long, text string"), stage, 3, 90).collect()
    assert {x.component_id for x in found if x.doc_id < 5000} == {0}
    assert {x.component_id for x in found if x.doc_id >= 5000} == {5000}


def test_sets_that_share_only_a_passage_are_not_compared(spark):
    # Made-up texts with a passage in common.
    stage, passage = stager(spark, "llm-passages"), invented(40, 80)
    rows = [(k, f"{invented(100 + k, 220)} {passage} {invented(200 + k, 220)}") for k in range(40)]
    found = similar_set_groups(spark.createDataFrame(rows, "doc_id long, text string"), stage, 5, 80).collect()
    assert {x.doc_id: x.component_id for x in found} == {k: k for k, _ in rows}
    (compared,) = (path for table, path in stage.written if "gap" in table.columns)
    assert spark.read.parquet(compared).count() == 0


def test_near_copies_that_also_share_a_passage(spark, stage):
    # Made-up groups of edited copies; all texts have a passage in common.
    passage, rows = invented(41, 60).split(" "), []
    for group in range(3):
        words = [*invented(300 + group, 80).split(" "), *passage, *invented(310 + group, 80).split(" ")]
        for k in range(12):
            edits = {(37 * k + 53 * n) % 220: f"edit{k}x{n}" for n in range(k % 6)}
            rows.append((3 * k + group, " ".join(edits.get(at, word) for at, word in enumerate(words))))
    found = similar_set_groups(spark.createDataFrame(rows, "doc_id long, text string"), stage, 5, 80).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == plain_groups(rows, 5, 80)


def test_a_benchmark_without_words_matches_nothing(spark, docs, rows):
    wordless = spark.createDataFrame([("a", "!!!"), ("b", " ")], "item_id string, text string")
    assert [x.n_hit for x in benchmark_overlap(docs, wordless).collect()] == [0] * len(rows)


def test_only_the_freed_table_goes(spark, stage):
    kept, freed = stage(spark.range(3)), stage(spark.range(5))
    files = freed.inputFiles()
    stage.free(freed)
    assert kept.count() == 3
    assert not any(os.path.exists(x.removeprefix("file://")) for x in files)
