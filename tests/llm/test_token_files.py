"""Token files read back against the ids that the tokenizers library gives."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import SCHEMA, invented
from typewise.llm import token_files
from typewise.llm.jobs import word_tokenizer
from typewise.llm.token_files import decode_numbers, encode_numbers, read_token_files, write_token_files


@pytest.mark.parametrize("count", [0, 1, 3, 4, 5, 4001])
def test_numbers_of_every_size_survive(count):
    dice = np.random.default_rng(count)
    numbers = (dice.integers(0, 1 << 32, count) >> dice.integers(0, 32, count)).astype(np.int64)
    control, data = encode_numbers(numbers)
    assert len(control) == -(-count // 4)
    assert decode_numbers(control, data, count).tolist() == numbers.tolist()


def written_and_read(spark, docs, scratch, stage):
    write_token_files(docs, word_tokenizer(), 1, f"{scratch}/ids", stage)
    return [(x.doc_id, x.start, np.frombuffer(x.ids, "<u4").tolist()) for x in read_token_files(spark, f"{scratch}/ids").collect()]


def test_files_hold_the_ids_of_the_library(spark, rows, scratch, stage, monkeypatch):
    # Small blocks, so that some documents share one and others exceed it.
    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    odd = ["\x01", "a\x01b \x01 c", "é ́x ΣΑΣ ΣΣ <|endoftext|>x <|startoftext|> a\x85b don't 've\n", invented(41, 40000)]
    given = dict(rows) | {-5 - k: text for k, text in enumerate(odd)}
    docs = spark.createDataFrame([(i, t, "r", 0.5, None, "k", 7) for i, t in given.items()], SCHEMA).repartition(3)
    library, start, wanted = Tokenizer.from_str(word_tokenizer()), 0, []
    for doc_id in sorted(given):
        ids = [*library.encode(given[doc_id] or "", add_special_tokens=False).ids, 1]
        wanted.append((doc_id, start, ids))
        start += len(ids)
    assert sorted(written_and_read(spark, docs, scratch, stage)) == wanted


def test_missing_and_repeated_ids(spark, scratch, stage):
    docs = spark.createDataFrame([(None, "a"), (3, "b"), (3, "b"), (None, None), (1, "c d")], "doc_id long, text string")
    found = sorted(written_and_read(spark, docs, scratch, stage), key=lambda x: x[1])
    assert [x[0] for x in found] == [1, 3, 3, None, None]
    assert [x[1] for x in found[:4]] == [0, 3, 5, 7]
    assert sorted(len(x[2]) for x in found) == [1, 2, 2, 2, 3]


def test_no_documents_give_an_empty_collection(spark, no_docs, scratch, stage):
    assert written_and_read(spark, no_docs, scratch, stage) == []
