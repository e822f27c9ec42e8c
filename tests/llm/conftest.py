"""Small made-up texts with the odd rows that every operator has to take."""

from __future__ import annotations

import random

import pytest

from typewise.llm.staging import stager

SYLLABLES = "an be co du el fi go ha in jo ka lu me no or pa qu ri so tu".split()
SCHEMA = "doc_id long, text string, row string, score double, ids string, kept string, n_words long"


def invented(seed: int, words: int) -> str:
    """A made-up text."""
    dice = random.Random(seed)
    return " ".join("".join(dice.choices(SYLLABLES, k=dice.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def rows() -> list[tuple[int, str | None]]:
    base = invented(1, 120).split(" ")
    edited = [*base[:60], "Other", *base[61:]]
    passage = " ".join(base[20:75])
    texts = [
        " ".join(base),
        None,
        "",
        " \t\n ",
        " ".join(base),
        " ".join(edited),
        " ".join(base).upper(),
        f"{invented(2, 30)}\n{passage} {invented(3, 30)}",
        f"{invented(4, 10)} {passage}\t{invented(5, 5)}",
        "one",
        "ONE",
        "two words",
        "é ß 日本 𝒳  \x00 x\r\ny",
        invented(6, 3000),
        f"{invented(7, 200)} {invented(7, 200)}",
        "a a a a a a a a a a a a a a a",
    ]
    return [(3 * k + 1, text) for k, text in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The texts with further columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "r", 0.5, None, "k", 7) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def stage(spark):
    return stager(spark, "llm-tests")
