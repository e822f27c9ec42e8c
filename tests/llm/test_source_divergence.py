"""Vocabulary comparisons against their reference SQL, and frequent terms against plain counts."""

from __future__ import annotations

import re
from collections import Counter
from importlib import resources

import duckdb
import pytest

from tests.llm.conftest import invented
from typewise.llm import frequent_terms
from typewise.llm.frequent_terms import frequent_term_counts
from typewise.llm.jobs import diverging_sources
from typewise.llm.source_divergence import source_divergence

SQL = resources.files("typewise.llm").joinpath("source_divergence.sql").read_text(encoding="utf-8")
SCHEMA = "doc_id long, text string, lang string, source string, term string, n long, value long"


def by_sql(documents) -> set[tuple]:
    """The SQL's rows over a Parquet file or an Arrow table."""
    con = duckdb.connect()
    if isinstance(documents, str):
        con.read_parquet(documents).create_view("documents")
    else:
        con.register("documents", documents)
    return set(con.sql(SQL).fetchall())


@pytest.fixture(scope="module")
def mixed(spark):
    """Made-up texts of three languages; one has no frequent term, another a source without any term."""
    texts = [(k, invented(k % 40, 90), "xx" if k % 3 else None, f"s{k % 5 % 3}") for k in range(120)]
    texts += [(k, invented(k, 20) + f" Ünique{k} École", "yy", ["a", "b", None][k % 3]) for k in range(200, 206)]
    texts += [(300, None, "xx", "empty"), (301, "12 34 !", "xx", "Zoë"), (302, "", None, None), (302, "", None, None)]
    return [(*x, "t", 1, 2) for x in texts]


def test_results_equal_the_sql(spark, mixed, stage):
    docs = spark.createDataFrame(mixed, SCHEMA).repartition(4)
    found = [tuple(x) for x in source_divergence(docs, stage).collect()]
    assert len(found) == len(set(found))
    assert set(found) == by_sql(docs.toArrow())


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_job_equals_the_sql(spark, data_dir, tables):
    found = {tuple(x) for x in diverging_sources(spark, f"{data_dir}/{tables}").collect()}
    assert found == by_sql(f"{data_dir}/{tables}/documents.parquet")


@pytest.mark.parametrize("gathered", [20, 1 << 19])
def test_no_frequent_term_is_lost(spark, mixed, monkeypatch, gathered):
    monkeypatch.setattr(frequent_terms, "GATHERED", gathered)
    docs = spark.createDataFrame([(x[2] or "", x[3] or "", x[1] or "") for x in mixed], "lang string, source string, text string")
    n_docs, n = Counter(), Counter()
    for lang, source, text in ((x[2] or "", x[3] or "", x[1] or "") for x in mixed):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        n.update((lang, source, x) for x in terms)
        n_docs.update((lang, x) for x in set(terms))
    found = {(x.lang, x.source, x.term): x.n for x in frequent_term_counts(docs, 10).collect()}
    assert {k: v for k, v in found.items() if n_docs[k[0], k[2]] >= 10} == {k: v for k, v in n.items() if n_docs[k[0], k[2]] >= 10}
    # Hardly any rare term is counted by name.
    assert len(found) < len([k for k in n if n_docs[k[0], k[2]] >= 10]) + 20


def test_no_documents_give_no_rows(spark, stage):
    assert source_divergence(spark.createDataFrame([], SCHEMA), stage).collect() == []
