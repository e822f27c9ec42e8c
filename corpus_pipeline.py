"""Preparation of a training corpus: five stages from raw documents to token ids.

Each stage takes (spark, docs, folder), works on every document that the stage before kept and
returns a table, which is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typewise.llm.benchmark_overlap import benchmark_overlap
from typewise.llm.jobs import piece_model, table
from typewise.llm.pieces import encode_pieces
from typewise.llm.repeated_passages import without_repeated_passages
from typewise.llm.rows import with_keys
from typewise.llm.similar_sets import similar_set_groups
from typewise.llm.staging import stager
from typewise.llm.toxicity import labelled_texts, toxicity_scores

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents whose toxicity score is 0.7 or more; the labels of `folder` teach the score."""
    labels = table(spark, folder, "labels").select(F.col("doc_id").alias("id"), "toxic")
    return toxicity_scores(docs, labelled_texts(docs, labels)).where(F.col("score") < TOXIC_FROM).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group that similar five-word shingles link (80 percent or more).

    Every row is a document of its own, also if its doc_id is null or repeated.
    """
    stage = stager(spark, "near-copies")
    rows = with_keys(docs, stage)
    groups = similar_set_groups(rows.select(F.col("key").alias("doc_id"), "row.text"), stage, words=5, percent=80)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    return rows.join(first, "key", "left_semi").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages of 50 words stay only in the first document that has them; other texts stay as they are."""
    cut = without_repeated_passages(docs, stager(spark, "passages"))
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.text"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*(changed.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that share ten words in a row with a benchmark item."""
    return benchmark_overlap(docs, table(spark, folder, "benchmark")).where("n_hit = 0").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids as `ids`, and the text that these decode to as `decoded`.

    Earlier columns of these names are replaced.
    """
    kept = [F.col(f"row.`{name}`") for name in docs.columns if name.lower() not in ("ids", "decoded")]
    return encode_pieces(docs, piece_model()).select(*kept, "ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark copies", drop_benchmark_copies),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of `folder`."""
    docs, stage = table(spark, folder, "documents"), stager(spark, "corpus")
    for _, function in STAGES:
        docs = stage(function(spark, docs, folder))
    return docs
