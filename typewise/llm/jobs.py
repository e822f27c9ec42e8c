"""Jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typewise.llm.benchmark_overlap import benchmark_overlap
from typewise.llm.host_reputation import judged_addresses
from typewise.llm.infilling import fill_in_middle, restored
from typewise.llm.language_id import predicted_languages
from typewise.llm.language_model import text_scores
from typewise.llm.neighbours import nearest_vectors
from typewise.llm.page_text import with_main_text
from typewise.llm.pieces import encode_pieces
from typewise.llm.repeated_passages import without_repeated_passages
from typewise.llm.similar_sets import similar_set_groups
from typewise.llm.source_divergence import source_divergence
from typewise.llm.staging import stager
from typewise.llm.token_files import read_token_files, write_token_files
from typewise.llm.toxicity import labelled_texts, toxicity_scores
from typewise.session import run_folder

ADDRESS_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents").select("doc_id", "text")


def fold(parts: int, key: str = "doc_id"):
    """A stable split of the documents: the checksum of the id's text modulo `parts`."""
    return F.crc32(F.col(key).cast("string")) % parts


def piece_model(path: str | None = None) -> bytes:
    """The bytes of a SentencePiece model file; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def word_tokenizer(path: str | None = None) -> str:
    """The text of a tokenizers file; by default that of lower-case words in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by 90 percent or more."""
    return similar_set_groups(texts(spark, folder), stager(spark, "similar-documents"), words=3, percent=90)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages of 50 words from earlier documents are cut."""
    cut = without_repeated_passages(texts(spark, folder), stager(spark, "repeated-passages"), size=50)
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands word for word in the benchmark, and in which items."""
    found = benchmark_overlap(texts(spark, folder), table(spark, folder, "benchmark"), size=10)
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        F.expr("n_hit > 0").alias("contaminated"),
        "longest",
        "longest_at",
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as ids of SentencePiece pieces, and the text that these decode to."""
    return encode_pieces(texts(spark, folder), piece_model()).select(
        "row.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is toxic, learned from two thirds of the labelled ones."""
    docs = texts(spark, folder)
    labels = table(spark, folder, "labels").select(F.col("doc_id").alias("id"), "toxic").where(fold(3, "id") != 1)
    scored = toxicity_scores(docs, labelled_texts(docs, labels)).select("row.doc_id", "score")
    return scored.select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", F.expr("int(score >= 0.7)").alias("predicted")
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability by a language model that learned from six sevenths of them."""
    docs = texts(spark, folder)
    scored = text_scores(docs, docs.where(fold(7) != 2), stager(spark, "document-scores"))
    return scored.select("row.doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score").withColumn(
        "held_out", fold(7) == 2
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    examples = table(spark, folder, "documents").where(fold(4) != 2).select("text", "lang")
    found = predicted_languages(texts(spark, folder), examples).select("row.doc_id", "lang_pred", "score")
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def address_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by its host's reputation.

    A page counts as good or bad by the quality label that has its id.
    """
    outcomes = table(spark, folder, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("good"))
    return judged_addresses(table(spark, folder, "pages"), outcomes, ADDRESS_RULES, stager(spark, "address-verdicts"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each web page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    found = with_main_text(pages, stager(spark, "page-texts")).select("row.page_id", "row.url", "text")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), stager(spark, "similar-vectors"))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for learning to fill in its middle, and that its text can be restored."""
    return fill_in_middle(texts(spark, folder)).select(
        "row.doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(), 256).alias("restored_sha256"),
    )


def written_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Where the token ids of each document stand once all documents are written to token files, as read back."""
    out, stage = f"{run_folder(spark, 'token-files')}/documents", stager(spark, "token-ids")
    write_token_files(texts(spark, folder), word_tokenizer(), end_id=1, folder=out, stage=stage)
    return read_token_files(spark, out).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which terms set each source apart from its language, and how far it is from the other sources."""
    docs = table(spark, folder, "documents").select("lang", "source", "text")
    return source_divergence(docs, stager(spark, "source-divergence"))
