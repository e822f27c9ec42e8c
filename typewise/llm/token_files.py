"""Token ids of a text collection in compact binary blocks, which trainers read without Spark.

Ids are replaced by their rank among all ids by frequency, so that common ones have small numbers. A
number takes as many bytes as it needs (one to four), low byte first. How many stands apart from the
numbers, in control bytes that hold two bits for each of four numbers in a row. A table with an entry for
each control byte then tells which bytes of the result are present, so whole blocks are decoded at once.

A collection is a folder with two Parquet tables. `ranks` lists the ids from the most to the least
frequent. The rows of `blocks` are blocks of whole documents in ascending order; its files are in that
order too. Spark commits both, so lost or repeated tasks leave nothing behind.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from typewise.llm.rows import with_keys
from typewise.llm.staging import Stage
from typewise.llm.tokenizing import word_ids
from typewise.llm.words import NOT_SPACE, list_column, word_chunks

# A block closes once it has this many ids; only a single longer document makes a larger one.
BLOCK_IDS = 1 << 20
# `start` counts the ids of earlier blocks that the same task wrote.
_BLOCKS = "part int, start long, doc_ids array<long>, n_tokens array<long>, n_ids long, control binary, numbers binary"

_SIZES = np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3
# For each control byte: which of the four bytes of each of its four numbers are present.
PRESENT = np.arange(4) <= _SIZES[:, :, None]


def encode_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and number bytes of numbers below 2**32."""
    sizes = (numbers[:, None] >= np.array([1 << 8, 1 << 16, 1 << 24])).sum(axis=1)
    padded = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    padded[: len(numbers)] = sizes
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    whole = numbers.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), whole[np.arange(4) <= sizes[:, None]].tobytes()


def decode_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The `count` numbers that `encode_numbers` turned into these bytes."""
    whole = np.zeros((count, 4), np.uint8)
    whole[PRESENT[np.frombuffer(control, np.uint8)].reshape(-1, 4)[:count]] = np.frombuffer(data, np.uint8)
    return whole.view("<u4").ravel()


def _binary(data: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A binary column of the rows' numbers one after another."""
    offsets = np.concatenate([[0], np.cumsum(counts * data.itemsize)]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _values(column: pa.Array, width: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a binary column without nulls, and how many each row has."""
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    size = np.dtype(width).itemsize
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].view(width), np.diff(bounds).astype(np.int64) // size


def _encoded(docs: DataFrame, tokenizer: str, end_id: int, width: str, stage: Stage) -> DataFrame:
    """key, doc_id and the ids of every document as bytes."""
    keyed = with_keys(docs.select(F.col("doc_id").cast("long"), "text"), stage)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, words in word_chunks(batch["text"], NOT_SPACE):
                ids, counts = word_ids(tokenizer, end_id)(words)
                same = batch.slice(first, end - first)
                yield pa.record_batch([same["key"], same["doc_id"], _binary(ids.astype(width), counts)], ["key", "doc_id", "ids"])

    return keyed.select("key", "row.doc_id", "row.text").mapInArrow(run, "key long, doc_id long, ids binary")


def _ids_by_frequency(encoded: DataFrame, size: int, width: str) -> np.ndarray:
    """All ids below `size`, the most frequent first, ties by id. Only one count for each id reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += np.bincount(_values(batch.column(0), width)[0], minlength=size)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["id", "n"])

    found = encoded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[found["id"].to_numpy()] = found["n"].to_numpy()
    return np.argsort(-counts, kind="stable")


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str, stage: Stage) -> None:
    """Write the token ids of `docs` (doc_id, text and any other columns) to the new folder `folder`.

    `tokenizer` is the text of a tokenizers file whose tokenizer gives white space no ids. Texts are encoded
    without its begin and end marks; `end_id` follows each document's ids. Documents are in ascending order
    of doc_id, those without one last; rows with the same doc_id are documents of their own, in no fixed
    order. A null text counts as an empty one. Sorting moves ids, never texts.
    """
    model = json.loads(tokenizer)
    size = 1 + max([end_id, *model["model"]["vocab"].values(), *(x["id"] for x in model["added_tokens"])])
    width = "<u2" if size <= 1 << 16 else "<u4"
    encoded = stage(_encoded(docs, tokenizer, end_id, width, stage))
    by_frequency = _ids_by_frequency(encoded, size, width)
    ranks = np.argsort(by_frequency)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in batches:
            first, counts = 0, _values(batch["ids"], width)[1]
            bounds = np.concatenate([[0], np.cumsum(counts)])
            while first < len(batch):
                end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_IDS, "right")) - 1)
                ids, sizes = _values(batch["ids"].slice(first, end - first), width)
                control, numbers = encode_numbers(ranks[ids])
                columns = [
                    pa.array([TaskContext.get().partitionId()], pa.int32()),
                    pa.array([start]),
                    pa.array([batch["doc_id"].slice(first, end - first).to_pylist()], pa.list_(pa.int64())),
                    list_column(sizes, np.array([len(sizes)])),
                    pa.array([len(ids)]),
                    pa.array([control], pa.binary()),
                    pa.array([numbers], pa.binary()),
                ]
                yield pa.record_batch(columns, ["part", "start", "doc_ids", "n_tokens", "n_ids", "control", "numbers"])
                first, start = end, start + len(ids)

    ordered = encoded.repartitionByRange("key").sortWithinPartitions("key").select("doc_id", "ids")
    ordered.mapInArrow(run, _BLOCKS).write.parquet(f"{folder}/blocks")
    places = docs.sparkSession.createDataFrame(pa.table({"rank": np.arange(size), "id": by_frequency}))
    places.coalesce(1).write.parquet(f"{folder}/ranks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a collection written by `write_token_files`.

    Columns: doc_id; `start`, the number of ids of all documents before it; `ids`, its ids with the end id
    as little-endian 32-bit numbers in a binary column.
    """
    by_frequency = spark.read.parquet(f"{folder}/ranks").orderBy("rank").toArrow()["id"].to_numpy().astype("<u4")
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")
    # One row for each task that wrote, so this is small whatever the collection's size.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("part_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                count = batch["n_ids"][k].as_py()
                ids = by_frequency[decode_numbers(batch["control"][k].as_py(), batch["numbers"][k].as_py(), count)]
                sizes = batch["n_tokens"][k].values.to_numpy()
                starts = batch["part_start"][k].as_py() + batch["start"][k].as_py() + np.cumsum(sizes) - sizes
                yield pa.record_batch([batch["doc_ids"][k].values, pa.array(starts), _binary(ids, sizes)], ["doc_id", "start", "ids"])

    return blocks.join(F.broadcast(parts), "part").mapInArrow(run, "doc_id long, start long, ids binary")
