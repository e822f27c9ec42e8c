"""The raw lesson and key store: base tables plus append-only import batches.

Layout under the store's root:

    lesson_log/batch=<n>-<token>/   lesson rows of import batch n
    key_log/batch=<n>-<token>/      key rows of the same batch (same folder name)
    mark_log/batch=<n>-<token>/     each typist's newest lesson timestamp in the batch
    mark_log/base=<n>-<token>/      the same over the base tables, computed once
    invalid_code_points/batch=<n>-<token>/   quarantined histogram entries of the batch

An import writes its key rows and marks first and its lesson rows last. The
high-water marks of the whole store are the greatest of the per-batch marks,
one row per typist and batch, so an import never rescans stored lessons. A batch is
complete once its lesson folder is committed (Spark's `_SUCCESS`), so a crash
between the two writes leaves a batch readers skip, and the high-water mark,
which comes from the lessons, does not move. A retry takes the same batch
number under a fresh token and replaces the partial batch without touching
earlier ones. This assumes a single writer per store.

Base tables (for example the tables filled by earlier imports) are read as
they are, as batch 0; they are never rewritten.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typewise import schemas
from typewise.sources import folders

LESSONS = "lesson_log"
KEYS = "key_log"
MARKS = "mark_log"
QUARANTINE = "invalid_code_points"
BATCH = "batch"
BASE = "base"
# export_id and stream are set by streaming imports only, which may see an export in several parts.
MARK_SCHEMA = "user_id long, mark string, export_id long, stream string"


@dataclass(frozen=True)
class Origin:
    """The micro-batch that a store batch comes from; a stream is known by its checkpoint folder."""

    stream: str
    epoch: int

    @property
    def stem(self) -> str:
        return hashlib.sha256(f"{self.stream}\n{self.epoch}".encode()).hexdigest()[:16]


@dataclass(frozen=True)
class Batch:
    seq: int
    name: str
    lessons_path: str
    keys_path: str


class RawStore:
    """Append-only store of lesson rows and key rows."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base_lessons: Sequence[str] = (),
        base_keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_lessons = list(base_lessons)
        self.base_keys = list(base_keys)

    def _table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def batches(self) -> list[Batch]:
        """Complete import batches, oldest first."""
        return [
            Batch(f.seq, f.name, f.path, f"{self._table(KEYS)}/{f.name}")
            for f in folders.committed(self.spark, self._table(LESSONS), BATCH)
        ]

    def _read(self, schema, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def lessons(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Lesson rows of the base tables and the given (default: all complete) batches."""
        batches = self.batches() if batches is None else batches
        return self._read(schemas.LESSON_LOG, self.base_lessons + [b.lessons_path for b in batches])

    def keys(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Key rows of the base tables and the given (default: all complete) batches."""
        batches = self.batches() if batches is None else batches
        return self._read(schemas.KEY_LOG, self.base_keys + [b.keys_path for b in batches])

    def appended_lessons(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Lesson rows of the given (default: all complete) batches, without the base tables."""
        batches = self.batches() if batches is None else batches
        return self._read(schemas.LESSON_ROW, [b.lessons_path for b in batches])

    def appended_keys(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Key rows of the given (default: all complete) batches, without the base tables."""
        batches = self.batches() if batches is None else batches
        return self._read(schemas.KEY_ROW, [b.keys_path for b in batches])

    def batch_lessons(self, batch: Batch) -> DataFrame:
        return self.spark.read.schema(schemas.LESSON_ROW).parquet(batch.lessons_path)

    def batch_keys(self, batch: Batch) -> DataFrame:
        return self.spark.read.schema(schemas.KEY_ROW).parquet(batch.keys_path)

    def _base_marks(self) -> list[str]:
        """Folder of the base tables' marks, computed and written on first use."""
        if not self.base_lessons:
            return []
        done = folders.latest(self.spark, self._table(MARKS), BASE)
        if done is not None:
            return [done.path]
        _, name = folders.next_name(self.spark, self._table(MARKS), BASE)
        path = f"{self._table(MARKS)}/{name}"
        base = self.spark.read.schema(schemas.LESSON_LOG).parquet(*self.base_lessons)
        _marks_of(base).write.mode("errorifexists").parquet(path)
        return [path]

    def marks(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Per typist: the greatest non-null stored timestamp as text (no row for none).

        Taken over the base tables and the given (default: all complete)
        batches from their small per-batch mark tables.
        """
        return self._marks(batches).groupBy("user_id").agg(F.max("mark").alias("mark"))

    def export_marks(self, stream: str, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Every mark of each typist, with the export that left it if `stream` imported it."""
        own = F.when(F.col("stream") == stream, F.col("export_id"))
        return self._marks(batches).select("user_id", own.alias("export_id"), "mark")

    def _marks(self, batches: Sequence[Batch] | None) -> DataFrame:
        batches = self.batches() if batches is None else batches
        paths = self._base_marks() + [f"{self._table(MARKS)}/{b.name}" for b in batches]
        if not paths:
            return self.spark.createDataFrame([], MARK_SCHEMA)
        return self.spark.read.schema(MARK_SCHEMA).parquet(*paths)

    def has(self, origin: Origin) -> bool:
        """Whether the micro-batch `origin` is already stored."""
        return any(b.name.split("-")[-1].startswith(origin.stem) for b in self.batches())

    def quarantined(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Histogram entries the given (default: all complete) batches set aside."""
        batches = self.batches() if batches is None else batches
        paths = [f"{self._table(QUARANTINE)}/{b.name}" for b in batches]
        paths = [p for p in paths if folders.exists(self.spark, p)]
        return self._read(schemas.INVALID_ENTRY, paths)

    def append(
        self,
        lessons: DataFrame,
        keys: DataFrame,
        quarantine: DataFrame | None = None,
        marks: DataFrame | None = None,
        origin: Origin | None = None,
    ) -> Batch:
        """Write one import batch: key rows, marks and quarantine first, then lesson rows,
        which commit it.

        The frames must be fixed before the call (computed from complete
        batches only), so that writing does not change what they contain.
        `marks` replaces the marks taken from the lesson rows. `origin` is
        committed with the batch (see `has`).
        """
        stem = origin.stem if origin else ""
        seq, name = folders.next_name(self.spark, self._table(LESSONS), BATCH, stem)
        batch = Batch(seq, name, f"{self._table(LESSONS)}/{name}", f"{self._table(KEYS)}/{name}")
        rows = schemas.conform_columns(lessons, schemas.LESSON_ROW)
        key_rows = schemas.conform_columns(keys, schemas.KEY_ROW)
        marks = _marks_of(rows) if marks is None else marks
        first = [
            lambda: key_rows.write.mode("errorifexists").parquet(batch.keys_path),
            lambda: marks.write.mode("errorifexists").parquet(f"{self._table(MARKS)}/{name}"),
        ]
        if quarantine is not None:
            entries = schemas.conform_columns(quarantine, schemas.INVALID_ENTRY)
            first.append(
                lambda: entries.write.mode("errorifexists").parquet(f"{self._table(QUARANTINE)}/{name}")
            )
        with ThreadPoolExecutor(max_workers=len(first)) as pool:
            for done in [pool.submit(write) for write in first]:
                done.result()
        rows.write.mode("errorifexists").parquet(batch.lessons_path)
        return batch


def _marks_of(lessons: DataFrame) -> DataFrame:
    """Per typist with a non-null timestamp: the greatest one as text."""
    return (
        lessons.where(F.col("timeStamp").isNotNull())
        .groupBy("user_id")
        .agg(F.max("timeStamp").alias("mark"))
    )
