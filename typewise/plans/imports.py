"""Import jobs over the raw store: incremental import, backfill and refresh."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typewise.operators.ingest import (
    flatten_keystats,
    flatten_lessons,
    invalid_code_points,
    newest_export_rows,
    rows_to_import,
)
from typewise.plans.reports import ReportOutputs, build_reports
from typewise.sources.backfill import import_keystats_csv, import_lessons_csv
from typewise.sources.store import Batch, Origin, RawStore

OWNER = ("user_id",)


@dataclass
class ImportResult:
    """The batch an import appended, or None when no lesson was new."""

    batch: Batch | None


def append_export_rows(store: RawStore, rows: DataFrame, origin: Origin | None = None) -> Batch:
    """Append the lesson rows and key rows of export rows as one batch (key rows first).

    Histogram entries whose code point gives no key stay in the key rows with
    a NULL key and are also written apart, to the batch's quarantine. With
    an `origin`, the batch's marks are kept for each export.
    """
    marks = None
    if origin:
        dated = rows.where(F.col("timeStamp").isNotNull())
        marks = dated.groupBy("user_id", "export_id").agg(F.max("timeStamp").alias("mark"))
        marks = marks.withColumn("stream", F.lit(origin.stream))
    return store.append(
        flatten_lessons(rows, OWNER), flatten_keystats(rows, OWNER), invalid_code_points(rows), marks, origin
    )


def incremental_import(store: RawStore, exports: DataFrame) -> ImportResult:
    """Import each typist's newest export above their stored high-water mark.

    The marks come from the batches complete when the import starts, so they
    are fixed before anything is written. Rows at or before the mark are
    dropped, repeats above it are all kept. Nothing is written when no
    lesson is new, so a repeat run appends nothing.
    """
    marks = store.marks(store.batches())
    rows = rows_to_import(exports, marks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if rows.isEmpty():
            return ImportResult(None)
        return ImportResult(append_export_rows(store, rows))
    finally:
        rows.unpersist()


def backfill(store: RawStore, lesson_lines: DataFrame, key_lines: DataFrame) -> Batch:
    """Cast CSV lesson and key lines and append every line as one batch; nothing is matched."""
    return store.append(import_lessons_csv(lesson_lines), import_keystats_csv(key_lines))


@dataclass
class RefreshResult:
    imported: ImportResult
    reports: ReportOutputs


def refresh(store: RawStore, exports: DataFrame, out_root: str) -> RefreshResult:
    """Import the newest exports, then rebuild every report from the whole store.

    An import failure propagates before anything is rebuilt; the rebuild runs
    even when nothing was new.
    """
    imported = incremental_import(store, exports)
    outputs = build_reports(store.lessons(), store.keys(), out_root)
    return RefreshResult(imported, outputs)


def newest_export_sizes(exports: DataFrame) -> DataFrame:
    """Per typist with exports: rows of their newest export."""
    return newest_export_rows(exports).groupBy("user_id").agg(F.count(F.lit(1)).alias("lessons_seen"))
