"""Importing export files as they arrive, with Structured Streaming.

Export files are read as a file stream (each file whole, one task per file)
and every micro-batch is imported into the raw store by `foreachBatch`:
each file counts against the mark left by the files before it. Within a
micro-batch the files of one typist are taken in (exported_at, export_id)
order and each file's mark is the stored mark raised by that typist's
earlier files in the batch, which equals importing the files one at a time,
so several files can share a micro-batch. The marks live in the store, so
no state store is needed. They are kept for each export, and a file is not
held against other files of its own export, so a large export may come in
several files. The micro-batch's number is committed with its rows: a
micro-batch replayed after a crash appends nothing again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typewise.operators.ingest import rows_after_file_marks
from typewise.plans.imports import append_export_rows
from typewise.sources.exports import export_files_schema, parse_export_files
from typewise.sources.store import Origin, RawStore


def export_file_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Export rows of the files arriving under `root` (laid out as in `typewise.sources.exports`)."""
    reader = spark.readStream.schema(export_files_schema()).option("wholetext", True)
    # Files count however much older they are than the newest one.
    reader = reader.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.text(root).withColumn("file_path", F.col("_metadata.file_path"))
    return parse_export_files(files)


def import_micro_batch(store: RawStore, rows: DataFrame, origin: Origin) -> None:
    """Import one micro-batch of export rows into the store (key rows, then lessons), once."""
    if store.has(origin):
        return
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        marks = store.export_marks(origin.stream, store.batches())
        fresh = rows_after_file_marks(rows, marks).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not fresh.isEmpty():
                append_export_rows(store, fresh, origin)
        finally:
            fresh.unpersist()
    finally:
        rows.unpersist()


def start_import_stream(
    spark: SparkSession,
    exports_root: str,
    store: RawStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start importing export files under `exports_root`; with `available_now`, wait until done."""

    def import_batch(rows: DataFrame, epoch: int) -> None:
        import_micro_batch(store, rows, Origin(checkpoint, epoch))

    writer = (
        export_file_stream(spark, exports_root, max_files_per_trigger)
        .writeStream.foreachBatch(import_batch)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
