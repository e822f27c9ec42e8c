"""Aggregates kept current while stored rows arrive as a stream of files.

The aggregation is the batch one (`daily_lessons`, `key_totals`) run by
Structured Streaming in update mode: Spark keeps the running per-group state
in its state store under the checkpoint, so a restart resumes from the last
committed micro-batch without counting a row twice or missing one.

Each micro-batch's updated groups are written as their own committed folder
`epoch=<batch id>-<token>`; the current result is, for every group, its row
from the newest epoch. A micro-batch replayed after a crash writes the same
rows again under the same epoch number, and readers keep one folder per
epoch, so the replay changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from typewise import schemas
from typewise.operators.daily import TYPIST, daily_lessons
from typewise.operators.keys import key_totals
from typewise.sources import folders

EPOCH = "epoch"


def _write_epoch(rows: DataFrame, epoch: int, out: str) -> None:
    name = f"{EPOCH}={epoch:06d}-{uuid.uuid4().hex[:12]}"
    tagged = rows.withColumn("_epoch", F.lit(epoch).cast("long"))
    tagged.write.mode("errorifexists").parquet(f"{out.rstrip('/')}/{name}")


def updates_writer(out: str):
    """foreachBatch function writing each micro-batch's updated groups as an epoch folder."""

    def write(rows: DataFrame, epoch: int) -> None:
        _write_epoch(rows, epoch, out)

    return write


def current_groups(spark: SparkSession, out: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The current aggregate rows: each group's row from the newest epoch that updated it."""
    per_epoch: dict[int, folders.Folder] = {}
    for folder in folders.committed(spark, out, EPOCH):
        per_epoch[folder.seq] = folder
    if not per_epoch:
        return spark.createDataFrame([], schema)
    paths = [per_epoch[seq].path for seq in sorted(per_epoch)]
    tagged = StructType(list(schema.fields) + [StructField("_epoch", LongType(), True)])
    rows = spark.read.schema(tagged).parquet(*paths)
    values = [c for c in schema.names if c not in keys]
    newest = F.max_by(F.struct(*values), "_epoch").alias("_row")
    return rows.groupBy(*keys).agg(newest).select(*keys, *(F.col(f"_row.{v}").alias(v) for v in values))


def run_update_stream(
    aggregated: DataFrame, out: str, checkpoint: str, available_now: bool = True
):
    """Start the update-mode stream writing epochs to `out`; waits for it with `available_now`."""
    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(updates_writer(out))
        .option("checkpointLocation", checkpoint)
    )
    query = query.trigger(availableNow=True) if available_now else query
    handle = query.start()
    if available_now:
        handle.awaitTermination()
    return handle


DAILY_LESSONS = schemas.with_by(
    TYPIST,
    [
        ("day", schemas.StringType()),
        ("num_lessons", schemas.LongType()),
        ("total_chars", schemas.LongType()),
        ("total_errors", schemas.LongType()),
        ("avg_wpm", schemas.DoubleType()),
    ],
)
KEY_TOTALS = schemas.with_by(
    TYPIST,
    [
        ("key", schemas.StringType()),
        ("attempts", schemas.LongType()),
        ("errors", schemas.LongType()),
        ("avg_latency", schemas.DoubleType()),
        ("last_timestamp", schemas.StringType()),
    ],
)


def lesson_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.LESSON_LOG).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def key_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.KEY_LOG).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_daily_lessons_stream(
    spark: SparkSession, folder: str, work: str, max_files: int | None = None
) -> DataFrame:
    """Process the lesson files now in `folder` (a path or pattern) and return the current daily aggregates."""
    out, checkpoint = f"{work}/daily_lessons", f"{work}/checkpoints/daily_lessons"
    run_update_stream(daily_lessons(lesson_stream(spark, folder, max_files)), out, checkpoint)
    return current_groups(spark, out, DAILY_LESSONS, ["user_id", "day"])


def run_key_totals_stream(
    spark: SparkSession, folder: str, work: str, max_files: int | None = None
) -> DataFrame:
    """Process the key files now in `folder` (a path or pattern) and return the current key totals."""
    out, checkpoint = f"{work}/key_totals", f"{work}/checkpoints/key_totals"
    run_update_stream(key_totals(key_stream(spark, folder, max_files)), out, checkpoint)
    return current_groups(spark, out, KEY_TOTALS, ["user_id", "key"])
