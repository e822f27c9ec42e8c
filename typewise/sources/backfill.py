"""Backfill CSV files from older tools: read them as text, then cast to typed rows.

Files are headed CSV with a double quote as both quote and escape character;
keys can be a space, a quote, a comma or a newline, so files are read
multi-line and cells are never trimmed. Columns are selected by header name,
never by position, and every cell stays text until the cast: counts may be
written with a decimal part of zeros ('112.0'), which a direct cast to a whole
number would reject.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typewise.functions.keys import decimal_number, whole_number

CSV_READ_OPTIONS = {"header": True, "escape": '"', "multiLine": True}

LESSON_CSV_COLUMNS = ("timeStamp", "layout", "textType", "length", "time_ms", "errors", "speed")
KEY_CSV_COLUMNS = ("timeStamp", "codePoint", "key", "hitCount", "missCount", "timeToType_ms")


def read_csv_text(
    spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str], user_id: int | None = None
) -> DataFrame:
    """Headed CSV files as text columns picked by name; absent columns become NULL.

    `user_id` tags the rows with their typist when the files carry no such column.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", False).csv(paths)
    present = set(raw.columns)
    cols = [F.col(c).cast("string").alias(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns]
    if "user_id" in present:
        owner = F.col("user_id").cast("long").alias("user_id")
    else:
        owner = F.lit(user_id).cast("long").alias("user_id")
    return raw.select(owner, *cols)


def read_lesson_csv(spark: SparkSession, paths, user_id: int | None = None) -> DataFrame:
    return read_csv_text(spark, paths, LESSON_CSV_COLUMNS, user_id)


def read_keystats_csv(spark: SparkSession, paths, user_id: int | None = None) -> DataFrame:
    return read_csv_text(spark, paths, KEY_CSV_COLUMNS, user_id)


def import_lessons_csv(lines: DataFrame) -> DataFrame:
    """Typed lesson rows from lesson CSV lines, one per line, repeats kept."""
    return lines.select(
        F.col("user_id").cast("long").alias("user_id"),
        "timeStamp",
        "layout",
        "textType",
        whole_number("length").alias("length"),
        whole_number("time_ms").alias("time_ms"),
        whole_number("errors").alias("errors"),
        decimal_number("speed").alias("speed"),
    )


def import_keystats_csv(lines: DataFrame) -> DataFrame:
    """Typed key rows from key CSV lines; the key is the file's text, never derived or trimmed."""
    return lines.select(
        F.col("user_id").cast("long").alias("user_id"),
        "timeStamp",
        whole_number("codePoint").alias("codePoint"),
        "key",
        whole_number("hitCount").alias("hitCount"),
        whole_number("missCount").alias("missCount"),
        whole_number("timeToType_ms").alias("timeToType_ms"),
    )

