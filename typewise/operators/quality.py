"""Consistency checks of the raw stores: repeated content and lessons without their other half."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LESSON_CONTENT = ("user_id", "timeStamp", "layout", "textType", "length", "time_ms", "errors", "speed")
LESSON_IDENTITY = ["user_id", "timeStamp"]


def duplicate_lesson_rows(lessons: DataFrame) -> DataFrame:
    """Lesson content stored more than once (every column but the row id, NULLs equal)."""
    return (
        lessons.groupBy(*LESSON_CONTENT)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def _rows_per_lesson(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy(*LESSON_IDENTITY).agg(F.count(F.lit(1)).alias(name))


def _lesson_keys(rows: DataFrame) -> DataFrame:
    return rows.select(*LESSON_IDENTITY).where(F.col("timeStamp").isNotNull()).distinct()


def orphan_keystats(keys: DataFrame, lessons: DataFrame) -> DataFrame:
    """Key rows per (user_id, timeStamp) with no stored lesson of that typist and timestamp.

    A NULL timestamp never matches, so its key rows always form one group here.
    """
    return _rows_per_lesson(keys, "key_rows").join(_lesson_keys(lessons), LESSON_IDENTITY, "left_anti")


def lessons_without_keystats(lessons: DataFrame, keys: DataFrame) -> DataFrame:
    """Stored lessons per (user_id, timeStamp) with no key row, as after an interrupted import."""
    return _rows_per_lesson(lessons, "lesson_rows").join(_lesson_keys(keys), LESSON_IDENTITY, "left_anti")
