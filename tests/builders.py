"""Small inputs built by the tests themselves."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession

from typewise import schemas

# A made-up export of one typist: two lessons on 1 March, an aborted lesson on
# 2 March without speed or histogram, and a lesson on 20 March whose histogram
# has an entry without latency and one with an invalid code point.
HAND_WORKED_EXPORT = [
    {"timeStamp": "2025-03-01T09:00:00.000Z", "layout": "us", "textType": "words",
     "length": 100, "time": 24000, "errors": 5, "speed": 250.0,
     "histogram": [{"codePoint": 97, "hitCount": 150, "missCount": 3, "timeToType": 200},
                   {"codePoint": 32, "hitCount": 40, "missCount": 0, "timeToType": 100}]},
    {"timeStamp": "2025-03-01T18:00:00.000Z", "layout": "us", "textType": "words",
     "length": 300, "time": 60000, "errors": 3, "speed": 300.0,
     "histogram": [{"codePoint": 97, "hitCount": 45, "missCount": 2, "timeToType": 100},
                   {"codePoint": 1078, "hitCount": 0, "missCount": 1, "timeToType": 0}]},
    {"timeStamp": "2025-03-02T08:00:00.000Z", "length": 0, "errors": 0},
    {"timeStamp": "2025-03-20T08:00:00.000Z", "layout": "us", "textType": "code",
     "length": 200, "time": 30000, "errors": 10, "speed": 400.0,
     "histogram": [{"codePoint": 32, "hitCount": 190, "missCount": 10, "timeToType": 140},
                   {"codePoint": 34, "hitCount": 0, "missCount": 0},
                   {"codePoint": -1, "hitCount": 5, "missCount": 0, "timeToType": 300}]},
]


def write_export(root: str, user_id: int, export_id: int, exported_at: str, text: str) -> str:
    """Write one export file under the export folder layout; returns its folder."""
    folder = os.path.join(root, f"user_id={user_id}", f"export_id={export_id}", f"exported_at={exported_at}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "typing-data.json"), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def export_json(lessons: list[dict]) -> str:
    return json.dumps(lessons)


def lesson_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Stored lesson rows: (id, user_id, timeStamp, layout, textType, length, time_ms, errors, speed)."""
    return spark.createDataFrame(rows, schemas.LESSON_LOG)


def key_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Stored key rows: (id, user_id, timeStamp, codePoint, key, hitCount, missCount, timeToType_ms)."""
    return spark.createDataFrame(rows, schemas.KEY_LOG)


def export_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Export rows as read: (export_id, user_id, exported_at, timeStamp, layout, textType,
    length, time, errors, speed, histogram of (codePoint text, hitCount, missCount, timeToType))."""
    return spark.createDataFrame(rows, schemas.EXPORT_ROWS)
