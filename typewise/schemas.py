"""Fixed schemas of every stored table, input file and report.

Column order is part of each contract: reports are written and read back in
exactly this order, and missing columns are added as typed NULLs rather than
inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


_LESSON_FIELDS = [
    ("timeStamp", StringType()),
    ("layout", StringType()),
    ("textType", StringType()),
    ("length", LongType()),
    ("time_ms", LongType()),
    ("errors", LongType()),
    ("speed", DoubleType()),
]

_KEY_FIELDS = [
    ("timeStamp", StringType()),
    ("codePoint", LongType()),
    ("key", StringType()),
    ("hitCount", LongType()),
    ("missCount", LongType()),
    ("timeToType_ms", LongType()),
]

# Stored raw lesson rows: one per lesson, as imported.
LESSON_LOG = _struct([("id", LongType()), ("user_id", LongType())] + _LESSON_FIELDS)
# Stored raw key rows: one per histogram entry of a lesson.
KEY_LOG = _struct([("id", LongType()), ("user_id", LongType())] + _KEY_FIELDS)

# Rows of a typist's lessons without the store's row id.
LESSON_ROW = _struct([("user_id", LongType())] + _LESSON_FIELDS)
KEY_ROW = _struct([("user_id", LongType())] + _KEY_FIELDS)

# One histogram entry as written in an export; the code point stays text so a
# fractional or absent value can be told apart from a whole number.
HISTOGRAM_ENTRY_TEXT = _struct(
    [
        ("codePoint", StringType()),
        ("hitCount", LongType()),
        ("missCount", LongType()),
        ("timeToType", LongType()),
    ]
)
# One lesson object inside an export file's top-level JSON array.
EXPORT_LESSON = _struct(
    [
        ("timeStamp", StringType()),
        ("layout", StringType()),
        ("textType", StringType()),
        ("length", LongType()),
        ("time", LongType()),
        ("errors", LongType()),
        ("speed", DoubleType()),
        ("histogram", ArrayType(HISTOGRAM_ENTRY_TEXT, True)),
    ]
)

# Export rows as read: the file's identity and owner, then the lesson fields.
EXPORT_ROWS = _struct(
    [
        ("export_id", LongType()),
        ("user_id", LongType()),
        ("exported_at", TimestampType()),
    ]
    + [(f.name, f.dataType) for f in EXPORT_LESSON.fields]
)

# Quarantined histogram entries: those whose code point gives no key.
INVALID_ENTRY = _struct(
    [
        ("export_id", LongType()),
        ("user_id", LongType()),
        ("timeStamp", StringType()),
        ("code_point_text", StringType()),
        ("hitCount", LongType()),
        ("missCount", LongType()),
        ("timeToType", LongType()),
    ]
)

# Backfill CSV lines, every cell as text.
LESSON_CSV = _struct(
    [("user_id", LongType())] + [(name, StringType()) for name, _ in _LESSON_FIELDS]
)
KEY_CSV = _struct(
    [("user_id", LongType())] + [(name, StringType()) for name, _ in _KEY_FIELDS]
)

# Daily report, in build order.
DAILY_REPORT_COLUMNS = [
    ("date", StringType()),
    ("num_lessons", LongType()),
    ("total_chars", LongType()),
    ("total_errors", LongType()),
    ("avg_wpm", DoubleType()),
    ("total_keystrokes", LongType()),
    ("avg_latency", DoubleType()),
    ("ttfe", DoubleType()),
    ("error_rate", DoubleType()),
    ("avg_accuracy", DoubleType()),
    ("rolling_7d_wpm", DoubleType()),
    ("rolling_30d_wpm", DoubleType()),
    ("rolling_7d_error_rate", DoubleType()),
    ("rolling_30d_error_rate", DoubleType()),
    ("rolling_7d_latency", DoubleType()),
]

# The stored 10-column daily table; daily ttke has no source and stays NULL.
DAILY_TABLE_COLUMNS = [
    ("date", StringType()),
    ("total_keystrokes", LongType()),
    ("avg_wpm", DoubleType()),
    ("avg_accuracy", DoubleType()),
    ("error_rate", DoubleType()),
    ("avg_latency", DoubleType()),
    ("ttfe", DoubleType()),
    ("ttke", DoubleType()),
    ("rolling_7d_wpm", DoubleType()),
    ("rolling_30d_wpm", DoubleType()),
]

# Key report and weak-key list.
KEY_REPORT_COLUMNS = [
    ("key", StringType()),
    ("attempts", LongType()),
    ("errors", LongType()),
    ("avg_latency", DoubleType()),
    ("last_timestamp", StringType()),
    ("ttke", LongType()),
    ("miss_rate", DoubleType()),
    ("weak_score", DoubleType()),
]

# The stored 6-column key table.
KEY_TABLE_COLUMNS = [
    ("key", StringType()),
    ("attempts", LongType()),
    ("errors", LongType()),
    ("miss_rate", DoubleType()),
    ("avg_latency", DoubleType()),
    ("last_timestamp", StringType()),
]


def with_by(by: tuple[str, ...], columns: list[tuple[str, object]]) -> StructType:
    """Schema of a report whose rows are grouped by the `by` columns (long ids)."""
    return _struct([(name, LongType()) for name in by] + list(columns))


def conform_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select `schema`'s columns in order, casting each and adding absent ones as NULL."""
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
