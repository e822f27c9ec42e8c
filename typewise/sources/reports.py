"""Report outputs: the stored daily and key tables and the dashboard CSV files.

Each output lives in its own folder and is replaced by writing a new numbered
version next to the old ones (see `typewise.sources.folders`); readers take
the newest complete version, so a reader never sees a half-written report and
a failed write leaves the previous report in place.

CSV files are headed, quote and escape with a double quote, and keep leading
and trailing blanks, so that the space key is written as a space (Spark's
default writer would trim it to an empty string) and quote, comma and newline
keys survive a write and read unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from typewise import schemas
from typewise.sources import folders

VERSION = "version"

CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_READ_OPTIONS = {"header": True, "escape": '"', "multiLine": True}


def daily_table_schema(by: Sequence[str]) -> StructType:
    return schemas.with_by(tuple(by), schemas.DAILY_TABLE_COLUMNS)


def key_table_schema(by: Sequence[str]) -> StructType:
    return schemas.with_by(tuple(by), schemas.KEY_TABLE_COLUMNS)


def daily_report_schema(by: Sequence[str]) -> StructType:
    return schemas.with_by(tuple(by), schemas.DAILY_REPORT_COLUMNS)


def key_report_schema(by: Sequence[str]) -> StructType:
    return schemas.with_by(tuple(by), schemas.KEY_REPORT_COLUMNS)


def replace_parquet(df: DataFrame, parent: str) -> str:
    """Write `df` as the new version of the Parquet table at `parent`; returns its folder."""
    _, name = folders.next_name(df.sparkSession, parent, VERSION)
    path = f"{parent.rstrip('/')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return path


def replace_csv(df: DataFrame, parent: str, single_file: bool = False) -> str:
    """Write `df` as the new version of the headed CSV output at `parent`.

    `single_file` writes one file through one task, for small dashboard
    outputs only; otherwise each partition writes its own part, in order.
    """
    _, name = folders.next_name(df.sparkSession, parent, VERSION)
    path = f"{parent.rstrip('/')}/{name}"
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def current_version(spark: SparkSession, parent: str) -> str | None:
    found = folders.latest(spark, parent, VERSION)
    return None if found is None else found.path


def read_parquet_output(spark: SparkSession, parent: str, schema: StructType) -> DataFrame:
    """The newest complete version of a Parquet output (empty when there is none)."""
    path = current_version(spark, parent)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_csv_output(spark: SparkSession, parent: str, schema: StructType) -> DataFrame:
    """The newest complete version of a CSV output read back with its header and types."""
    path = current_version(spark, parent)
    if path is None:
        return spark.createDataFrame([], schema)
    # An explicit schema would bind CSV columns by position; read text by
    # header name instead and cast.
    text = spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", False).csv(path)
    return schemas.conform_columns(text, schema)


def write_daily_table(daily: DataFrame, parent: str, by: Sequence[str]) -> str:
    """Replace the stored daily table (10 columns after `by`; daily ttke is always NULL)."""
    return replace_parquet(schemas.conform_columns(daily, daily_table_schema(by)), parent)


def write_key_table(report: DataFrame, parent: str, by: Sequence[str]) -> str:
    """Replace the stored key table (6 columns after `by`; ttke and weak_score are dropped)."""
    return replace_parquet(schemas.conform_columns(report, key_table_schema(by)), parent)


def export_csv(report: DataFrame, parent: str, single_file: bool = False) -> str:
    """Replace a report's CSV output with all of its columns, in order."""
    return replace_csv(report, parent, single_file)


def export_weak_keys_csv(weak: DataFrame, parent: str, single_file: bool = False) -> str | None:
    """Write the weak-key CSV unless the list is empty; an older file then stays current."""
    if weak.isEmpty():
        return None
    return replace_csv(weak, parent, single_file)
