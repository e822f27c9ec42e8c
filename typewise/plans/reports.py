"""Building the reports and writing all of their outputs in one go."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from typewise.operators.daily import TYPIST, daily_report
from typewise.operators.keys import MIN_ATTEMPTS, TOP_N, key_report, weak_keys
from typewise.sources import reports as sinks

# Output folder names under a report root.
DAILY_TABLE = "daily_metrics"
KEY_TABLE = "key_metrics"
DAILY_CSV = "csv/daily_metrics"
KEY_CSV = "csv/key_metrics"
WEAK_KEYS_CSV = "csv/weak_keys"


@dataclass
class ReportOutputs:
    """Where one build wrote its outputs and how many rows each got."""

    root: str
    daily_rows: int
    key_rows: int
    weak_rows: int
    weak_written: bool

    def counts(self) -> list[tuple[str, int]]:
        return [
            ("daily_table", self.daily_rows),
            ("daily_csv", self.daily_rows),
            ("key_table", self.key_rows),
            ("key_csv", self.key_rows),
            ("weak_keys_csv", self.weak_rows if self.weak_written else 0),
        ]


def run_concurrently(tasks: Sequence[Callable[[], object]]) -> list:
    """Run independent Spark actions from separate threads; results in task order.

    Spark schedules the jobs side by side, so small outputs do not wait for
    each other and the cluster stays busy while one job finishes its tail.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [future.result() for future in futures]


def build_reports(
    lessons: DataFrame,
    keys: DataFrame,
    out_root: str,
    by: Sequence[str] = TYPIST,
    min_attempts: int = MIN_ATTEMPTS,
    top_n: int = TOP_N,
    single_file_csv: bool = False,
) -> ReportOutputs:
    """Build the daily report, key report and weak-key list; write all five outputs.

    Each report is computed once: both are persisted (computed side by side),
    the weak keys are derived from the persisted key report, and the five
    outputs are then written side by side from the cached rows. Every output
    replaces its earlier version; the weak-key CSV is only written when the
    list has rows.
    """
    by = list(by)
    out_root = out_root.rstrip("/")
    daily = daily_report(lessons, keys, by).persist(StorageLevel.MEMORY_AND_DISK)
    report = key_report(keys, by).persist(StorageLevel.MEMORY_AND_DISK)
    weak = weak_keys(report, by, min_attempts, top_n).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        daily_rows, key_rows = run_concurrently([daily.count, report.count])
        weak_rows = weak.count()
        written = run_concurrently(
            [
                lambda: sinks.write_daily_table(daily, f"{out_root}/{DAILY_TABLE}", by),
                lambda: sinks.write_key_table(report, f"{out_root}/{KEY_TABLE}", by),
                lambda: sinks.export_csv(daily, f"{out_root}/{DAILY_CSV}", single_file_csv),
                lambda: sinks.export_csv(report, f"{out_root}/{KEY_CSV}", single_file_csv),
                lambda: sinks.export_weak_keys_csv(weak, f"{out_root}/{WEAK_KEYS_CSV}", single_file_csv),
            ]
        )
    finally:
        weak.unpersist()
        daily.unpersist()
        report.unpersist()
    return ReportOutputs(out_root, daily_rows, key_rows, weak_rows, written[-1] is not None)


def read_daily_csv(spark: SparkSession, out_root: str, by: Sequence[str] = TYPIST) -> DataFrame:
    return sinks.read_csv_output(spark, f"{out_root.rstrip('/')}/{DAILY_CSV}", sinks.daily_report_schema(by))


def read_key_csv(spark: SparkSession, out_root: str, by: Sequence[str] = TYPIST) -> DataFrame:
    return sinks.read_csv_output(spark, f"{out_root.rstrip('/')}/{KEY_CSV}", sinks.key_report_schema(by))


def read_weak_keys_csv(spark: SparkSession, out_root: str, by: Sequence[str] = TYPIST) -> DataFrame:
    return sinks.read_csv_output(
        spark, f"{out_root.rstrip('/')}/{WEAK_KEYS_CSV}", sinks.key_report_schema(by)
    )


def read_daily_table(spark: SparkSession, out_root: str, by: Sequence[str] = TYPIST) -> DataFrame:
    return sinks.read_parquet_output(
        spark, f"{out_root.rstrip('/')}/{DAILY_TABLE}", sinks.daily_table_schema(by)
    )


def read_key_table(spark: SparkSession, out_root: str, by: Sequence[str] = TYPIST) -> DataFrame:
    return sinks.read_parquet_output(spark, f"{out_root.rstrip('/')}/{KEY_TABLE}", sinks.key_table_schema(by))
