"""Stored reports that follow the store: each run adds the import batches that a report lacks.

The key reports come from a stored state of sums and extremes for each typist and key, which absorbs the
key rows of new batches alone. Adding sums and comparing extremes is exact, so the result equals a full
rebuild. Daily reports are rebuilt for the typists in new batches. Which job wrote a batch, how many runs
it takes and where an earlier run stopped make no difference.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from typewise import schemas
from typewise.operators.daily import daily_report
from typewise.operators.joins import join_small
from typewise.operators.keys import key_state, merge_key_states, report_from_state, weak_keys
from typewise.plans.imports import ImportResult, incremental_import
from typewise.sources.reports import daily_report_schema, key_report_schema
from typewise.sources.store import Batch, RawStore
from typewise.sources.typist_tables import BUCKETS, EXTRA, bucket_of, coverage, read_buckets, replace_buckets

OWNER = ("user_id",)

# Folder names of the tables under a report root.
KEY_STATE = "key_state"
KEY_REPORTS = "key_reports"
WEAK_KEYS = "weak_keys"
DAILY_REPORTS = "daily_reports"

KEY_STATE_SCHEMA = schemas.with_by(
    OWNER,
    [
        ("key", StringType()),
        ("attempts", LongType()),
        ("errors", LongType()),
        ("latency_sum", LongType()),
        ("latency_count", LongType()),
        ("last_timestamp", StringType()),
        ("ttke", LongType()),
    ],
)


def _within(buckets: Sequence[int]):
    return F.col("bucket").isin(list(buckets))


def _lacking(
    covered: dict[int, int],
    batches: Sequence[Batch],
    everything: Callable[[Sequence[Batch]], DataFrame],
    appended: Callable[[Sequence[Batch]], DataFrame],
) -> DataFrame | None:
    """The store's rows that a table lacks, given what each of its buckets covers; None if all is there."""
    same = defaultdict(list)
    for bucket in range(BUCKETS):
        same[covered.get(bucket)].append(bucket)
    parts = []
    for covers, buckets in same.items():
        missing = [b for b in batches if covers is None or b.seq > covers]
        if covers is None:
            rows = everything(batches).drop("id")
        elif missing:
            rows = appended(missing)
        else:
            continue
        parts.append(rows.where(bucket_of().isin(buckets)) if len(buckets) < BUCKETS else rows)
    return reduce(DataFrame.unionByName, parts) if parts else None


def _buckets(rows: DataFrame) -> list[int]:
    return [r.bucket for r in rows.select(bucket_of()).distinct().collect()]


def _update_key_state(store: RawStore, root: str) -> None:
    batches, path = store.batches(), f"{root}/{KEY_STATE}"
    stored = read_buckets(store.spark, path, KEY_STATE_SCHEMA)
    rows = _lacking(coverage(stored), batches, store.keys, store.appended_keys)
    if rows is None:
        return
    new = key_state(rows, OWNER).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        changed = _buckets(new)
        if changed:
            merged = merge_key_states([stored.where(_within(changed)).drop(*EXTRA), new], OWNER)
            replace_buckets(merged.withColumn("covers", F.lit(batches[-1].seq if batches else 0)), path)
    finally:
        new.unpersist()


def _follow(
    source: DataFrame, path: str, schema: StructType, derive: Callable[[DataFrame], DataFrame]
) -> None:
    """Derive a table's buckets again where it covers other batches than `source`."""
    wanted, known = coverage(source), coverage(read_buckets(source.sparkSession, path, schema))
    changed = [bucket for bucket, covers in wanted.items() if known.get(bucket) != covers]
    if changed:
        covers = F.create_map(*(F.lit(x) for bucket in changed for x in (bucket, wanted[bucket])))
        rows = derive(source.where(_within(changed)).drop(*EXTRA))
        replace_buckets(rows.withColumn("covers", covers[bucket_of()].cast("long")), path)


def catch_up_key_reports(store: RawStore, root: str) -> None:
    """Bring the key reports and weak-key lists under `root` up to date with the store."""
    spark = store.spark
    _update_key_state(store, root)
    state = read_buckets(spark, f"{root}/{KEY_STATE}", KEY_STATE_SCHEMA)
    schema = key_report_schema(OWNER)
    _follow(state, f"{root}/{KEY_REPORTS}", schema, lambda rows: report_from_state(rows, OWNER, sort=False))
    reports = read_buckets(spark, f"{root}/{KEY_REPORTS}", schema)
    _follow(reports, f"{root}/{WEAK_KEYS}", schema, lambda rows: weak_keys(rows, OWNER))


def catch_up_daily_reports(store: RawStore, root: str) -> None:
    """Rebuild the daily reports under `root` of the typists in store batches that the reports lack.

    Their lesson and key rows are picked before any aggregation, so only these are shuffled. The rows of other
    typists in the same buckets are copied.
    """
    batches, path = store.batches(), f"{root}/{DAILY_REPORTS}"
    stored = read_buckets(store.spark, path, daily_report_schema(OWNER))
    covered = coverage(stored)
    lessons = _lacking(covered, batches, store.lessons, store.appended_lessons)
    keys = _lacking(covered, batches, store.keys, store.appended_keys)
    if lessons is None:
        return
    typists = lessons.select("user_id").unionByName(keys.select("user_id")).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        changed = _buckets(typists)
        if not changed:
            return
        history = store.lessons(batches), store.keys(batches)
        if covered:
            history = [join_small(rows, typists, OWNER, "left_semi") for rows in history]
        rows = daily_report(*history, OWNER, sort=False)
        others = join_small(stored.where(_within(changed)).drop(*EXTRA), typists, OWNER, "left_anti") if covered else None
        rows = rows if others is None else rows.unionByName(others)
        replace_buckets(rows.withColumn("covers", F.lit(batches[-1].seq if batches else 0)), path)
    finally:
        typists.unpersist()


def catch_up_reports(store: RawStore, root: str) -> None:
    """Bring the key reports, weak-key lists and daily reports under `root` up to date with the store.

    Builds them on the first run. A run without new batches changes nothing.
    """
    catch_up_key_reports(store, root)
    catch_up_daily_reports(store, root)


def read_key_reports(spark: SparkSession, root: str) -> DataFrame:
    return read_buckets(spark, f"{root}/{KEY_REPORTS}", key_report_schema(OWNER)).drop(*EXTRA)


def read_weak_keys(spark: SparkSession, root: str) -> DataFrame:
    return read_buckets(spark, f"{root}/{WEAK_KEYS}", key_report_schema(OWNER)).drop(*EXTRA)


def read_daily_reports(spark: SparkSession, root: str) -> DataFrame:
    return read_buckets(spark, f"{root}/{DAILY_REPORTS}", daily_report_schema(OWNER)).drop(*EXTRA)


def _of_imported(store: RawStore, imported: ImportResult, reports: DataFrame) -> DataFrame:
    """The report rows of the typists with rows in an import."""
    batches = [imported.batch] if imported.batch else []
    lessons, keys = store.appended_lessons(batches), store.appended_keys(batches)
    typists = lessons.select("user_id").unionByName(keys.select("user_id")).distinct()
    return join_small(reports, typists, OWNER, "left_semi")


def refresh_changed_typists(store: RawStore, exports: DataFrame, root: str) -> DataFrame:
    """Import, then update the key reports; the report rows of the typists that the import touched."""
    imported = incremental_import(store, exports)
    catch_up_key_reports(store, root)
    return _of_imported(store, imported, read_key_reports(store.spark, root))


def refresh_daily_changed_typists(store: RawStore, exports: DataFrame, root: str) -> DataFrame:
    """Import, then update the daily reports; the report rows of the typists that the import touched."""
    imported = incremental_import(store, exports)
    catch_up_daily_reports(store, root)
    return _of_imported(store, imported, read_daily_reports(store.spark, root))
