"""A store that lost and repeated rows, repaired."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import export_rows, key_rows, lesson_rows
from typewise.operators.repair import without_repeats
from typewise.plans.imports import incremental_import
from typewise.plans.repair import repair_store
from typewise.sources.store import RawStore

OLD, LOST, NEW, BARE = (f"2025-03-{day}T00:00:00.000Z" for day in ("01", "02", "03", "04"))
T0 = datetime.datetime(2025, 4, 1)


def bag(rows, *columns):
    return sorted((tuple(r) for r in rows.select(*columns).collect()), key=str)


@pytest.fixture
def exports(spark):
    entry = [("97", 10, 1, 80), ("-1", 1, 0, None)]
    return export_rows(spark, [
        (1, 1, T0, LOST, "us", "words", 10, 1000, 1, 100.0, entry),
        # The newest export that has a lesson decides, with the greater number if two are of one time.
        (2, 1, T0 + datetime.timedelta(days=1), LOST, "us", "words", 20, 1000, 1, 200.0, entry),
        (3, 1, T0 + datetime.timedelta(days=1), LOST, "us", "words", 30, 1000, 1, float("nan"), entry),
        (3, 1, T0 + datetime.timedelta(days=1), LOST, "us", "words", 30, 1000, 1, float("nan"), entry),
        (3, 1, T0 + datetime.timedelta(days=1), OLD, "us", "words", 99, 1000, 1, 200.0, [("98", 7, 0, 70)]),
        (3, 1, T0 + datetime.timedelta(days=1), NEW, "us", "words", 99, 1000, 1, 200.0, entry),
        (3, 1, T0 + datetime.timedelta(days=1), BARE, "us", "words", 40, 1000, 1, 200.0, None),
        (3, 1, T0 + datetime.timedelta(days=1), None, "us", "words", 50, 1000, 1, 200.0, entry),
    ])


@pytest.fixture
def store(spark, scratch):
    """The old lesson has no key rows, the new one has both; rows without a timestamp are stored twice."""
    lesson_rows(spark, [
        (1, 1, OLD, "us", "words", 5, 1000, 1, None), (2, 1, OLD, "us", "words", 5, 1000, 1, None),
        (3, 1, OLD, "us", "words", 6, 1000, 1, None), (4, 1, NEW, "us", "words", 7, 1000, 1, 200.0),
        (5, 1, None, None, None, 8, None, 1, None), (6, 1, None, None, None, 8, None, 1, None),
    ]).write.parquet(f"{scratch}/l")
    key_rows(spark, [(1, 1, NEW, 97, "a", 3, 1, 90), (2, 1, NEW, 97, "a", 3, 1, 90), (3, 1, NEW, 97, "a", 3, None, 90)]).write.parquet(f"{scratch}/k")
    return RawStore(spark, f"{scratch}/store", [f"{scratch}/l"], [f"{scratch}/k"])


LESSONS = [(1, OLD, 5), (1, OLD, 6), (1, LOST, 30), (1, NEW, 7), (1, BARE, 40), (1, None, 8)]
KEYS = [(OLD, "b", 7, 0), (LOST, "a", 10, 1), (LOST, None, 1, 0), (NEW, "a", 3, 1), (NEW, "a", 3, None)]


def check(repaired):
    assert bag(repaired.lessons(), "user_id", "timeStamp", "length") == sorted(LESSONS, key=str)
    assert bag(repaired.keys(), "timeStamp", "key", "hitCount", "missCount") == sorted(KEYS, key=str)


def test_lost_rows_return_and_repeats_go(store, exports, scratch):
    before = bag(store.lessons(), "*"), bag(store.keys(), "*")
    repaired = repair_store(store, exports, f"{scratch}/repaired")
    check(repaired)
    assert sorted(x.id for x in repaired.lessons().where("id is not null").collect()) == [1, 3, 4, 5]
    assert (bag(store.lessons(), "*"), bag(store.keys(), "*")) == before


def test_repairing_again_changes_nothing(store, exports, scratch):
    once = repair_store(store, exports, f"{scratch}/once")
    twice = repair_store(once, exports, f"{scratch}/twice")
    assert bag(twice.lessons(), "*") == bag(once.lessons(), "*")
    assert bag(twice.keys(), "*") == bag(once.keys(), "*")


def test_a_batch_stored_twice_gives_the_same(store, exports, scratch):
    batch = incremental_import(store, exports).batch
    store.append(store.batch_lessons(batch), store.batch_keys(batch))
    check(repair_store(store, exports, f"{scratch}/repaired"))


def test_rows_of_a_lesson_stay_together(spark):
    """Scattered over the repaired table, they would take several times the space there and in each later shuffle."""
    stamps = [f"2025-03-01T00:00:{second:02}.000Z" for second in range(20)]
    rows = [(n, 1, stamps[n % 20], 97 + n // 20, chr(97 + n // 20), 3, 1, 90) for n in range(400)]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        kept = without_repeats(key_rows(spark, rows + [(n + 400, *row) for n, *row in rows]))
        places = kept.withColumn("place", F.spark_partition_id()).select("id", "timeStamp", "place").collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(x.id for x in places) == list(range(400))
    assert len({(x.timeStamp, x.place) for x in places}) == 20
    assert len({x.place for x in places}) > 1
