"""Stored reports equal a full rebuild however the store's batches came about."""

from __future__ import annotations

import datetime
import glob
import os

import pytest

from tests.builders import export_rows, key_rows, lesson_rows
from tests.compare import mismatches
from typewise import schemas
from typewise.operators.daily import daily_report
from typewise.operators.keys import key_report, weak_keys
from typewise.plans import catch_up, imports
from typewise.sources.store import Origin, RawStore
from typewise.sources.typist_tables import replace_buckets
from typewise.streaming.imports import import_micro_batch

T0 = datetime.datetime(2025, 4, 1)
TABLES = (catch_up.KEY_STATE, catch_up.KEY_REPORTS, catch_up.WEAK_KEYS, catch_up.DAILY_REPORTS)


def exports(spark, export_id, user, stamps):
    return export_rows(spark, [
        (export_id, user, T0 + datetime.timedelta(days=export_id), ts, "us", "words", 10, 1000, 1, 200.0,
         [("97", 150, 2, 80), ("98", 1, 1, 0)]) for ts in stamps
    ])


@pytest.fixture
def store(spark, scratch):
    lesson_rows(spark, [(n, n, "2025-03-10T00:00:00.000Z", "us", "words", 10, 1000, 1, 200.0) for n in (1, 2)]).write.parquet(f"{scratch}/l")
    key_rows(spark, [(n, n, "2025-03-10T00:00:00.000Z", 97, "a", 300, 3, 150) for n in (1, 2)]).write.parquet(f"{scratch}/k")
    return RawStore(spark, f"{scratch}/store", [f"{scratch}/l"], [f"{scratch}/k"])


def backfill(spark, store):
    lines = spark.createDataFrame([(3, "2018-01-01T00:00:00.000Z", "us", "words", "10", "1000", "1", "200.5")], schemas.LESSON_CSV)
    keys = spark.createDataFrame([(3, "2018-01-01T00:00:00.000Z", "97", "a", "400", "9", "100")], schemas.KEY_CSV)
    imports.backfill(store, lines, keys)


def files(root):
    return {path: os.path.getmtime(path) for path in glob.glob(f"{root}/**/*.parquet", recursive=True)}


def problems(spark, store, root):
    full = key_report(store.keys(), sort=False)
    pairs = [
        (catch_up.read_key_reports(spark, root), full),
        (catch_up.read_weak_keys(spark, root), weak_keys(full)),
        (catch_up.read_daily_reports(spark, root), daily_report(store.lessons(), store.keys(), sort=False)),
    ]
    return [x for got, want in pairs for x in mismatches([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])]


def test_batches_of_every_job_reach_the_reports_once(spark, scratch, store):
    root = f"{scratch}/reports"
    catch_up.catch_up_reports(store, root)
    assert not problems(spark, store, root)
    imports.incremental_import(store, exports(spark, 1, 1, ["2025-03-11T00:00:00.000Z"]))
    backfill(spark, store)
    import_micro_batch(store, exports(spark, 2, 2, ["2025-03-12T00:00:00.000Z"]), Origin("s", 0))
    catch_up.catch_up_reports(store, root)
    assert not problems(spark, store, root)
    before = files(root)
    catch_up.catch_up_reports(store, root)
    assert files(root) == before


def test_run_that_stopped_between_state_and_reports_is_made_good(spark, scratch, store, monkeypatch):
    root = f"{scratch}/reports"
    catch_up.catch_up_reports(store, root)
    new = exports(spark, 1, 1, ["2025-03-11T00:00:00.000Z"])

    def stop(*args, **kwargs):
        raise RuntimeError("stopped for the test")

    for step in ("report_from_state", "weak_keys", "daily_report"):
        with monkeypatch.context() as patch:
            patch.setattr(catch_up, step, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                imports.incremental_import(store, new)
                catch_up.catch_up_reports(store, root)
    backfill(spark, store)
    catch_up.catch_up_reports(store, root)
    assert not problems(spark, store, root)


def test_buckets_of_different_age_catch_up_once(spark, scratch, store):
    """As after a run that stopped while Spark replaced the partitions: typist 1 is old, typist 2 is new."""
    root = f"{scratch}/reports"
    catch_up.catch_up_reports(store, root)
    old = {name: spark.read.parquet(f"{root}/{name}").where("user_id = 1").drop("bucket").toArrow() for name in TABLES}
    imports.incremental_import(store, exports(spark, 1, 1, ["2025-03-11T00:00:00.000Z"]))
    imports.incremental_import(store, exports(spark, 2, 2, ["2025-03-12T00:00:00.000Z"]))
    catch_up.catch_up_reports(store, root)
    for name, rows in old.items():
        replace_buckets(spark.createDataFrame(rows), f"{root}/{name}")
    assert problems(spark, store, root)
    catch_up.catch_up_reports(store, root)
    assert not problems(spark, store, root)


def test_replayed_micro_batch_appends_nothing(spark, store):
    # A typist without a mark, whose lessons have no timestamp, is not protected by marks.
    rows = exports(spark, 1, 7, [None, None])
    import_micro_batch(store, rows, Origin("s", 4))
    import_micro_batch(store, rows, Origin("s", 4))
    assert store.appended_lessons().count() == 2


def test_export_in_several_files_is_complete_and_later_exports_respect_it(spark, store):
    import_micro_batch(store, exports(spark, 1, 1, ["2025-03-09T00:00:00.000Z", "2025-03-14T00:00:00.000Z"]), Origin("s", 0))
    import_micro_batch(store, exports(spark, 1, 1, ["2025-03-08T00:00:00.000Z", "2025-03-12T00:00:00.000Z"]), Origin("s", 1))
    import_micro_batch(store, exports(spark, 2, 1, ["2025-03-13T00:00:00.000Z", "2025-03-15T00:00:00.000Z"]), Origin("s", 2))
    days = sorted(r.timeStamp[8:10] for r in store.appended_lessons().collect())
    assert days == ["12", "14", "15"]
    # Another stream holds the same export against all that is stored.
    import_micro_batch(store, exports(spark, 1, 1, ["2025-03-12T00:00:00.000Z"]), Origin("other", 0))
    assert store.appended_lessons().count() == 3
