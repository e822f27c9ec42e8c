"""The incremental import against the raw store: marks, repeats, late lessons, retries."""

from __future__ import annotations

import datetime

from tests.builders import export_rows, lesson_rows
from typewise import schemas
from typewise.operators.ingest import dropped_late_lessons, rows_after_file_marks
from typewise.plans.imports import backfill, incremental_import, refresh
from typewise.sources.store import RawStore

T0 = datetime.datetime(2025, 4, 1, 0, 0, 0)


def entry(cp, hits=1, misses=0, latency=100):
    return (cp, hits, misses, latency)


def export(export_id, user_id, at, lessons):
    return [(export_id, user_id, at, ts, "us", "words", 10, 1000, 1, 200.0, hist) for ts, hist in lessons]


def store_with(spark, root, stored):
    path = f"{root}/base_lessons"
    lesson_rows(spark, stored).write.parquet(path)
    empty_keys = f"{root}/base_keys"
    spark.createDataFrame([], schemas.KEY_LOG).write.parquet(empty_keys)
    return RawStore(spark, f"{root}/store", [path], [empty_keys])


def lesson_ts(df):
    return sorted(((r.user_id, r.timeStamp) for r in df.collect()), key=lambda p: (p[0], p[1] or ""))


def test_mark_drops_old_keeps_repeats_and_repeat_run_appends_nothing(spark, scratch):
    stored = [(1, 1, "2025-03-10T00:00:00.000Z", "us", "words", 10, 1000, 1, 200.0)]
    store = store_with(spark, scratch, stored)
    rows = export(10, 1, T0, [
        ("2025-03-05T00:00:00.000Z", [entry("97")]),          # before the mark, never stored: dropped
        ("2025-03-10T00:00:00.000Z", [entry("97")]),          # at the mark: dropped
        ("2025-03-11T00:00:00.000Z", [entry("97"), entry("32")]),
        ("2025-03-11T00:00:00.000Z", [entry("97")]),          # repeat above the mark: kept
        (None, [entry("98")]),                                # null timestamp with a mark: dropped
    ]) + export(20, 2, T0, [(None, None), ("2025-01-01T00:00:00.000Z", [])])  # no mark: all kept
    exports = export_rows(spark, rows)
    late = [(r.user_id, r.timeStamp, r.export_rows) for r in dropped_late_lessons(exports, store.lessons()).collect()]
    assert late == [(1, "2025-03-05T00:00:00.000Z", 1)]
    first = incremental_import(store, exports)
    assert first.batch is not None
    assert lesson_ts(store.batch_lessons(first.batch)) == [
        (1, "2025-03-11T00:00:00.000Z"), (1, "2025-03-11T00:00:00.000Z"),
        (2, None), (2, "2025-01-01T00:00:00.000Z"),
    ]
    assert store.batch_keys(first.batch).count() == 3
    again = incremental_import(store, exports)
    assert again.batch is None
    assert store.lessons().count() == 5


def test_only_the_newest_export_counts(spark, scratch):
    store = store_with(spark, scratch, [])
    rows = export(1, 1, T0, [("2025-03-01T00:00:00.000Z", None)]) + export(
        2, 1, T0 + datetime.timedelta(days=1), [("2025-03-02T00:00:00.000Z", None)]
    ) + export(3, 1, T0 + datetime.timedelta(days=1), [("2025-03-03T00:00:00.000Z", None)])
    result = incremental_import(store, export_rows(spark, rows))
    assert lesson_ts(store.batch_lessons(result.batch)) == [(1, "2025-03-03T00:00:00.000Z")]


def test_partial_batch_is_skipped_and_retry_replaces_it(spark, scratch):
    stored = [(1, 1, "2025-03-10T00:00:00.000Z", "us", "words", 10, 1000, 1, 200.0)]
    store = store_with(spark, scratch, stored)
    exports = export_rows(spark, export(10, 1, T0, [("2025-03-11T00:00:00.000Z", [entry("97")])]))
    # A made-up interrupted import for the test: key rows of batch 1 written, lessons never committed.
    partial = f"{store.root}/key_log/batch=000001-deadbeef0000"
    spark.createDataFrame([(1, "2025-03-11T00:00:00.000Z", 97, "a", 1, 0, 100)], schemas.KEY_ROW).write.parquet(partial)
    assert store.batches() == []
    assert store.keys().count() == 0
    retry = incremental_import(store, exports)
    assert retry.batch.seq == 1
    assert store.keys().count() == 1
    assert lesson_ts(store.lessons()) == [(1, "2025-03-10T00:00:00.000Z"), (1, "2025-03-11T00:00:00.000Z")]


def test_backfill_twice_doubles_rows(spark, scratch):
    store = store_with(spark, scratch, [])
    lines = spark.createDataFrame([(1, "2018-01-01T00:00:00.000Z", "us", "words", "10", "1000", "1", "200.5")], schemas.LESSON_CSV)
    keys = spark.createDataFrame([(1, "2018-01-01T00:00:00.000Z", "97", "a", "1", "0", "100")], schemas.KEY_CSV)
    backfill(store, lines, keys)
    backfill(store, lines, keys)
    assert store.lessons().count() == 2 and store.keys().count() == 2
    assert len(store.batches()) == 2


def test_files_imported_in_order_equal_one_at_a_time(spark, scratch):
    stored = [(1, 1, "2025-03-10T00:00:00.000Z", "us", "words", 10, 1000, 1, 200.0)]
    files = [
        (11, 1, T0, ["2025-03-09T00:00:00.000Z", "2025-03-12T00:00:00.000Z", "2025-03-12T00:00:00.000Z"]),
        (12, 1, T0 + datetime.timedelta(days=1), ["2025-03-11T00:00:00.000Z", "2025-03-13T00:00:00.000Z"]),
        (13, 1, T0 + datetime.timedelta(days=1), ["2025-03-13T00:00:00.000Z", "2025-03-14T00:00:00.000Z"]),
        (21, 2, T0, [None, "2025-01-01T00:00:00.000Z"]),
        (22, 2, T0 + datetime.timedelta(days=2), [None, "2025-01-01T00:00:00.000Z", "2025-01-02T00:00:00.000Z"]),
    ]
    # One at a time, each against the store as the file before it left it.
    one_by_one = store_with(spark, f"{scratch}/a", stored)
    for export_id, user, at, stamps in files:
        incremental_import(one_by_one, export_rows(spark, export(export_id, user, at, [(t, None) for t in stamps])))
    expected = lesson_ts(one_by_one.appended_lessons())
    all_rows = [row for export_id, user, at, stamps in files for row in export(export_id, user, at, [(t, None) for t in stamps])]
    together = store_with(spark, f"{scratch}/b", stored)
    got = rows_after_file_marks(export_rows(spark, all_rows), together.export_marks(""))
    assert lesson_ts(got) == expected


def test_refresh_rebuilds_after_import(spark, scratch):
    store = store_with(spark, scratch, [])
    exports = export_rows(spark, export(1, 1, T0, [("2025-03-01T00:00:00.000Z", [entry("97", 300, 3, 150)])]))
    result = refresh(store, exports, f"{scratch}/reports")
    assert result.imported.batch is not None
    assert result.reports.counts()[0] == ("daily_table", 1)
    assert result.reports.counts()[2] == ("key_table", 1)
    assert result.reports.weak_written


def test_changed_typists_refresh_equals_full_rebuild_and_keeps_others(spark, scratch):
    from tests.builders import key_rows
    from tests.compare import mismatches
    from typewise.operators.keys import key_report
    from typewise.plans.catch_up import catch_up_key_reports, read_key_reports, refresh_changed_typists

    base_l, base_k = f"{scratch}/base_l", f"{scratch}/base_k"
    lesson_rows(spark, [
        (1, 1, "2025-03-10T00:00:00.000Z", "us", "words", 10, 1000, 1, 200.0),
        (2, 2, "2025-03-10T00:00:00.000Z", "us", "words", 10, 1000, 1, 200.0),
    ]).write.parquet(base_l)
    key_rows(spark, [
        (1, 1, "2025-03-10T00:00:00.000Z", 97, "a", 300, 3, 150),
        (2, 1, "2025-03-10T00:00:00.000Z", 98, "b", 10, 0, None),
        (3, 2, "2025-03-10T00:00:00.000Z", 97, "a", 50, 5, 90),
    ]).write.parquet(base_k)
    store = RawStore(spark, f"{scratch}/store", [base_l], [base_k])
    reports = f"{scratch}/reports"
    catch_up_key_reports(store, reports)
    before = [tuple(r) for r in read_key_reports(spark, reports).where("user_id = 2").collect()]
    exports = export_rows(spark, export(5, 1, T0, [
        ("2025-03-11T00:00:00.000Z", [("97", 10, 2, 80), ("99", 1, 1, 0)]),
        ("2025-03-12T00:00:00.000Z", [("98", 5, 1, 300)]),
    ]))
    assert {r.user_id for r in refresh_changed_typists(store, exports, reports).collect()} == {1}
    current = [tuple(r) for r in read_key_reports(spark, reports).collect()]
    full = [tuple(r) for r in key_report(store.keys(), sort=False).collect()]
    assert not mismatches(current, full)
    after = [tuple(r) for r in read_key_reports(spark, reports).where("user_id = 2").collect()]
    assert after == before


def test_import_quarantines_entries_without_key(spark, scratch):
    store = store_with(spark, scratch, [])
    exports = export_rows(spark, export(1, 1, T0, [
        ("2025-03-01T00:00:00.000Z", [entry("97"), entry("-1"), entry("97.5"), entry(None), entry("55296")]),
    ]))
    result = incremental_import(store, exports)
    keys = store.batch_keys(result.batch).collect()
    assert len(keys) == 5 and sum(r.key is None for r in keys) == 4
    assert sorted(r.code_point_text or "" for r in store.quarantined().collect()) == ["", "-1", "55296", "97.5"]


def test_changed_typists_daily_refresh_equals_full_rebuild_and_keeps_others(spark, scratch):
    from tests.builders import key_rows
    from tests.compare import mismatches
    from typewise.operators.daily import daily_report
    from typewise.plans.catch_up import catch_up_daily_reports, read_daily_reports, refresh_daily_changed_typists

    base_l, base_k = f"{scratch}/base_l", f"{scratch}/base_k"
    lesson_rows(spark, [
        (1, 1, "2025-03-10T00:00:00.000Z", "us", "words", 10, 1000, 1, 200.0),
        (2, 2, "2025-03-10T00:00:00.000Z", "us", "words", 20, 1000, 3, 250.0),
    ]).write.parquet(base_l)
    key_rows(spark, [(1, 1, "2025-03-10T00:00:00.000Z", 97, "a", 30, 3, 150)]).write.parquet(base_k)
    store = RawStore(spark, f"{scratch}/store", [base_l], [base_k])
    parent = f"{scratch}/daily"
    catch_up_daily_reports(store, parent)
    before = [tuple(r) for r in read_daily_reports(spark, parent).where("user_id = 2").collect()]
    exports = export_rows(spark, export(5, 1, T0, [
        ("2025-03-11T00:00:00.000Z", [("97", 10, 2, 80)]), ("2025-03-13T00:00:00.000Z", None),
    ]))
    assert {r.user_id for r in refresh_daily_changed_typists(store, exports, parent).collect()} == {1}
    current = [tuple(r) for r in read_daily_reports(spark, parent).collect()]
    full = [tuple(r) for r in daily_report(store.lessons(), store.keys(), sort=False).collect()]
    assert not mismatches(current, full)
    assert [tuple(r) for r in read_daily_reports(spark, parent).where("user_id = 2").collect()] == before


def test_store_marks_equal_marks_of_all_stored_lessons(spark, scratch):
    from typewise.operators.ingest import high_water_mark

    stored = [
        (1, 1, "2025-03-10T00:00:00.000Z", "us", "words", 10, 1000, 1, 200.0),
        (2, 3, None, "us", "words", 10, 1000, 1, 200.0),
        (3, 4, "2025-01-16T17:52:04-05:00", "us", "words", 10, 1000, 1, 200.0),
    ]
    store = store_with(spark, scratch, stored)
    for export_id, (user, ts) in enumerate([(1, "2025-03-12T00:00:00.000Z"), (2, None), (4, "2025-01-17T00:00:00.000Z"),
                                            (5, "2024-12-31T23:59:59.999Z")], start=1):
        incremental_import(store, export_rows(spark, export(export_id, user, T0, [(ts, None)])))
    lines = spark.createDataFrame([(6, "2018-01-01T00:00:00.000Z", "us", "words", "1", "1", "0", "1")], schemas.LESSON_CSV)
    backfill(store, lines, spark.createDataFrame([], schemas.KEY_CSV))
    expected = {r.user_id: r.mark for r in high_water_mark(store.lessons()).collect() if r.mark is not None}
    assert {r.user_id: r.mark for r in store.marks().collect()} == expected
    assert expected[4] == "2025-01-17T00:00:00.000Z" and 3 not in expected
