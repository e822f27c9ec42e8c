"""Streams: restarts resume from the checkpoint and the final result equals the batch job."""

from __future__ import annotations

import datetime
import os

from tests.builders import export_json, key_rows, lesson_rows, write_export
from tests.compare import mismatches
from typewise import schemas
from typewise.operators.daily import daily_lessons
from typewise.operators.keys import key_totals
from typewise.plans.imports import incremental_import
from typewise.sources.store import RawStore
from typewise.streaming.aggregates import run_daily_lessons_stream, run_key_totals_stream
from typewise.streaming.imports import start_import_stream


def _lessons(n_from, n_to):
    rows = []
    for i in range(n_from, n_to):
        user = 1 if i % 3 else 2
        ts = None if i % 11 == 0 else f"2025-03-{1 + i % 5:02d}T{i % 24:02d}:00:00.000Z"
        speed = float("nan") if i % 13 == 0 else 200.0 + i
        rows.append((i, user, ts, "us", "words", 10 + i, 1000, i % 4, speed))
    return rows


def test_daily_lessons_stream_restarts_without_double_counting(spark, scratch):
    src = f"{scratch}/in"
    all_rows = _lessons(0, 90)
    for part, (a, b) in enumerate([(0, 30), (30, 60), (60, 90)]):
        if part == 2:
            # First run takes the first two files, the restart the third one.
            first = run_daily_lessons_stream(spark, src, f"{scratch}/work", max_files=1)
            assert first.count() > 0
        lesson_rows(spark, all_rows[a:b]).coalesce(1).write.mode("append").parquet(src)
    result = run_daily_lessons_stream(spark, src, f"{scratch}/work", max_files=1)
    expected = daily_lessons(lesson_rows(spark, all_rows))
    assert not mismatches([tuple(r) for r in result.collect()], [tuple(r) for r in expected.collect()])


def test_key_totals_stream_matches_batch(spark, scratch):
    src = f"{scratch}/in"
    rows = [(i, 1 + i % 2, f"2025-03-0{1 + i % 3}T00:00:00.000Z", 97, [" ", "a", "", None, "ж"][i % 5],
             i % 7 if i % 9 else None, i % 2, 100 + i) for i in range(60)]
    key_rows(spark, rows[:25]).coalesce(1).write.mode("append").parquet(src)
    run_key_totals_stream(spark, src, f"{scratch}/work", max_files=1)
    key_rows(spark, rows[25:]).coalesce(1).write.mode("append").parquet(src)
    result = run_key_totals_stream(spark, src, f"{scratch}/work", max_files=1)
    expected = key_totals(key_rows(spark, rows))
    assert not mismatches([tuple(r) for r in result.collect()], [tuple(r) for r in expected.collect()])


def test_stream_jobs_take_tables_stored_as_part_files(spark, scratch):
    from typewise import jobs

    lesson_rows(spark, _lessons(0, 60)).repartition(3).write.parquet(f"{scratch}/lesson_log.parquet")
    got = jobs.streaming_daily_lessons(spark, scratch).collect()
    assert not mismatches([tuple(r) for r in got], [tuple(r) for r in jobs.daily_lessons(spark, scratch).collect()])
    assert got


def _export_file(root, user, export_id, day, stamps):
    at = f"2025-04-{day:02d}T00:00:00.000Z"
    lessons = [{"timeStamp": ts, "length": 10, "errors": 1, "speed": 200.0,
                "histogram": [{"codePoint": 97, "hitCount": 3, "missCount": 1, "timeToType": 120}]} for ts in stamps]
    folder = write_export(root, user, export_id, at, export_json(lessons))
    stamp = 1_700_000_000 + day * 100 + export_id
    for name in os.listdir(folder):
        os.utime(os.path.join(folder, name), (stamp, stamp))


FILES = [
    (1, 11, 1, ["2025-03-09T00:00:00.000Z", "2025-03-12T00:00:00.000Z"]),
    (2, 21, 1, [None, "2025-01-01T00:00:00.000Z"]),
    (1, 12, 2, ["2025-03-11T00:00:00.000Z", "2025-03-13T00:00:00.000Z", "2025-03-13T00:00:00.000Z"]),
    (1, 13, 3, ["2025-03-13T00:00:00.000Z", "2025-03-14T00:00:00.000Z"]),
    (2, 22, 3, [None, "2025-01-01T00:00:00.000Z", "2025-01-02T00:00:00.000Z"]),
]


def _store(spark, root):
    base_l, base_k = f"{root}/base_l", f"{root}/base_k"
    lesson_rows(spark, [(1, 1, "2025-03-10T00:00:00.000Z", "us", "words", 10, 1000, 1, 200.0)]).write.parquet(base_l)
    spark.createDataFrame([], schemas.KEY_LOG).write.parquet(base_k)
    return RawStore(spark, f"{root}/store", [base_l], [base_k])


def _rows(df):
    return sorted(((r.user_id, r.timeStamp or "") for r in df.collect()))


def test_import_stream_with_restart_equals_importing_files_one_by_one(spark, scratch):
    from tests.builders import export_rows

    # Expected: each file imported on its own, in order.
    one_by_one = _store(spark, f"{scratch}/ref")
    for user, export_id, day, stamps in FILES:
        at = datetime.datetime(2025, 4, day)
        rows = [(export_id, user, at, ts, None, None, 10, None, 1, 200.0, [("97", 3, 1, 120)]) for ts in stamps]
        incremental_import(one_by_one, export_rows(spark, rows))

    streamed = _store(spark, f"{scratch}/stream")
    src, checkpoint = f"{scratch}/exports", f"{scratch}/checkpoint"
    for spec in FILES[:3]:
        _export_file(src, *spec)
    start_import_stream(spark, src, streamed, checkpoint, max_files_per_trigger=2)
    for spec in FILES[3:]:
        _export_file(src, *spec)
    start_import_stream(spark, src, streamed, checkpoint, max_files_per_trigger=2)
    # A third run finds nothing new and appends nothing.
    start_import_stream(spark, src, streamed, checkpoint, max_files_per_trigger=2)
    assert _rows(streamed.appended_lessons()) == _rows(one_by_one.appended_lessons())
    assert streamed.appended_keys().count() == one_by_one.appended_keys().count()


def test_bad_export_file_fails_the_stream_and_appends_nothing(spark, scratch):
    import json

    import pytest

    store = _store(spark, f"{scratch}/s")
    src = f"{scratch}/exports"
    # Made-up malformed export for the test: a lesson object where an array belongs.
    write_export(src, 1, 99, "2025-04-01T00:00:00.000Z", json.dumps({"timeStamp": "2025-03-20T00:00:00.000Z"}))
    with pytest.raises(Exception, match="not a JSON array"):
        start_import_stream(spark, src, store, f"{scratch}/ck")
    assert store.batches() == []


def test_stream_command(spark, scratch, capsys):
    import json

    from typewise.__main__ import main

    store = _store(spark, f"{scratch}/s")
    src = f"{scratch}/exports"
    _export_file(src, *FILES[0])
    args = ["stream", "--store", store.root, "--base-lessons", *store.base_lessons,
            "--base-keys", *store.base_keys, "--export-files", src, "--checkpoint", f"{scratch}/ck"]
    assert main(args) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["command"] == "stream"
    assert _rows(store.appended_lessons()) == [(1, "2025-03-12T00:00:00.000Z")]
