"""Edge cases of the reports and the import, on rows the tests build."""

from __future__ import annotations

import datetime
import random

import pytest

from tests.builders import export_rows, key_rows, lesson_rows
from tests.compare import mismatches
from typewise import schemas
from typewise.operators.daily import daily_report
from typewise.operators.keys import key_report, key_state, weak_keys
from typewise.plans.imports import incremental_import
from typewise.plans.reports import build_reports, read_daily_csv, read_weak_keys_csv
from typewise.sources.store import RawStore


def L(i, ts, length=10, errors=1, speed=200.0, user=1):
    return (i, user, ts, "us", "words", length, 1000, errors, speed)


def K(i, ts, key="a", hits=10, misses=0, latency=100, user=1, cp=97):
    return (i, user, ts, cp, key, hits, misses, latency)


def test_null_and_impossible_days_sort_last_and_keep_their_totals(spark):
    lessons = lesson_rows(spark, [
        L(1, "2025-02-30T10:00:00.000Z"), L(2, None, length=7), L(3, "2025-03-01T10:00:00.000Z"),
        L(4, "2025-01-16T23:52:04-05:00", errors=20),
    ])
    keys = key_rows(spark, [K(1, None, misses=2, latency=50), K(2, "2025-03-05T10:00:00.000Z")])
    rows = [r.asDict() for r in daily_report(lessons, keys).collect()]
    assert [r["date"] for r in rows] == ["2025-01-16", "2025-03-01", "2025-03-05", None, None]
    # The offset timestamp stays on its written day; more errors than characters.
    assert rows[0]["avg_accuracy"] == pytest.approx(-1.0)
    # A day with key rows only: no lesson count, zero characters, no error rate.
    key_only = rows[2]
    assert (key_only["num_lessons"], key_only["total_chars"], key_only["error_rate"]) == (None, 0, None)
    # The null day keeps its totals but never has a first-error latency.
    null_day = [r for r in rows if r["date"] is None and r["total_chars"] == 7][0]
    assert null_day["total_keystrokes"] == 12 and null_day["ttfe"] is None


def test_rolling_frames_count_rows_across_gaps(spark):
    start = datetime.date(2025, 1, 1)
    days = [start + datetime.timedelta(days=3 * i) for i in range(31)]
    lessons = lesson_rows(spark, [L(i, f"{d.isoformat()}T10:00:00.000Z", speed=5.0 * (i + 1)) for i, d in enumerate(days)])
    keys = key_rows(spark, [])
    rows = daily_report(lessons, keys).collect()
    wpm = [r.avg_wpm for r in rows]
    assert wpm == [float(i + 1) for i in range(31)]
    assert rows[-1].rolling_7d_wpm == pytest.approx(sum(range(25, 32)) / 7)
    assert rows[-1].rolling_30d_wpm == pytest.approx(sum(range(2, 32)) / 30)
    assert rows[0].rolling_30d_wpm == 1.0


def test_null_hits_count_misses_only_and_rarity_boundary(spark):
    keys = key_rows(spark, [
        K(1, "2025-03-01T10:00:00.000Z", key="x", hits=None, misses=4, latency=100),
        K(2, "2025-03-01T10:00:00.000Z", key="x", hits=1, misses=1, latency=100),
        K(3, "2025-03-01T10:00:00.000Z", key="p", hits=199, misses=0, latency=100),
        K(4, "2025-03-01T10:00:00.000Z", key="q", hits=200, misses=0, latency=100),
        K(5, "2025-03-01T10:00:00.000Z", key="r", hits=200, misses=0, latency=100),
    ])
    report = {r.key: r for r in key_report(keys).collect()}
    assert (report["x"].attempts, report["x"].errors) == (2, 5)
    assert report["x"].miss_rate == 2.5
    # 199 attempts is rare (penalised) and not listed; 200 is neither.
    assert report["p"].weak_score == pytest.approx(report["q"].weak_score + 0.1)
    weak = [r.key for r in weak_keys(key_report(keys)).collect()]
    assert weak == ["q", "r"]


def test_all_zero_latencies_scale_by_one_and_all_null_give_null_scores(spark):
    zeros = key_rows(spark, [K(i, "2025-03-01T10:00:00.000Z", key=k, latency=0) for i, k in enumerate("abc")])
    assert [r.weak_score for r in key_report(zeros).collect()] == [pytest.approx(0.1)] * 3
    nulls = key_rows(spark, [K(i, "2025-03-01T10:00:00.000Z", key=k, latency=None) for i, k in enumerate("abc")])
    assert [r.weak_score for r in key_report(nulls).collect()] == [None, None, None]


def test_empty_input_gives_empty_reports_and_no_weak_file(spark, scratch):
    empty_l = spark.createDataFrame([], schemas.LESSON_LOG)
    empty_k = spark.createDataFrame([], schemas.KEY_LOG)
    out = build_reports(empty_l, empty_k, scratch)
    assert [n for _, n in out.counts()] == [0, 0, 0, 0, 0]
    assert not out.weak_written
    assert read_weak_keys_csv(spark, scratch).count() == 0
    assert len(read_daily_csv(spark, scratch).columns) == 16
    base = f"{scratch}/base"
    empty_l.write.parquet(base + "_l")
    empty_k.write.parquet(base + "_k")
    store = RawStore(spark, f"{scratch}/store", [base + "_l"], [base + "_k"])
    assert incremental_import(store, spark.createDataFrame([], schemas.EXPORT_ROWS)).batch is None


def test_ties_rank_by_key_in_code_point_order(spark):
    keys = key_rows(spark, [K(i, "2025-03-01T10:00:00.000Z", key=k, hits=300) for i, k in enumerate(["b", "B", " ", "ж", "a"])])
    assert [r.key for r in weak_keys(key_report(keys), top_n=3).collect()] == [" ", "B", "a"]
    with pytest.raises(ValueError):
        weak_keys(key_report(keys), top_n=-1)


def _random_keys(seed: int, users: int, n: int):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        day = rng.randint(1, 9)
        rows.append(K(
            i, rng.choice([f"2025-03-0{day}T1{rng.randint(0, 9)}:00:00.000Z", None]),
            key=rng.choice(["a", "b", " ", "", None, "ж", "\n"]),
            hits=rng.choice([None, 0, 3, 50, 250]), misses=rng.choice([None, 0, 1, 4]),
            latency=rng.choice([None, 0, 80, 150, 400]), user=rng.randint(1, users),
        ))
    return rows


def test_grouping_by_typist_equals_separate_runs(spark):
    rows = _random_keys(7, users=4, n=400)
    together = [tuple(r) for r in key_report(key_rows(spark, rows)).collect()]
    separate = []
    for user in range(1, 5):
        mine = [r for r in rows if r[1] == user]
        separate += [(user,) + tuple(r) for r in key_report(key_rows(spark, mine), by=()).collect()]
    assert not mismatches(together, separate)
    lessons = lesson_rows(spark, [L(i, r[2], user=r[1]) for i, r in enumerate(rows[:120])])
    keys = key_rows(spark, rows)
    daily_together = [tuple(r) for r in daily_report(lessons, keys).collect()]
    daily_separate = []
    for user in range(1, 5):
        mine_l = lessons.where(f"user_id = {user}")
        mine_k = keys.where(f"user_id = {user}")
        daily_separate += [(user,) + tuple(r) for r in daily_report(mine_l, mine_k, by=()).collect()]
    assert not mismatches(daily_together, daily_separate)


def test_growing_exports_equal_importing_the_last(spark, scratch):
    t0 = datetime.datetime(2025, 4, 1)
    stamps = [f"2025-03-{d:02d}T10:00:00.000Z" for d in range(1, 13)]

    def export(export_id, upto):
        return [(export_id, 1, t0 + datetime.timedelta(days=export_id), ts, "us", "words", 10, 1000, 1, 200.0,
                 [("97", 3, 1, 100)]) for ts in stamps[:upto]]

    def store(name):
        base_l, base_k = f"{scratch}/{name}_l", f"{scratch}/{name}_k"
        spark.createDataFrame([], schemas.LESSON_LOG).write.parquet(base_l)
        spark.createDataFrame([], schemas.KEY_LOG).write.parquet(base_k)
        return RawStore(spark, f"{scratch}/{name}", [base_l], [base_k])

    growing = store("growing")
    for export_id, upto in enumerate([3, 7, 12], start=1):
        incremental_import(growing, export_rows(spark, export(export_id, upto)))
    last = store("last")
    incremental_import(last, export_rows(spark, export(3, 12)))
    assert sorted(r.timeStamp for r in growing.lessons().collect()) == sorted(r.timeStamp for r in last.lessons().collect())
    assert growing.keys().count() == last.keys().count() == 12


def test_last_timestamp_is_the_greatest_text_of_any_form(spark):
    usual, zone, line = "2021-01-02T14:04:40.000Z", "2021-01-02T14:04:40.000+1", "2021-01-02T14:04:40.000Z\n"
    stamps = {"a": [usual, "2020-12-31T23:59:59.999Z", None], "b": [usual, zone], "c": [usual, line], "d": [None], "e": ["", "0007-01-01T00:00:00.001Z"]}
    rows = [(1, t, k, 1, 0, 5) for k, times in stamps.items() for t in times]
    keys = spark.createDataFrame(rows, "user_id long, timeStamp string, key string, hitCount long, missCount long, timeToType_ms long")
    found = {x.key: x.last_timestamp for x in key_state(keys).collect()}
    assert found == {k: max((t for t in times if t is not None), default=None) for k, times in stamps.items()}
