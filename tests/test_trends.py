"""Weekly weak keys and daily trends on small hand-worked rows, and against a rebuild of each week."""

from __future__ import annotations

import datetime

from tests.builders import key_rows
from tests.compare import mismatches
from typewise import jobs
from typewise.operators.keys import key_report, weak_keys
from typewise.operators.trends import dated_keys, key_trends, weak_keys_weekly


def row(n, day, key, hits, misses, latency, user=1):
    return (n, user, day and f"{day}T08:00:00.000Z", 97, key, hits, misses, latency)


def test_key_leaves_the_weekly_list_once_another_is_weaker(spark):
    keys = key_rows(spark, [
        row(1, "2024-12-30", "a", 150, 50, 100),
        row(2, "2025-01-05", "b", 199, 1, 100),
        row(3, "2025-01-13", "b", 0, 300, 100),
        row(4, "2022-02-30", "c", 500, 0, 100),
        row(5, None, "c", 500, 0, 100),
        row(6, "2025-01-14", "", 500, 0, 100),
    ])
    got = [(r.week, r.key, r.attempts, r.errors) for r in weak_keys_weekly(keys, top_n=1).collect()]
    assert sorted(got) == [("2025-W01", "a", 200, 50), ("2025-W03", "b", 500, 301)]


def test_every_week_equals_a_rebuild_from_the_rows_up_to_its_end(spark, data_dir):
    data = dated_keys(jobs.Dataset(spark, f"{data_dir}/odd").keys()).persist()
    got: dict[str, list[tuple]] = {}
    for r in weak_keys_weekly(data, min_attempts=20).collect():
        got.setdefault(r.week, []).append(tuple(r))
    assert got
    for week in sorted(got)[:: max(1, len(got) // 4)]:
        monday = datetime.date.fromisocalendar(int(week[:4]), int(week[6:]), 1)
        rows = data.where(f"day <= '{monday + datetime.timedelta(days=6)}'")
        active = {r.user_id for r in rows.where(f"day >= '{monday}' and key <> ''").select("user_id").distinct().collect()}
        full = weak_keys(key_report(rows, sort=False), min_attempts=20).collect()
        want = [(r.user_id, week, *tuple(r)[1:]) for r in full if r.user_id in active]
        assert not mismatches(got[week], want)
    data.unpersist()


def test_trend_is_the_slope_over_days(spark):
    keys = key_rows(spark, [
        row(1, "2025-02-27", "a", 9, 1, 300),
        row(2, "2025-02-27", "a", 10, 0, 100),
        row(3, "2025-03-01", "a", 10, 0, 100),
        row(4, "2025-03-01", "b", 0, 0, None),
        row(5, "2025-03-02", "b", 1, 1, 90),
    ])
    got = {r.key: r for r in key_trends(keys).collect()}
    a, b = got["a"], got["b"]
    assert (a.days, a.first_date, a.last_date) == (2, "2025-02-27", "2025-03-01")
    assert abs(a.latency_slope + 50) < 1e-9 and abs(a.miss_slope + 0.025) < 1e-9
    assert b.days == 2 and b.latency_slope is None and abs(b.miss_slope - 0.5) < 1e-9
