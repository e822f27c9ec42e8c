"""Reports checked against direct Python computations on random small inputs."""

from __future__ import annotations

import random
import statistics

import numpy as np
import pytest

from tests.builders import key_rows, lesson_rows
from typewise.operators.daily import daily_report
from typewise.operators.keys import key_report


def _keys(seed):
    rng = random.Random(seed)
    rows = []
    for i in range(300):
        rows.append((i, rng.randint(1, 3), f"2025-0{rng.randint(1, 3)}-1{rng.randint(0, 9)}T00:00:00.000Z", 0,
                     rng.choice(["a", "b", "c", " ", "ж", "", None]), rng.choice([None, 0, 5, 120, 400]),
                     rng.choice([None, 0, 1, 3]), rng.choice([None, 0, 90, 150, 260, 800])))
    return rows


def _python_key_report(rows):
    out = {}
    for user in sorted({r[1] for r in rows}):
        keys = {}
        for _, u, ts, _, key, hits, misses, lat in rows:
            if u != user or key is None or key == "":
                continue
            k = keys.setdefault(key, {"att": [], "err": [], "lat": [], "ts": [], "ttke": []})
            if hits is not None and misses is not None:
                k["att"].append(hits + misses)
            if misses is not None:
                k["err"].append(misses)
            if lat is not None:
                k["lat"].append(lat)
                if misses is not None and misses > 0:
                    k["ttke"].append(lat)
            k["ts"].append(ts)
        totals = {}
        for key, k in keys.items():
            attempts = sum(k["att"]) if k["att"] else None
            errors = sum(k["err"]) if k["err"] else None
            avg = statistics.fmean(k["lat"]) if k["lat"] else None
            totals[key] = (attempts, errors, avg, max(k["ts"]), min(k["ttke"]) if k["ttke"] else None)
        known = [t[2] for t in totals.values() if t[2] is not None]
        median = float(np.median(known)) if known else None
        lats = [t[2] if t[2] is not None else median for t in totals.values()]
        present = [x for x in lats if x is not None]
        p95 = float(np.percentile(present, 95)) if present else None
        if p95 is not None and p95 <= 0:
            p95 = 1.0
        for (key, (attempts, errors, avg, last, ttke)), lat in zip(totals.items(), lats):
            miss = (errors / attempts if errors is not None else None) if attempts and attempts > 0 else 0.0
            score = None
            if miss is not None and lat is not None and p95 is not None:
                rarity = 1.0 if (attempts or 0) < 200 else 0.0
                score = 0.6 * min(max(miss, 0.0), 1.0) + 0.3 * min(max(lat / p95, 0.0), 1.0) + 0.1 * rarity
            out[(user, key)] = (attempts, errors, avg, last, ttke, miss, score)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_key_report_matches_python(spark, seed):
    rows = _keys(seed)
    expected = _python_key_report(rows)
    got = {(r.user_id, r.key): tuple(r)[2:] for r in key_report(key_rows(spark, rows)).collect()}
    assert set(got) == set(expected)
    for k, want in expected.items():
        have = got[k]
        assert have[:2] == want[:2] and have[3:5] == want[3:5], k
        for a, b in ((have[2], want[2]), (have[5], want[5]), (have[6], want[6])):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-12, abs=1e-12), k


@pytest.mark.parametrize("seed", [4, 5])
def test_rolling_means_match_python(spark, seed):
    rng = random.Random(seed)
    lessons = []
    for i in range(120):
        day = f"2024-{rng.randint(1, 12):02d}-{rng.randint(1, 31):02d}"
        speed = rng.choice([None, float("nan"), 150.0, 200.0 + i])
        lessons.append((i, rng.randint(1, 2), f"{day}T10:00:00.000Z", "us", "words",
                        rng.choice([0, 50, 100]), 1000, rng.randint(0, 9), speed))
    report = daily_report(lesson_rows(spark, lessons), key_rows(spark, []))
    got = {}
    for r in report.collect():
        got.setdefault(r.user_id, []).append(r)
    for user, rows in got.items():
        # Python: rows are already in date order (nulls last); frames count rows.
        wpm = [r.avg_wpm for r in rows]
        rate = [r.error_rate for r in rows]
        for i, r in enumerate(rows):
            for size, series, value in ((7, wpm, r.rolling_7d_wpm), (30, wpm, r.rolling_30d_wpm),
                                        (7, rate, r.rolling_7d_error_rate), (30, rate, r.rolling_30d_error_rate)):
                frame = [x for x in series[max(0, i - size + 1): i + 1] if x is not None]
                want = statistics.fmean(frame) if frame else None
                assert (value is None and want is None) or value == pytest.approx(want, rel=1e-12), (user, i, size)
        dates = [r.date for r in rows if r.date is not None]
        assert dates == sorted(dates)
