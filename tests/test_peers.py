"""Ranks among typists and cohorts, worked out by hand."""

from __future__ import annotations

import random

import pytest

from tests.builders import key_rows, lesson_rows
from typewise.operators.keys import key_report
from typewise.operators.peers import cohort_progress, peer_key_ranks, with_share_below


def ranks(spark, rows, factor=1):
    """Made-up totals of keys: (user, key, hits, misses, latency)."""
    stored = [(n, u, "2025-03-01T00:00:00Z", 97, key, hits, misses, latency and latency * factor) for n, (u, key, hits, misses, latency) in enumerate(rows)]
    return {(x.user_id, x.key): tuple(x)[5:] for x in peer_key_ranks(key_report(key_rows(spark, stored), sort=False)).collect()}


def test_ranks_count_only_the_others(spark):
    rows = [
        (1, "a", 200, 0, 100),
        (2, "a", 190, 10, 200),
        (3, "a", 190, 10, None),
        (4, "a", 150, 50, 200),
        (5, "a", 150, 49, 50),  # 199 attempts
        (6, "a", None, 500, 50),  # attempts unknown
        (1, "A", 300, 3, 120),  # nobody else
        (1, " ", 300, 3, None),
        (2, " ", 300, 3, 120),
    ]
    wanted = {
        (1, "a"): (4, 0.0, 0.0),
        (2, "a"): (4, 1 / 3, 0.5),
        (3, "a"): (4, 1 / 3, None),
        (4, "a"): (4, 1.0, 0.5),
        (1, "A"): (1, None, None),
        (1, " "): (2, 0.0, None),
        (2, " "): (2, 0.0, None),
    }
    assert ranks(spark, rows) == wanted
    assert ranks(spark, rows, factor=7) == wanted


def test_shares_equal_a_comparison_with_everybody(spark):
    dice = random.Random(5)
    values = [dice.choice([None, 0.0, 0.0, -1.5, -2.0, dice.lognormvariate(0, 3), round(dice.random(), 2)]) for _ in range(600)]
    rows = spark.createDataFrame([(n, "k", v) for n, v in enumerate(values)], "user_id long, key string, v double")
    known = [v for v in values if v is not None]
    for x in with_share_below(rows, "key", "v", "share").collect():
        wanted = None if x.v is None else sum(v < x.v for v in known) / (len(known) - 1)
        assert x.share == (wanted if wanted is None else pytest.approx(wanted))


def test_cohorts(spark):
    def lesson(n, user, ts, speed):
        return n, user, ts, "us", "words", 100, 1000, 1, speed

    rows = [
        lesson(1, 1, "2024-11-30T23:00:00-05:00", 200.0),  # the day as written
        lesson(2, 1, "2025-01-05T00:00:00Z", 300.0),
        lesson(3, 1, "2025-01-06T00:00:00Z", 400.0),
        lesson(4, 2, "2024-11-02T00:00:00Z", None),
        lesson(5, 2, "2025-01-02T00:00:00Z", 100.0),
        lesson(6, 3, "2024-11-02T00:00:00Z", 250.0),
        lesson(7, 4, "2025-01-02T00:00:00Z", float("nan")),
        lesson(8, 4, "2024-02-30T00:00:00Z", 500.0),
        lesson(9, 5, None, 500.0),
    ]
    found = {tuple(x)[:2]: tuple(x)[2:] for x in cohort_progress(lesson_rows(spark, rows)).collect()}
    assert found == {
        ("2024-11", "2024-11"): (0, 3, 3, 1.0, 45.0, 0.0),
        ("2024-11", "2025-01"): (2, 3, 2, 2 / 3, 45.0, 30.0),
        ("2025-01", "2025-01"): (0, 1, 1, 1.0, None, None),
    }
