"""Sittings and overlapping lessons, worked out by hand."""

from __future__ import annotations

import datetime
import random

import pytest

from tests.builders import lesson_rows
from typewise.operators.sittings import practice_sessions, shared_accounts


def lessons(spark, rows):
    """Made-up lessons: (user, timestamp, duration in ms, speed), 100 characters and 2 errors each."""
    return lesson_rows(spark, [(n, user, ts, "us", "words", 100, ms, 2, speed) for n, (user, ts, ms, speed) in enumerate(rows)])


def utc(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def test_sittings_break_after_more_than_half_an_hour(spark):
    rows = lessons(spark, [
        (1, "2025-03-01T23:20:00.000Z", 60000, 200.0),
        (1, "2025-03-01T23:50:00Z", None, 300.0),  # exactly 30 minutes later
        (1, "2025-03-01T22:20:00-02:00", 1000, float("nan")),  # 00:20 in UTC, past midnight
        (1, "2025-03-02T00:20:00.000Z", 1000, 400.0),
        (1, "2025-03-02T00:50:00.001Z", 1000, None),  # a millisecond too late
        (1, "2025-02-30T00:10:00.000Z", 1000, 100.0),
        (1, None, 1000, 100.0),
        (1, "2025-03-01", 1000, 100.0),
        (2, "2025-03-01T23:40:00", 1000, 250.0),
        (2, "2025-03-01T23:40:00", 1000, 350.0),
    ])
    found = {(x.user_id, x.session_start): x for x in practice_sessions(rows).collect()}
    assert set(found) == {(1, utc("2025-03-01T23:20:00")), (1, utc("2025-03-02T00:50:00.001")), (2, utc("2025-03-01T23:40:00"))}
    long, single, other = (found[k] for k in sorted(found))
    assert (long.session_end, long.num_lessons, long.total_time_ms, long.total_chars, long.total_errors) == (utc("2025-03-02T00:20:00"), 4, 62000, 400, 8)
    assert (long.avg_wpm, long.first_wpm, long.last_wpm, long.error_rate) == (60.0, 40.0, 80.0, 0.02)
    assert (single.session_end, single.num_lessons, single.avg_wpm, single.last_wpm) == (single.session_start, 1, None, None)
    assert (other.num_lessons, other.first_wpm, other.last_wpm) == (2, 60.0, 60.0)


@pytest.mark.parametrize("gap", [0, 7, 600])
def test_sittings_of_any_gap_equal_a_plain_walk(spark, gap):
    dice = random.Random(gap)
    moments = [datetime.datetime(1969, 12, 31, 12) + datetime.timedelta(minutes=dice.randint(0, 3000)) for _ in range(300)]
    rows = lessons(spark, [(1, f"{x.isoformat()}Z", 1000, 200.0) for x in moments])
    wanted, previous = {}, None
    for moment in sorted(moments):
        if previous is None or moment - previous > datetime.timedelta(minutes=gap):
            first = moment
        wanted[first] = wanted.get(first, 0) + 1
        previous = moment
    assert {x.session_start: x.num_lessons for x in practice_sessions(rows, gap).collect()} == wanted


def test_lessons_that_ran_together(spark):
    rows = [
        (1, "2025-03-01T09:00:00Z", 60000, 200.0),
        (1, "2025-03-01T09:01:00Z", 60000, 200.0),  # starts as the other ends
        (2, "2025-03-01T09:59:00Z", 7200000, 200.0),  # runs for two hours, over both of the next
        (2, "2025-03-01T10:10:00Z", 60000, 200.0),
        (2, "2025-03-01T13:30:00+02:00", 1800000, 200.0),
        (2, "2025-03-01T20:00:00Z", 60000, 200.0),
        (2, "2025-03-01T10:10:00Z", 0, 200.0),
        (2, "2025-03-01T10:10:00Z", None, 200.0),
        (2, "2025-02-30T10:10:00Z", 60000, 200.0),
        (3, "2025-03-01T09:00:00Z", 60000, 200.0),
        (4, "2025-03-01T09:00:00Z", 60000, 200.0),
        (4, "2025-03-01T09:00:00Z", 60000, 201.0),
        (4, "2025-03-01T09:00:59.999Z", 60000, 201.0),
    ]
    # An import that ran twice is no second person.
    found = {x.user_id: tuple(x)[1:] for x in shared_accounts(lessons(spark, rows + rows)).collect()}
    assert found == {2: (4, 3, 2, utc("2025-03-01T10:10:00")), 4: (3, 3, 3, utc("2025-03-01T09:00:00"))}
