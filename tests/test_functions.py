"""Scalar rules checked against plain Python on rows the tests build."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from typewise.functions import (
    calendar_date,
    clip_unit,
    code_point_to_key,
    error_rate,
    lesson_day,
    miss_rate,
    rarity_penalty,
    whole_number,
    words_per_minute,
)
from typewise.functions.keys import decimal_number


def python_key(cp):
    if cp is None or cp < 0 or cp > 0x10FFFF or 0xD800 <= cp <= 0xDFFF:
        return None
    return chr(cp)


def test_code_point_to_key_matches_python_over_all_of_unicode(spark):
    # Every code point, with both edges of Unicode and of the surrogate range.
    cps = spark.range(-2, 1114114).select(F.col("id").alias("cp"))
    decoded = cps.select("cp", code_point_to_key("cp").alias("key"))
    sample = {r["cp"]: r["key"] for r in decoded.where(
        (F.col("cp") < 70000) & (F.pmod("cp", 97) == 0) | F.col("cp").isin(
            -2, -1, 0, 32, 255, 256, 1078, 55295, 55296, 57343, 57344, 65279, 128512, 1114111, 1114112, 1114113)
    ).collect()}
    for cp, key in sample.items():
        assert key == python_key(cp), cp
    # Full check on the executors: the decoded key encodes back to its code point.
    wrong = decoded.where(
        F.col("key").isNotNull()
        & (F.conv(F.hex(F.encode("key", "UTF-32")).substr(9, 8), 16, 10).cast("long") != F.col("cp"))
    ).count()
    assert wrong == 0
    nulls = decoded.where(F.col("key").isNull()).count()
    assert nulls == 2 + 2048 + 2


@pytest.mark.parametrize(
    "text,expected",
    [("97", 97), ("-1", -1), ("+5", 5), ("112.0", 112), ("112.000", 112), ("97.5", None),
     ("", None), (None, None), (" 12", None), ("1e3", None), ("abc", None), ("99999999999999999999", None)],
)
def test_whole_number(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(whole_number("t").alias("v")).first()["v"]
    assert got == expected


@pytest.mark.parametrize(
    "text,expected",
    [("234.991", 234.991), ("12", 12.0), ("-0.5", -0.5), (".5", 0.5), ("1e3", 1000.0),
     ("NaN", None), ("Infinity", None), ("1E310", None), ("", None), (None, None), ("x1", None)],
)
def test_decimal_number(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(decimal_number("t").alias("v")).first()["v"]
    assert got == expected


def test_lesson_day_keeps_text_and_offsets(spark):
    rows = [("2025-01-16T23:52:04-05:00",), ("2022-02-30T10:00:00.000Z",), (None,), ("2025",)]
    got = [r[0] for r in spark.createDataFrame(rows, "timeStamp string").select(lesson_day()).collect()]
    assert got == ["2025-01-16", "2022-02-30", None, "2025"]


def test_calendar_date(spark):
    days = ["2025-03-01", "2022-02-30", "2021-04-31", "2024-02-29", "2023-02-29", "2025-1-05", None, "junk"]
    got = [r[0] for r in spark.createDataFrame([(d,) for d in days], "day string").select(calendar_date("day")).collect()]
    expected = []
    for d in days:
        try:
            ok = d is not None and datetime.date.fromisoformat(d).isoformat() == d
        except ValueError:
            ok = False
        expected.append(d if ok else None)
    assert got == expected


def test_words_per_minute_nan_is_null(spark):
    df = spark.createDataFrame([(250.0,), (float("nan"),), (None,)], "speed double")
    assert [r[0] for r in df.select(words_per_minute()).collect()] == [50.0, None, None]


def test_rates(spark):
    df = spark.createDataFrame(
        [(5, 100, 10, 200), (0, 0, 0, 0), (12, 10, None, 5), (3, None, 7, None)],
        "total_errors long, total_chars long, errors long, attempts long",
    )
    got = df.select(error_rate().alias("e"), miss_rate().alias("m"), rarity_penalty().alias("r")).collect()
    assert [tuple(r) for r in got] == [
        (0.05, 0.05, 0.0),
        (None, 0.0, 1.0),
        (1.2, None, 1.0),
        (None, 0.0, 1.0),
    ]


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(-0.5,), (0.3,), (1.7,), (None,)], "x double")
    assert [r[0] for r in df.select(clip_unit("x")).collect()] == [0.0, 0.3, 1.0, None]


def test_cells_with_a_final_newline_are_no_numbers(spark):
    from typewise.functions.keys import decimal_number, whole_number

    row = spark.createDataFrame([("112\n",)], "cell string").select(whole_number("cell").alias("a"), decimal_number("cell").alias("b")).first()
    assert (row.a, row.b) == (None, None)
