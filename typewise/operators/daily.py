"""Daily aggregates of lessons and key rows, and the rolling means over active days.

Every function takes raw lesson rows and/or key rows and the grouping columns
`by` (by default the typist, `user_id`; `()` pools every row as one typist).

The joined daily rows are computed as ONE aggregation over the union of
lesson rows and per-lesson key aggregates, grouped by (by, day). It gives
the same rows as a full outer join of the two daily aggregates followed by a
left join of the first-error latencies, with the null day matched to the null
day, but it needs no join exchange and every stage keeps map-side partial
aggregation, so a typist owning a large share of the rows only costs a
larger partial aggregate, never one oversized task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typewise.functions import (
    accuracy,
    calendar_date,
    error_rate,
    keystrokes,
    lesson_day,
    words_per_minute,
)

TYPIST: tuple[str, ...] = ("user_id",)

# Rolling means of the daily report: output column, input column, frame size in rows.
ROLLING_MEANS: tuple[tuple[str, str, int], ...] = (
    ("rolling_7d_wpm", "avg_wpm", 7),
    ("rolling_30d_wpm", "avg_wpm", 30),
    ("rolling_7d_error_rate", "error_rate", 7),
    ("rolling_30d_error_rate", "error_rate", 30),
    ("rolling_7d_latency", "avg_latency", 7),
)

JOINED_COLUMNS = (
    "num_lessons",
    "total_chars",
    "total_errors",
    "avg_wpm",
    "total_keystrokes",
    "avg_latency",
)
FILLED_TOTALS = ("total_chars", "total_errors", "total_keystrokes")


def _null(dtype: str) -> Column:
    return F.lit(None).cast(dtype)


def daily_lessons(lessons: DataFrame, by: Sequence[str] = TYPIST) -> DataFrame:
    """Per (by, day): lesson count, characters, errors and mean words per minute."""
    return lessons.groupBy(*by, lesson_day().alias("day")).agg(
        F.count(F.lit(1)).alias("num_lessons"),
        F.sum("length").alias("total_chars"),
        F.sum("errors").alias("total_errors"),
        F.avg(words_per_minute()).alias("avg_wpm"),
    )


def daily_keystrokes(keys: DataFrame, by: Sequence[str] = TYPIST) -> DataFrame:
    """Per (by, day) of the key rows, null keys included: keystrokes and mean latency."""
    return keys.groupBy(*by, lesson_day().alias("day")).agg(
        F.sum(keystrokes()).alias("total_keystrokes"),
        F.avg("timeToType_ms").alias("avg_latency"),
    )


def lesson_key_groups(keys: DataFrame, by: Sequence[str] = TYPIST) -> DataFrame:
    """Key rows folded to one row per lesson group (by, timeStamp).

    Lessons sharing a timestamp form one group. Carries the partial sums the
    daily report needs, so the key rows are aggregated once for all of them:
    keystrokes, latency sum and count, whether a row had a miss, and the least
    latency among rows with a miss (the lesson's first-error latency).
    """
    missed = F.col("missCount") > 0
    return keys.groupBy(*by, "timeStamp").agg(
        F.sum(keystrokes()).alias("keystrokes"),
        F.sum("timeToType_ms").alias("latency_sum"),
        F.count("timeToType_ms").alias("latency_count"),
        (F.count(F.when(missed, F.lit(1))) > 0).alias("has_miss"),
        F.min(F.when(missed, F.col("timeToType_ms"))).alias("ttfe_lesson"),
    )


def lesson_ttfe(keys: DataFrame, by: Sequence[str] = TYPIST) -> DataFrame:
    """Per lesson group with a miss: the least latency among its missed key rows."""
    return (
        lesson_key_groups(keys, by)
        .where("has_miss")
        .select(*by, "timeStamp", lesson_day().alias("day"), "ttfe_lesson")
    )


def daily_ttfe(keys: DataFrame, by: Sequence[str] = TYPIST) -> DataFrame:
    """Per (by, day): mean of the lessons' first-error latencies; days without a miss have no row."""
    return (
        lesson_ttfe(keys, by)
        .where(F.col("day").isNotNull())
        .groupBy(*by, "day")
        .agg(F.avg("ttfe_lesson").alias("ttfe"))
    )


def daily_base(lessons: DataFrame, keys: DataFrame, by: Sequence[str] = TYPIST) -> DataFrame:
    """Joined daily rows with first-error latency, before filling and rates.

    One row per (by, day) present in the lessons or the key rows, the null
    day included. Columns: num_lessons (NULL for a day with key rows only),
    total_chars, total_errors, avg_wpm, total_keystrokes, avg_latency, ttfe
    (NULL for the null day).
    """
    by = list(by)
    lesson_side = lessons.select(
        *by,
        lesson_day().alias("day"),
        F.lit(1).alias("lesson"),
        F.col("length").cast("long").alias("length"),
        F.col("errors").cast("long").alias("errors"),
        words_per_minute().alias("wpm"),
        _null("long").alias("keystrokes"),
        _null("long").alias("latency_sum"),
        _null("long").alias("latency_count"),
        _null("long").alias("ttfe_lesson"),
    )
    key_side = lesson_key_groups(keys, by).select(
        *by,
        lesson_day().alias("day"),
        _null("int").alias("lesson"),
        _null("long").alias("length"),
        _null("long").alias("errors"),
        _null("double").alias("wpm"),
        "keystrokes",
        "latency_sum",
        "latency_count",
        "ttfe_lesson",
    )
    latency_count = F.sum("latency_count")
    return (
        lesson_side.unionByName(key_side)
        .groupBy(*by, "day")
        .agg(
            F.nullif(F.count("lesson"), F.lit(0)).alias("num_lessons"),
            F.sum("length").alias("total_chars"),
            F.sum("errors").alias("total_errors"),
            F.avg("wpm").alias("avg_wpm"),
            F.sum("keystrokes").alias("total_keystrokes"),
            F.when(latency_count > 0, F.sum("latency_sum") / latency_count).alias("avg_latency"),
            F.when(F.col("day").isNotNull(), F.avg("ttfe_lesson")).alias("ttfe"),
        )
    )


def join_daily_sources(lessons: DataFrame, keys: DataFrame, by: Sequence[str] = TYPIST) -> DataFrame:
    """Daily lesson and key aggregates side by side; a day on either side survives, no filling."""
    return daily_base(lessons, keys, by).select(*by, "day", *JOINED_COLUMNS)


def join_daily_ttfe(lessons: DataFrame, keys: DataFrame, by: Sequence[str] = TYPIST) -> DataFrame:
    """The joined daily rows plus the day's mean first-error latency (NULL without a miss)."""
    return daily_base(lessons, keys, by).select(*by, "day", *JOINED_COLUMNS, "ttfe")


def fill_daily_totals(daily: DataFrame) -> DataFrame:
    """Missing character, error and keystroke totals become 0; the lesson count stays as is."""
    return daily.fillna(0, subset=list(FILLED_TOTALS))


def add_day_rates(daily: DataFrame) -> DataFrame:
    """Add error_rate (errors per character, NULL without characters) and avg_accuracy."""
    return daily.withColumn("error_rate", error_rate()).withColumn("avg_accuracy", accuracy())


def _active_day_order(by: Sequence[str]) -> Window:
    spec = Window.partitionBy(*by) if by else Window.partitionBy()
    return spec.orderBy(F.col("date").asc_nulls_last(), F.col("day").asc_nulls_last())


def add_rolling_means(daily: DataFrame, by: Sequence[str] = TYPIST) -> DataFrame:
    """Add `date` and the rolling means over each typist's active days.

    Frames count rows, not calendar days: the 7-row mean reaches back over gaps.
    Rows are ordered by date (NULL for an invalid day), nulls last, ties by day.
    A NULL value takes its slot in the frame but is skipped by the mean.
    The frames only ever see one row per active day of a typist.
    """
    with_date = daily.withColumn("date", calendar_date("day"))
    if by:
        # Range partitioning on the typist satisfies both the window and the
        # final (typist, date) sort, so the daily rows are exchanged once.
        with_date = with_date.repartitionByRange(*by)
    order = _active_day_order(by)
    for out, src, size in ROLLING_MEANS:
        with_date = with_date.withColumn(out, F.avg(src).over(order.rowsBetween(1 - size, 0)))
    return with_date


def sort_by_date(daily: DataFrame, by: Sequence[str] = TYPIST) -> DataFrame:
    """Daily rows in typist and date order, NULL dates (invalid or missing days) last, ties by day."""
    return daily.orderBy(*by, F.col("date").asc_nulls_last(), F.col("day").asc_nulls_last())


def daily_report(
    lessons: DataFrame, keys: DataFrame, by: Sequence[str] = TYPIST, sort: bool = True
) -> DataFrame:
    """The daily report: totals, speed, accuracy, latency, first-error latency, rolling means.

    Columns: *by, date, num_lessons, total_chars, total_errors, avg_wpm,
    total_keystrokes, avg_latency, ttfe, error_rate, avg_accuracy and the five
    rolling means. Sorted by typist and date, nulls last, when `sort`.
    """
    by = list(by)
    daily = add_rolling_means(add_day_rates(fill_daily_totals(daily_base(lessons, keys, by))), by)
    if sort:
        daily = sort_by_date(daily, by)
    return daily.select(
        *by,
        "date",
        *JOINED_COLUMNS,
        "ttfe",
        "error_rate",
        "avg_accuracy",
        *(name for name, _, _ in ROLLING_MEANS),
    )


def rolling_daily(lessons: DataFrame, keys: DataFrame, by: Sequence[str] = TYPIST) -> DataFrame:
    """Joined daily rows with rates, date and all rolling means, keeping `day`."""
    return add_rolling_means(add_day_rates(fill_daily_totals(daily_base(lessons, keys, by))), by)
