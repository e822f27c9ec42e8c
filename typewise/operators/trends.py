"""How a typist's keys change over time: weekly weak-key lists and daily trends.

A key row counts on the day its timestamp starts with. Rows without a
timestamp, or whose day is no real calendar date, count nowhere here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typewise.functions import calendar_date, lesson_day, miss_rate
from typewise.operators.keys import (
    MIN_ATTEMPTS,
    REPORT_COLUMNS,
    TOP_N,
    key_state,
    report_from_state,
    summary_from_state,
    weak_keys,
)


def dated_keys(keys: DataFrame) -> DataFrame:
    """Key rows with their calendar day as `day` (text)."""
    return keys.withColumn("day", calendar_date(lesson_day())).where(F.col("day").isNotNull())


def weekly_states(keys: DataFrame) -> DataFrame:
    """The key state of each typist as it stood at the end of every week they practised.

    Key rows are read once, into one state per key and week. Running totals
    then carry a key's state into the typist's later weeks. Windows hold one
    row per week of a key. `monday` is the week's first day.
    """
    monday = F.date_sub(F.next_day(F.col("day").cast("date"), "MO"), 7)
    weekly = key_state(dated_keys(keys).withColumn("monday", monday), ("user_id", "monday"))
    weeks = weekly.groupBy("user_id").agg(F.collect_set("monday").alias("weeks"))
    in_order = Window.partitionBy("user_id", "key").orderBy("monday")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = weekly.select(
        "user_id",
        "key",
        F.col("monday").alias("since"),
        F.lead("monday").over(in_order).alias("until"),
        *(F.sum(c).over(so_far).alias(c) for c in ("attempts", "errors", "latency_sum", "latency_count")),
        F.max("last_timestamp").over(so_far).alias("last_timestamp"),
        F.min("ttke").over(so_far).alias("ttke"),
    )
    held = F.filter("weeks", lambda w: (w >= F.col("since")) & (F.col("until").isNull() | (w < F.col("until"))))
    return running.join(weeks, "user_id").withColumn("monday", F.explode(held)).drop("since", "until", "weeks")


def weak_keys_weekly(keys: DataFrame, min_attempts: int = MIN_ATTEMPTS, top_n: int = TOP_N) -> DataFrame:
    """Each typist's weak-key list as it stood at the end of every ISO week they practised.

    Columns: user_id, week (such as 2025-W01) and those of the key report.
    """
    by = ("user_id", "monday")
    listed = weak_keys(report_from_state(weekly_states(keys), by, sort=False), by, min_attempts, top_n)
    # A week belongs to the year of its Thursday.
    year, number = F.year(F.date_add("monday", 3)), F.weekofyear("monday")
    return listed.select("user_id", F.format_string("%04d-W%02d", year, number).alias("week"), *REPORT_COLUMNS)


def key_trends(keys: DataFrame) -> DataFrame:
    """Per typist and key: slopes of the daily mean latency and miss rate, by calendar day.

    Each day weighs the same. A slope is NULL with fewer than two days that
    have a value; negative slopes mean that the key gets better.
    """
    daily = summary_from_state(key_state(dated_keys(keys), ("user_id", "day")), ("user_id", "day"))
    at = F.unix_date(F.col("day").cast("date")).cast("double")
    return (
        daily.withColumns({"rate": miss_rate(), "at": at})
        .groupBy("user_id", "key")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.regr_slope("avg_latency", "at").alias("latency_slope"),
            F.regr_slope("rate", "at").alias("miss_slope"),
        )
    )
