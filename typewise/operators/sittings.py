"""Lessons placed in time: sittings of a typist, and lessons that ran at the same time.

Both need a typist's lessons in order. One busy account may own a third of all lessons, so its lessons are
never sorted in one task. Lessons are first folded into cells of the clock; only the cells of a typist are
put in order, and their number is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typewise.functions import error_rate, moment, words_per_minute
from typewise.operators.quality import LESSON_CONTENT

MINUTE = 60_000_000
# A new sitting starts after a break longer than this.
GAP_MINUTES = 30
# Width of the cells in which running lessons are counted.
CELL = 60 * MINUTE

_SUMS = ("num_lessons", "total_time_ms", "total_chars", "total_errors", "wpm_sum", "wpm_count")


def _cell(at: str, width: int) -> Column:
    """The start of the clock cell that `at` (microseconds) lies in."""
    return F.col(at) - F.pmod(F.col(at), F.lit(width))


def _mean(total: Column, count: Column) -> Column:
    return F.when(count > 0, total / count)


def _merged(parts: DataFrame, by: list[str]) -> DataFrame:
    """Stretches of practice joined into one for each `by`, with the speed at both ends."""
    return parts.groupBy(*by).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *(F.sum(name).alias(name) for name in _SUMS),
        F.min_by("first", "start").alias("first"),
        F.max_by("last", "end").alias("last"),
    )


def practice_sessions(lessons: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per sitting: a typist's lessons without a break of more than `gap_minutes` between two starts.

    Lessons whose timestamp names no real moment are left out; repeated rows all count. first_wpm and
    last_wpm are the mean speeds of the lessons at the first and at the last moment.
    """
    gap = gap_minutes * MINUTE
    wpm = words_per_minute()
    moments = (
        lessons.withColumn("start", F.unix_micros(moment()))
        .where(F.col("start").isNotNull())
        .groupBy("user_id", "start")
        .agg(
            F.count(F.lit(1)).alias("num_lessons"),
            *(F.sum(F.coalesce(F.col(c), F.lit(0))).alias(n) for c, n in zip(("time_ms", "length", "errors"), _SUMS[1:4])),
            F.coalesce(F.sum(wpm), F.lit(0.0)).alias("wpm_sum"),
            F.count(wpm).alias("wpm_count"),
        )
    )
    speed = F.struct("wpm_sum", "wpm_count")
    moments = moments.select("*", F.col("start").alias("end"), speed.alias("first"), speed.alias("last"))
    # Two moments in a cell as wide as the gap always belong to the same sitting.
    cells = _merged(moments.withColumn("cell", _cell("start", max(gap, 1))), ["user_id", "cell"])
    in_order = Window.partitionBy("user_id").orderBy("cell")
    begins = F.coalesce(F.col("start") - F.lag("end").over(in_order) > gap, F.lit(True))
    numbered = cells.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(in_order))
    return _merged(numbered, ["user_id", "session"]).select(
        "user_id",
        F.timestamp_micros("start").alias("session_start"),
        F.timestamp_micros("end").alias("session_end"),
        *_SUMS[:4],
        _mean(F.col("wpm_sum"), F.col("wpm_count")).alias("avg_wpm"),
        _mean(F.col("first.wpm_sum"), F.col("first.wpm_count")).alias("first_wpm"),
        _mean(F.col("last.wpm_sum"), F.col("last.wpm_count")).alias("last_wpm"),
        error_rate().alias("error_rate"),
    )


def shared_accounts(lessons: DataFrame) -> DataFrame:
    """Typists with lessons that ran at the same time, which one person can't type.

    A lesson runs from its moment for time_ms milliseconds; lessons without a real moment or a positive
    duration are left out. Rows with the same content count once, as imports may repeat them. Lessons that
    only touch don't overlap. Columns: user_id, num_lessons, overlapping_lessons, max_at_once, first_overlap.
    """
    start = F.unix_micros(moment())
    runs = (
        lessons.select(*LESSON_CONTENT)
        .distinct()
        .where(F.col("time_ms") > 0)
        .select("user_id", start.alias("start"), (start + F.col("time_ms") * 1000).alias("until"))
        .where(F.col("start").isNotNull())
    )
    nothing = F.lit(None).cast("long")
    begin = F.struct(F.col("start").alias("at"), F.lit(1).alias("starts"), F.lit(1).alias("change"), F.col("until").alias("until"))
    end = F.struct(F.col("until").alias("at"), F.lit(0).alias("starts"), F.lit(-1).alias("change"), nothing.alias("until"))
    moments = (
        runs.select("user_id", F.inline(F.array(begin, end)))
        .groupBy("user_id", "at")
        .agg(F.sum("starts").alias("starts"), F.sum("change").alias("change"), F.max("until").alias("until"))
        .withColumn("cell", _cell("at", CELL))
        .withColumn("start", F.when(F.col("starts") > 0, F.col("at")))
    )
    # What a cell has to know of the typist's other cells: lessons still running, and the next lesson's start.
    cells = moments.groupBy("user_id", "cell").agg(F.sum("change").alias("change"), F.min("start").alias("start"))
    by_cell = Window.partitionBy("user_id").orderBy("cell")
    carried = cells.select(
        "user_id",
        "cell",
        F.coalesce(F.sum("change").over(by_cell.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("carried"),
        F.min("start").over(by_cell.rowsBetween(1, Window.unboundedFollowing)).alias("later_start"),
    )
    in_cell = Window.partitionBy("user_id", "cell").orderBy("at")
    following = F.min("start").over(in_cell.rowsBetween(1, Window.unboundedFollowing))
    placed = moments.join(carried, ["user_id", "cell"]).select(
        "user_id",
        "starts",
        "start",
        "until",
        (F.col("carried") + F.sum("change").over(in_cell)).alias("running"),
        F.coalesce(following, F.col("later_start")).alias("next_start"),
    )
    crowded = F.col("running") >= 2
    overlapping = F.when(crowded, F.col("starts")).when(F.col("next_start") < F.col("until"), F.col("starts")).otherwise(0)
    return (
        placed.where(F.col("starts") > 0)
        .groupBy("user_id")
        .agg(
            F.sum("starts").alias("num_lessons"),
            F.sum(overlapping).alias("overlapping_lessons"),
            F.max("running").alias("max_at_once"),
            F.timestamp_micros(F.min(F.when(crowded, F.col("start")))).alias("first_overlap"),
        )
        .where(F.col("overlapping_lessons") > 0)
    )
