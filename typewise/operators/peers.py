"""Typists compared with each other: ranks key by key, and progress by the month in which they began."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typewise.functions import calendar_date, lesson_day, words_per_minute
from typewise.operators.joins import join_small
from typewise.operators.keys import MIN_ATTEMPTS, practised_keys

# Cells in which the values of a key are ranked: 256 for each factor of e, so each spans 0.4 percent.
_CELLS_PER_E = 256
_ZERO, _NEGATIVE = -(1 << 30), -(1 << 30) - 1
# Tasks that share the typists whose value is exactly zero, as many are for a key they never miss.
_ZERO_PARTS = 16


def _cell(value: Column) -> Column:
    """A number that grows with the value, with few different values for each."""
    return F.when(value > 0, F.floor(F.ln(value) * _CELLS_PER_E)).when(value == 0, _ZERO).when(value < 0, _NEGATIVE)


def with_share_below(rows: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Add `out`: the share of the group's other rows whose `value` is lower, NULLs aside.

    NULL for a NULL value, and where there is no other. Groups may be of any size: rows are ranked within
    cells of nearly equal values, on top of the number of rows in lower cells.
    """
    rows = rows.withColumn("_cell", _cell(F.col(value)))
    in_order = Window.partitionBy(group).orderBy("_cell")
    cells = (
        rows.where(F.col("_cell").isNotNull())
        .groupBy(group, "_cell")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_below", F.sum("_rows").over(in_order) - F.col("_rows"))
        .withColumn("_all", F.sum("_rows").over(Window.partitionBy(group)))
        .drop("_rows")
    )
    part = F.when(F.col("_cell") == _ZERO, F.pmod(F.xxhash64("user_id"), F.lit(_ZERO_PARTS)))
    # Rows without a value need no rank; they are spread as well.
    part = F.when(F.col("_cell").isNull(), F.xxhash64("user_id")).otherwise(part)
    ranked = join_small(rows, cells, [group, "_cell"], "left").withColumn("_part", part)
    within = F.rank().over(Window.partitionBy(group, "_cell", "_part").orderBy(value)) - 1
    share = F.when(F.col("_all") > 1, (F.col("_below") + within) / (F.col("_all") - 1))
    return ranked.withColumn(out, share).drop("_cell", "_below", "_all", "_part")


def peer_key_ranks(report: DataFrame, min_attempts: int = MIN_ATTEMPTS) -> DataFrame:
    """Each typist's practised keys with their rank among all typists who practised the same key.

    `report` has the rows of the key report. A rank is the share of the others who do better: 0 if nobody
    does, 1 if everybody does, NULL without anybody to compare with. Columns: user_id, key, attempts,
    miss_rate, avg_latency, typists, miss_rank, latency_rank.
    """
    kept = practised_keys(report, min_attempts).select("user_id", "key", "attempts", "miss_rate", "avg_latency")
    typists = kept.groupBy("key").agg(F.count(F.lit(1)).alias("typists"))
    ranked = with_share_below(with_share_below(kept, "key", "miss_rate", "miss_rank"), "key", "avg_latency", "latency_rank")
    columns = ("user_id", "key", "attempts", "miss_rate", "avg_latency", "typists", "miss_rank", "latency_rank")
    return join_small(ranked, typists, "key").select(*columns)


def cohort_progress(lessons: DataFrame) -> DataFrame:
    """How many typists who began in the same month still practise later, and how much faster they became.

    One row per cohort (the month of the typists' first lesson) and month in which any of them practised.
    Lessons without a real calendar date are left out. wpm_gain is the mean gain in monthly speed over the
    cohort's month, for the typists with a speed in both.
    """
    date = calendar_date(lesson_day())
    monthly = (
        lessons.select("user_id", F.substring(date, 1, 7).alias("month"), words_per_minute().alias("wpm"))
        .where(F.col("month").isNotNull())
        .groupBy("user_id", "month")
        .agg(F.avg("wpm").alias("wpm"))
    )
    # A typist has one row for each month they practised.
    months = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = monthly.select("*", F.first("month").over(months).alias("cohort"), F.first("wpm").over(months).alias("first_wpm"))
    counted = placed.groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active_typists"),
        F.avg("wpm").alias("avg_wpm"),
        F.avg(F.col("wpm") - F.col("first_wpm")).alias("wpm_gain"),
    )
    # All of a cohort's typists practised in its own month, the first one.
    typists = F.first("active_typists").over(
        Window.partitionBy("cohort").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def number(month: str) -> Column:
        return F.substring(month, 1, 4).cast("long") * 12 + F.substring(month, 6, 2).cast("long")

    return counted.withColumn("typists", typists).select(
        "cohort",
        "month",
        (number("month") - number("cohort")).alias("months_since"),
        "typists",
        "active_typists",
        (F.col("active_typists") / F.col("typists")).alias("retention"),
        "avg_wpm",
        "wpm_gain",
    )
