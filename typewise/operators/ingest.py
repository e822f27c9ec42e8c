"""Turning export rows into stored rows, and deciding which of them are new.

Export rows are lessons as read from export files (one row per lesson, with
the file's `export_id`, `user_id` and `exported_at`). The import keeps only
lessons strictly after the typist's high-water mark, the newest stored
timestamp compared as text. The mark is not deduplication: a lesson at or
before it is dropped even if it was never stored, while repeats above it are
all kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typewise.functions import code_point_to_key, nan_to_null, whole_number
from typewise.operators.joins import join_small

TYPIST: tuple[str, ...] = ("user_id",)

STORED_LESSON_FIELDS = ("timeStamp", "layout", "textType", "length", "time_ms", "errors", "speed")
STORED_KEY_FIELDS = ("timeStamp", "codePoint", "key", "hitCount", "missCount", "timeToType_ms")


def lesson_fields(exports: DataFrame) -> list:
    """The seven stored lesson fields of export rows: `time` becomes `time_ms`, NaN speed NULL."""
    return [
        F.col("timeStamp"),
        F.col("layout"),
        F.col("textType"),
        F.col("length"),
        F.col("time").alias("time_ms"),
        F.col("errors"),
        nan_to_null("speed").alias("speed"),
    ]


def flatten_lessons(exports: DataFrame, carry: Sequence[str] = ("export_id", "user_id")) -> DataFrame:
    """One lesson row per export row, repeats kept, with the `carry` columns in front."""
    return exports.select(*carry, *lesson_fields(exports))


def histogram_entries(exports: DataFrame, carry: Sequence[str] = ("export_id", "user_id")) -> DataFrame:
    """One row per histogram entry, with the lesson's `carry` columns and timestamp.

    A NULL or empty histogram gives no rows. The code point stays as written,
    in `code_point_text`.
    """
    return exports.select(*carry, "timeStamp", F.inline("histogram")).withColumnRenamed(
        "codePoint", "code_point_text"
    )


def decode_entries(entries: DataFrame) -> DataFrame:
    """Add `codePoint` (the text as a whole number, else NULL) and the decoded `key`."""
    cp = whole_number("code_point_text")
    return entries.withColumn("codePoint", cp).withColumn("key", code_point_to_key("codePoint"))


def flatten_keystats(exports: DataFrame, carry: Sequence[str] = ("export_id", "user_id")) -> DataFrame:
    """One key row per histogram entry with the key decoded from its code point.

    A code point that is absent, fractional, negative, a surrogate or beyond
    Unicode gives a NULL key; the row stays.
    """
    return decode_entries(histogram_entries(exports, carry)).select(
        *carry,
        "timeStamp",
        "codePoint",
        "key",
        "hitCount",
        "missCount",
        F.col("timeToType").alias("timeToType_ms"),
    )


def decode_key_table(exports: DataFrame) -> DataFrame:
    """Each distinct code point text of the exports with its number and key."""
    texts = (
        exports.select(F.inline("histogram"))
        .select(F.col("codePoint").alias("code_point_text"))
        .where(F.col("code_point_text").isNotNull())
        .distinct()
    )
    return decode_entries(texts).select("code_point_text", "codePoint", "key")


def invalid_code_points(exports: DataFrame) -> DataFrame:
    """Histogram entries whose code point gives no key, kept apart from the key rows."""
    return (
        decode_entries(histogram_entries(exports))
        .where(F.col("key").isNull())
        .select(
            "export_id",
            "user_id",
            "timeStamp",
            "code_point_text",
            "hitCount",
            "missCount",
            "timeToType",
        )
    )


def high_water_mark(lessons: DataFrame, by: Sequence[str] = TYPIST) -> DataFrame:
    """Per typist: the greatest non-null stored timestamp, compared as text."""
    return lessons.groupBy(*by).agg(F.max("timeStamp").alias("mark"))


def newest_exports(exports: DataFrame) -> DataFrame:
    """Per typist: the export with the greatest exported_at, ties by greatest export_id.

    Export rows are first folded to one row per file with a hash aggregate;
    the (exported_at, export_id) comparison then runs over files only.
    """
    files = exports.groupBy("user_id", "export_id").agg(F.max("exported_at").alias("exported_at"))
    newest = F.max(F.struct("exported_at", "export_id"))
    return (
        files.groupBy("user_id")
        .agg(newest.alias("newest"))
        .select("user_id", F.col("newest.export_id").alias("export_id"))
    )


def newest_export_rows(exports: DataFrame) -> DataFrame:
    """The rows of each typist's newest export only."""
    return join_small(exports, newest_exports(exports), ["user_id", "export_id"], "left_semi")


def after_mark(rows: DataFrame, marks: DataFrame, by: Sequence[str] = TYPIST) -> DataFrame:
    """Rows strictly after their typist's mark as text; every row of a typist without a mark.

    A NULL timestamp is kept only while the typist has no mark.
    """
    by = list(by)
    if not by:
        # Pooled rows have one mark: a single aggregated value, used as a literal.
        mark = marks.first()["mark"]
        return rows if mark is None else rows.where(F.col("timeStamp") > F.lit(mark))
    joined = join_small(rows, marks, by, "left")
    return joined.where(F.col("mark").isNull() | (F.col("timeStamp") > F.col("mark"))).drop("mark")


def new_lessons(exports: DataFrame, stored_lessons: DataFrame, by: Sequence[str] = TYPIST) -> DataFrame:
    """Export rows of any export after the typist's stored mark, as flattened lesson rows."""
    fresh = after_mark(exports, high_water_mark(stored_lessons, by), by)
    return flatten_lessons(fresh)


def rows_to_import(exports: DataFrame, marks: DataFrame) -> DataFrame:
    """Export rows the import appends: each typist's newest export, after their mark.

    `marks` has one row per typist with a stored lesson (user_id, mark).
    Returns export rows (with histogram) so lesson and key rows can both be
    derived from them.
    """
    return after_mark(newest_export_rows(exports), marks)


def dropped_late_lessons(exports: DataFrame, stored_lessons: DataFrame) -> DataFrame:
    """Lessons of the newest export at or before the mark that were never stored.

    One row per (user_id, timeStamp) with the number of export rows; typists
    without a mark have none.
    """
    marks = high_water_mark(stored_lessons).where(F.col("mark").isNotNull())
    stamps = exports.select("user_id", "export_id", "exported_at", "timeStamp")
    late = (
        join_small(newest_export_rows(stamps), marks, "user_id")
        .where(F.col("timeStamp").isNotNull() & (F.col("timeStamp") <= F.col("mark")))
        .groupBy("user_id", "timeStamp")
        .agg(F.count(F.lit(1)).alias("export_rows"))
    )
    stored = stored_lessons.select("user_id", "timeStamp").where(F.col("timeStamp").isNotNull())
    return late.join(stored.distinct(), ["user_id", "timeStamp"], "left_anti")


def marks_without(stored_marks: DataFrame) -> DataFrame:
    """Per typist: the greatest stored mark, the export that left it, and the greatest other mark."""
    strongest = Window.partitionBy("user_id").orderBy(F.desc("mark"), F.desc("export_id"))
    place = F.col("place")
    return (
        stored_marks.groupBy("user_id", "export_id")
        .agg(F.max("mark").alias("mark"))
        .withColumn("place", F.row_number().over(strongest))
        .where(place <= 2)
        .groupBy("user_id")
        .agg(
            F.max(F.when(place == 1, F.col("mark"))).alias("mark"),
            F.max(F.when(place == 1, F.col("export_id"))).alias("left_by"),
            F.max(F.when(place == 2, F.col("mark"))).alias("other_mark"),
        )
    )


def file_marks(files: DataFrame, stored_marks: DataFrame) -> DataFrame:
    """The mark each export is imported against when exports are imported in order.

    `files` has one row per export: user_id, export_id, exported_at and
    max_ts, its greatest timestamp. An export's mark is the greatest of the
    stored marks and the timestamps of the typist's earlier exports (by
    exported_at, then export_id): exactly the mark that importing them one
    after another would leave. Marks left by other parts of the same export
    don't count, so an export may arrive in several files. The window holds
    one row per export.
    """
    earlier = (
        Window.partitionBy("user_id")
        .orderBy("exported_at", "export_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    own = F.col("left_by") == F.col("export_id")
    stored = F.when(own, F.col("other_mark")).otherwise(F.col("mark"))
    return (
        files.withColumn("earlier_max", F.max("max_ts").over(earlier))
        .join(marks_without(stored_marks), "user_id", "left")
        .select("user_id", "export_id", F.greatest(stored, "earlier_max").alias("mark"))
    )


def rows_after_file_marks(exports: DataFrame, stored_marks: DataFrame) -> DataFrame:
    """Rows of every export that an in-order import of the exports appends.

    `stored_marks` (user_id, export_id, mark) are the timestamps that earlier
    imports left; export_id is NULL unless the mark comes from a part of an
    export whose other parts may still arrive.
    """
    files = exports.groupBy("user_id", "export_id").agg(
        F.max("exported_at").alias("exported_at"), F.max("timeStamp").alias("max_ts")
    )
    marks = file_marks(files, stored_marks)
    return (
        join_small(exports, marks, ["user_id", "export_id"], "left")
        .where(F.col("mark").isNull() | (F.col("timeStamp") > F.col("mark")))
        .drop("mark")
    )
