"""Finding what imports lost, and dropping what they stored twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typewise.operators.joins import join_small
from typewise.operators.quality import LESSON_IDENTITY


def _stored(rows: DataFrame, name: str) -> DataFrame:
    return rows.select(*LESSON_IDENTITY).distinct().withColumn(name, F.lit(True))


def lost_rows(exports: DataFrame, lessons: DataFrame, keys: DataFrame) -> DataFrame:
    """Export rows of the lessons that a store lacks, however old, each from the newest export that has it.

    A lesson is known by its typist and timestamp; those without a timestamp are never missed. `no_lesson` and
    `no_keys` tell which of the two stores has nothing of it.
    """
    newest = F.max(F.struct("exported_at", "export_id"))["export_id"]
    exported = exports.where(F.col("timeStamp").isNotNull()).groupBy(*LESSON_IDENTITY).agg(newest.alias("export_id"))
    lost = (
        exported.join(_stored(lessons, "lesson"), LESSON_IDENTITY, "left")
        .join(_stored(keys, "keys"), LESSON_IDENTITY, "left")
        .where(F.col("lesson").isNull() | F.col("keys").isNull())
        .select(*LESSON_IDENTITY, "export_id", F.isnull("lesson").alias("no_lesson"), F.isnull("keys").alias("no_keys"))
    )
    return join_small(exports, lost, [*LESSON_IDENTITY, "export_id"])


def without_repeats(rows: DataFrame) -> DataFrame:
    """One of all rows that are equal in every column but `id`, NULLs being equal: the one with the least id.

    Rows are dealt out by lesson. A lesson's rows then stay together, which makes the tables written from the result
    and whatever groups them by lesson much smaller. Rows without a timestamp are dealt out by their content, as a
    typist may have any number of them.
    """
    content = [name for name in rows.columns if name != "id"]
    undated = F.when(F.isnull("timeStamp"), F.xxhash64(*content))
    equal = Window.partitionBy(*content, "_undated").orderBy(F.asc_nulls_last("id"))
    return (
        rows.withColumn("_undated", undated)
        .repartition(*LESSON_IDENTITY, "_undated")
        .withColumn("_copy", F.row_number().over(equal))
        .where(F.col("_copy") == 1)
        .select(*rows.columns)
    )
