"""Per-typist tables as ordinary Parquet, partitioned by a bucket of typists.

A job that has new rows for some typists replaces the partitions of their buckets, and Spark leaves the
others alone. Each row says in `covers` up to which import batch its bucket is complete. That number is
written with the bucket, so a run that stopped half-way has left every bucket either old or new, and the
next run sees which.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from typewise.sources import folders

BUCKETS = 64
EXTRA = ("covers", "bucket")


def bucket_of(user: str = "user_id") -> Column:
    """The bucket that a typist belongs to."""
    return F.pmod(F.xxhash64(user), F.lit(BUCKETS)).cast("int").alias("bucket")


def replace_buckets(rows: DataFrame, path: str) -> None:
    """Write `rows` (user_id, covers and others) in place of the buckets they belong to.

    `rows` holds all typists of those buckets. It may be derived from the table itself: Spark replaces the
    old files once the new ones are complete. Tasks are sized by the rows, not by bucket.
    """
    (
        rows.withColumn("bucket", bucket_of())
        .hint("rebalance", F.col("bucket"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(path)
    )


def read_buckets(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table's rows with `schema`, `covers` and `bucket`; empty before the first write."""
    schema = StructType(list(schema.fields)).add("covers", LongType()).add("bucket", IntegerType())
    if not folders.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def coverage(table: DataFrame) -> dict[int, int]:
    """The last import batch that each of the table's buckets covers."""
    return {r.bucket: r.covers for r in table.groupBy("bucket").agg(F.min("covers").alias("covers")).collect()}
