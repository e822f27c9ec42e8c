"""Intermediate tables in the cluster's shared folder, which outlive lost executors."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from typewise.session import run_folder

# Spark otherwise keeps a query's shuffle files until the driver happens to collect its garbage.
REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Stage:
    """Writes tables under a fresh folder of one run and reads them back.

    The tables stay there for the lazily evaluated result; the folder of `spark.checkpoint.dir`
    is cleaned by whoever runs the cluster. Large ones can be freed before. The shuffle files behind
    a table go as soon as it is written, since later steps read the table.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.number = spark, run_folder(spark, job), count()
        self.written: list[tuple[DataFrame, str]] = []

    def __call__(self, table: DataFrame) -> DataFrame:
        path = f"{self.folder}/{next(self.number):03d}"
        before = self.spark.conf.get(REMOVE_SHUFFLE_FILES, "false")
        self.spark.conf.set(REMOVE_SHUFFLE_FILES, "true")
        try:
            table.write.parquet(path)
        finally:
            self.spark.conf.set(REMOVE_SHUFFLE_FILES, before)
        staged = self.spark.read.schema(table.schema).parquet(path)
        self.written.append((staged, path))
        return staged

    def free(self, staged: DataFrame) -> None:
        """Remove the files of a table that this object wrote, once all that reads them is staged itself."""
        (path,) = (path for table, path in self.written if table is staged)
        context = self.spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def stager(spark: SparkSession, job: str) -> Stage:
    return Stage(spark, job)
