"""Typed readers of the stored Parquet tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from typewise import schemas

# Table name -> fixed schema it is read with.
TABLE_SCHEMAS = {
    "lesson_log": schemas.LESSON_LOG,
    "key_log": schemas.KEY_LOG,
    "lesson_exports": schemas.EXPORT_ROWS,
    "lesson_csv": schemas.LESSON_CSV,
    "key_csv": schemas.KEY_CSV,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` of folder `root` with its fixed schema (column pruning applies)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


class Dataset:
    """The typing tables of one folder, read lazily with their fixed schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def lessons(self) -> DataFrame:
        return read_table(self.spark, self.root, "lesson_log")

    def keys(self) -> DataFrame:
        return read_table(self.spark, self.root, "key_log")

    def exports(self) -> DataFrame:
        return read_table(self.spark, self.root, "lesson_exports")

    def lesson_csv(self) -> DataFrame:
        return read_table(self.spark, self.root, "lesson_csv")

    def key_csv(self) -> DataFrame:
        return read_table(self.spark, self.root, "key_csv")
