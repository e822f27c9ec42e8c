"""Adding computed columns beside whole input rows, whatever columns these have."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from typewise.llm.staging import Stage


def packed(table: DataFrame) -> DataFrame:
    """`table` with each row as one struct column `row`, so that added columns can't clash."""
    return table.select(F.struct(*[F.col(f"`{name}`") for name in table.columns]).alias("row"))


def with_keys(table: DataFrame, stage: Stage) -> DataFrame:
    """Each row of `table` (doc_id and any other columns) as `row`, with a number of its own as `key`.

    Keys are in the order of doc_id; rows without one come last. A doc_id that every row has for itself
    is the key. Otherwise the rows are sorted and numbered, and written so that their numbers stay.
    """
    rows = packed(table)
    counts = table.agg(F.count("*"), F.count("doc_id"), F.count_distinct("doc_id")).first()
    if len(set(counts)) == 1:
        return rows.select("row", F.col("row.doc_id").cast("long").alias("key"))
    # The place splits rows of one doc_id, or of none, over several tasks.
    placed = rows.withColumn("place", F.monotonically_increasing_id())
    ordered = placed.orderBy(F.col("row.doc_id").asc_nulls_last(), "place")
    return stage(ordered.select("row", F.monotonically_increasing_id().alias("key")))


def row_schema(table: DataFrame, outputs: str) -> StructType:
    """The schema of `row` and the columns `outputs`, a DDL list."""
    return StructType([StructField("row", table.schema), *StructType.fromDDL(outputs)])


def beside_rows(
    table: DataFrame, column: str, outputs: str, compute: Callable[[pa.Array], Iterator[tuple[int, int, list[pa.Array]]]]
) -> DataFrame:
    """`row` and the columns `outputs` (a DDL list) that `compute` derives from one text column.

    `compute` takes an Arrow array and yields (first row, end row, arrays) in order.
    """
    schema = row_schema(table, outputs)
    place = table.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column(0)
            for first, end, arrays in compute(row.field(place)):
                yield pa.record_batch([row.slice(first, end - first), *arrays], schema.names)

    return packed(table).mapInArrow(run, schema)
