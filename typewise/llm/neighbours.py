"""Approximate nearest neighbours through a neighbour graph.

NN-descent builds the graph: a neighbour of a neighbour is likely a neighbour. The nodes are dealt
out in cells of bounded size, and the first neighbours are the best ones within a node's own cells. In
each round every node visits one more cell, the one where most of its neighbours and of those that
have it as a neighbour live. All who meet there are compared, so neighbours of one node meet each
other, while a vector travels once a round however many cells and neighbours there are. Only newly
found neighbours are counted, so later rounds, which find few, count few.

A query walks the graph greedily: it looks at the neighbours of the best nodes found so far until
these have all been visited. Equal vectors are one node.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from typewise.llm.staging import Stage
from typewise.llm.words import list_rows

DEGREE = 24
CELL_NODES = 4096
DEALINGS = 3
NEAR = "near array<struct<other: long, other_home: long, distance: double>>"
CELLS = "array<struct<count: long, cell: long>>"
FOUND = f"node long, home long, {NEAR}"
Nodes = tuple[np.ndarray, np.ndarray, np.ndarray]  # ids, home cells and vectors


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values, bounds = list_rows(column)
    return values[bounds[0] : bounds[-1]].reshape(len(column), -1)


def _distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Squared distances between the vectors of the last but one axis."""
    lengths = (one**2).sum(-1)[..., :, None] + (other**2).sum(-1)[..., None, :]
    return np.maximum(lengths - 2 * one @ np.swapaxes(other, -1, -2), 0)


def _best(node: np.ndarray, other: np.ndarray, distance: np.ndarray, most: int) -> np.ndarray:
    """The places of the `most` nearest different others of each node."""
    order = np.lexsort((distance, other, node))
    new = np.ones(len(order), bool)
    new[1:] = (node[order][1:] != node[order][:-1]) | (other[order][1:] != other[order][:-1])
    order = order[new]
    order = order[np.lexsort((other[order], distance[order], node[order]))]
    first = np.flatnonzero(np.concatenate([[True], node[order][1:] != node[order][:-1]])) if len(order) else np.zeros(0, int)
    rank = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return order[rank < most]


def _lists(other: np.ndarray, other_home: np.ndarray, distance: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive neighbours cut into lists of these lengths."""
    arrays = [pa.array(other, pa.int64()), pa.array(other_home, pa.int64()), pa.array(distance, pa.float64())]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(arrays, ["other", "other_home", "distance"]))


def _near(nodes: Nodes, others: Nodes) -> pa.Table:
    """Each of `nodes` with the nearest of `others`."""
    (ids, homes, vectors), (other_ids, other_homes, other_vectors) = nodes, others
    most = min(DEGREE, len(other_ids))
    found = []
    for start in range(0, len(ids), 512):
        node = ids[start : start + 512, None]
        apart = _distances(vectors[start : start + 512], other_vectors)
        apart[node == other_ids] = np.inf
        near = np.argpartition(apart, most - 1, axis=1)[:, :most]
        different = other_ids[near] != node
        places = near[different]
        found.append((other_ids[places], other_homes[places], np.take_along_axis(apart, near, 1)[different], different.sum(axis=1)))
    return pa.table({"node": ids, "home": homes, "near": _lists(*(np.concatenate(x) for x in zip(*found, strict=True)))})


def _nodes(table: pa.Table) -> Nodes:
    return np.asarray(table.column("node")), np.asarray(table.column("home")), _matrix(table.column("vector")).astype(np.float32)


def _first_neighbours(nodes: pa.Table) -> pa.Table:
    return _near(_nodes(nodes), _nodes(nodes))


def _visit(visitors: pa.Table, residents: pa.Table) -> pa.Table:
    """What the visitors of a cell and its residents find: visitors look at all there, residents at the visitors."""
    if not visitors.num_rows or not residents.num_rows:
        return pa.table({"node": pa.array([], pa.int64()), "home": pa.array([], pa.int64()), "near": _lists([], [], [], [])})
    guests, hosts = _nodes(visitors), _nodes(residents)
    everyone = tuple(np.concatenate(x) for x in zip(guests, hosts, strict=True))
    return pa.concat_tables([_near(guests, everyone), _near(hosts, guests)])


def _nearest(found: DataFrame) -> DataFrame:
    """One list for each node, of the nearest in all its lists; `before` is kept from the row that has it."""

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, near = batch.column("near"), batch.column("near").flatten()
            row = np.repeat(np.arange(len(lists)), np.diff(np.asarray(lists.offsets)))
            other, other_home, distance = (np.asarray(near.field(x)) for x in ("other", "other_home", "distance"))
            best = _best(row, other, distance, DEGREE)
            short = _lists(other[best], other_home[best], distance[best], np.bincount(row[best], minlength=len(lists)))
            yield pa.record_batch([*batch.columns[:3], short], ["node", "home", "before", "near"])

    gathered = found.groupBy("node", "home").agg(
        F.first("before", ignorenulls=True).alias("before"), F.flatten(F.collect_list("near")).alias("near")
    )
    return gathered.mapInArrow(shorten, f"node long, home long, before array<long>, {NEAR}")


def neighbour_graph(nodes: DataFrame, stage: Stage, rounds: int = 6, still: float = 0.05) -> DataFrame:
    """(node, other, squared distance) of about DEGREE near nodes for each row of `nodes` (node, vector).

    Rounds end early once fewer than the share `still` of the edges change.
    """
    count = max(nodes.count(), 1)
    bits = max(0, ceil(log2(count / CELL_NODES)))
    size = nodes.select(F.size("vector")).first()

    def in_cells(nodes: DataFrame, dealing: int) -> DataFrame:
        """The nodes with the cell that some random planes put them in."""
        planes = np.random.default_rng(dealing).normal(size=(bits, size[0] if size else 1))

        def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    sides = _matrix(batch.column("vector")) @ planes.T > 0
                    yield batch.append_column("code", pa.array(sides @ (1 << np.arange(bits)), pa.int64()))

        coded = stage(nodes.mapInArrow(codes, StructType([*nodes.schema.fields, StructField("code", LongType())])))
        parts = coded.groupBy("code").agg(F.ceil(F.count("*") / CELL_NODES).alias("parts"))
        cell = F.expr("code * 1000000 + pmod(xxhash64(node), parts)").alias("cell")
        return stage(coded.join(parts, "code").select(*nodes.columns, cell))

    nodes = in_cells(nodes.select("node", "vector"), 0).withColumnRenamed("cell", "home")
    # Cells of several dealings overlap, which ties the graph together.
    dealings = [nodes.withColumn("cell", F.col("home")), *(in_cells(nodes, x) for x in range(1, DEALINGS if bits else 1))]
    found = reduce(DataFrame.union, [x.groupBy("cell").applyInArrow(_first_neighbours, FOUND) for x in dealings])
    no_list = F.lit(None).cast("array<long>").alias("before")
    lists = stage(_nearest(found.select("*", no_list)))
    plans = nodes.selectExpr("node", "array(home) as met", f"cast(array() as {CELLS}) as waiting", "cast(null as long) as cell")
    new = "filter(near, x -> before is null or not array_contains(before, x.other))"
    for _ in range(rounds):
        # Each neighbour is counted once, when it is new. The cells that it names wait until they are visited.
        pairs = lists.select("node", "home", F.expr(f"inline({new})"))
        both = pairs.select("node", F.col("other_home").alias("cell")).union(pairs.select("other", "home"))
        lively = both.groupBy("node", "cell").count()
        lively = lively.groupBy("node").agg(F.collect_list(F.struct("count", "cell")).alias("cells"))
        plans = stage(
            plans.select("node", "waiting", F.array_compact(F.array_append("met", F.col("cell"))).alias("met"))
            .join(lively, "node", "left")
            .withColumn("waiting", F.expr("filter(concat(waiting, ifnull(cells, array())), x -> not array_contains(met, x.cell))"))
            .select("node", "met", "waiting", F.expr("array_max(waiting).cell").alias("cell"))
        )
        visits = plans.where("cell is not null").select("node", "cell")
        if visits.isEmpty():
            break
        # The visitors of a popular cell come in several parties, each of which meets all residents.
        parties = visits.groupBy("cell").agg(F.ceil(F.count("*") / CELL_NODES).alias("parties"))
        visitors = (
            visits.join(parties, "cell")
            .join(nodes, "node")
            .select("cell", F.expr("pmod(xxhash64(node, cell), parties)").alias("party"), "node", "home", "vector")
        )
        residents = (
            nodes.join(parties, nodes.home == parties.cell)
            .select("cell", F.explode(F.expr("sequence(0L, parties - 1)")).alias("party"), "node", "home", "vector")
            .toDF("cell", "party", "node", "home", "vector")  # own column identities, as both sides come from one table
        )
        found = visitors.groupBy("cell", "party").cogroup(residents.groupBy("cell", "party")).applyInArrow(_visit, FOUND)
        before = lists.select("node", "home", "near", F.col("near.other").alias("before"))
        lists = stage(_nearest(before.union(found.select("*", no_list))))
        changed = lists.agg(F.sum(F.expr(f"size({new})"))).first()[0]
        if changed <= still * count * DEGREE:
            break
    return lists.select("node", F.inline("near")).drop("other_home")


def _measured(pairs: DataFrame) -> DataFrame:
    """(query, node, distance) from pairs with both vectors, in double precision."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apart = _matrix(batch.column(2)).astype(float) - _matrix(batch.column(3)).astype(float)
                yield pa.record_batch([*batch.columns[:2], pa.array(np.sqrt((apart**2).sum(axis=1)))], ["query", "node", "distance"])

    return pairs.select("query", "node", "query_vector", "vector").mapInArrow(measure, "query long, node long, distance double")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, stage: Stage, count: int = 10, width: int = 160) -> DataFrame:
    """query_id, rank, vec_id and score: the `count` vectors found nearest to each query, by Euclidean distance.

    `vectors` has vec_id and embedding, `queries` vec_id; each query is one of the vectors and isn't its own
    neighbour. Equal distances go by vec_id. Vectors that are null, empty, zero or hold a null, infinite or
    undefined number take no part, nor do vectors whose length isn't the most frequent one. `width` is the
    number of best nodes whose neighbours a query visits.
    """
    sound = vectors.where(
        "embedding is not null and exists(embedding, x -> x <> 0) and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    ).select("vec_id", F.expr("transform(embedding, x -> float(x) + float(0))").alias("vector"))
    length = sound.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    sound = sound.where(F.size("vector") == (length.n if length else 0))
    # A query needs at most count + 1 copies of a vector, one of which may be itself.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    nodes = stage(
        sound.withColumn("copy", F.row_number().over(copies))
        .where(F.col("copy") <= count + 1)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("copies"))
    )
    edges = neighbour_graph(nodes, stage)
    graph = stage(edges.select("node", "other").union(edges.select("other", "node")).distinct())

    query_nodes = stage(
        queries.select(F.col("vec_id").alias("query"))
        .join(sound, F.col("query") == F.col("vec_id"))
        .select("query", F.col("vector").alias("query_vector"))
        .join(nodes.select(F.col("vector").alias("query_vector"), "node"), "query_vector")
    )
    found = stage(query_nodes.select("query", "node", F.lit(0.0).alias("distance"), F.lit(False).alias("visited")))
    starts = query_nodes.select("query", "query_vector")
    best = Window.partitionBy("query").orderBy("distance", "node")
    while True:
        open_nodes = found.where("not visited")
        if open_nodes.isEmpty():
            break
        reached = (
            open_nodes.select("query", "node").join(graph, "node").select("query", F.col("other").alias("node")).distinct()
            .join(found.select("query", "node"), ["query", "node"], "left_anti")
            .join(nodes.select("node", "vector"), "node")
            .join(starts, "query")
        )
        found = stage(
            found.withColumn("visited", F.lit(True))
            .union(_measured(reached).withColumn("visited", F.lit(False)))
            .withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= width)
            .drop("rank")
        )
    return (
        found.join(nodes.select("node", "copies"), "node")
        .select("query", F.explode("copies").alias("vec_id"), "distance")
        .where("vec_id <> query")
        .withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy("distance", "vec_id")))
        .where(F.col("rank") <= count)
        .select(F.col("query").alias("query_id"), "rank", "vec_id", F.col("distance").alias("score"))
    )
