"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typewise.llm.staging import Stage


def connected_components(links: DataFrame, stage: Stage) -> DataFrame:
    """(node, component) for every node of `links` (a, b); a component is named by its smallest node.

    Links are rewritten until each node points at the smallest node of its component: every node
    hands its larger neighbours, then its smaller ones, to the smallest neighbour it knows. Nodes
    without a link to another node have no row.
    """
    tree = stage(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct()
    )
    before = None
    while True:
        both = tree.union(tree.select("parent", "node"))
        least = both.groupBy("node").agg(F.min("parent").alias("least"))
        handed = (
            both.where("parent > node")
            .join(least, "node")
            .select(F.col("parent").alias("node"), F.least("least", "node").alias("parent"))
            .distinct()
        )
        handed = stage(handed)
        least = handed.groupBy("node").agg(F.min("parent").alias("least"))
        tree = stage(
            handed.join(least, "node")
            .select(F.explode(F.array(F.struct("node", "least"), F.struct(F.col("parent").alias("node"), "least"))).alias("x"))
            .select("x.node", F.col("x.least").alias("parent"))
            .where("node <> parent")
            .distinct()
        )
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = tree.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return tree.select("node", F.col("parent").alias("component")).union(roots)
