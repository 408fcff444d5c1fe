"""Connected parts of large graphs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrends.session import work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to the session's shared work folder once and read from there."""
    path = work_dir(df.sparkSession, name, uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (``a``, ``b``) the smallest node it is linked to, directly or through others.

    Returns ``node`` and ``root``. In each round every node moves under its smallest neighbour,
    chains are cut short by pointing each node at its parent's parent, and the edges are redrawn
    between the nodes at the top. At least half of these go in each round. Only minima are taken of
    a node's neighbours, and each round's small tables are written, so a lost executor costs one step.
    """
    edges = edges.select(F.col("a").alias("a"), F.col("b").alias("b"))
    roots = None
    while True:
        both = edges.union(edges.select("b", "a"))
        parents = written(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")), "graph")
        while True:
            above = parents.select(F.col("node").alias("root"), F.col("root").alias("top"))
            higher = written(parents.join(above, "root").select("node", F.col("top").alias("root"), (F.col("top") != F.col("root")).alias("moved")), "graph")
            parents = higher.select("node", "root")
            if higher.where("moved").isEmpty():
                break
        if roots is None:
            roots = parents
        else:
            moved = parents.select(F.col("node").alias("root"), F.col("root").alias("top"))
            roots = roots.join(moved, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
        first, second = (parents.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in ("a", "b"))
        edges = written(edges.join(first, "a").join(second, "b").where("a_root != b_root").select(
            F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")).distinct(), "graph")
        if edges.isEmpty():
            return written(roots, "graph")
