"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrends.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component, as ``node`` and ``root``; roots themselves are left out.

    ``edges`` has columns ``a`` and ``b``. Every round ties each node's larger neighbours to its
    smallest one, then its smaller neighbours too, until all parts are stars around their roots.
    A node's neighbours are only ever reduced to a minimum, never gathered.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "edges")
    while not _stars(edges):
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = both.join(least, "node").where("other > node").select(
            F.col("other").alias("a"), F.least("node", "least").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(smaller.union(least).distinct(), "edges")
    return edges.toDF("node", "root")


def _stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, which itself has none."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where(
        "down > 1 OR down = 1 AND up = 1").isEmpty()
