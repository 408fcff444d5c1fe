"""Clusters of places on the globe that lie within a given distance of each other.

Places are sorted into cubes that cover the globe's surface, so no longitude or pole needs a
rule of its own. A cube is so small that all its places are linked; what remains is to find
which neighbouring cubes are. First one place from each part of a cube is compared, which
settles dense areas. Only cubes that are still in different clusters compare all their places.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetrends.operators.graph import connected, written

EARTH_KM = 6371.0
#: Parts of a cube along each edge.
PARTS = 4


def _far(a: str, b: str) -> Column:
    """Square of the straight line between two places, in km."""
    return sum(((F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) ** 2 for c in "xyz"), F.lit(0.0))


def linked_places(places: DataFrame, km: float) -> DataFrame:
    """The smallest ``id`` of each place's cluster, as ``id`` and ``cluster_id``.

    ``places`` has ``id``, ``lat`` and ``lon`` (degrees), none NULL. Two places are linked if their
    great-circle distance is at most ``km``; links join clusters.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    line = 2 * EARTH_KM * math.sin(min(km / (2 * EARTH_KM), math.pi / 2))
    edge = line / math.sqrt(3) * (1 - 1e-9)
    xyz = F.struct((EARTH_KM * F.cos(lat) * F.cos(lon)).alias("x"), (EARTH_KM * F.cos(lat) * F.sin(lon)).alias("y"),
                   (EARTH_KM * F.sin(lat)).alias("z"))
    placed = places.select("id", xyz.alias("at"))
    placed = placed.select("*", *(F.floor(F.col(f"at.{c}") / edge).alias(c) for c in "xyz"),
                           F.struct(*(F.floor(F.col(f"at.{c}") / edge * PARTS) for c in "xyz")).alias("part"))
    parts = written(placed.groupBy("x", "y", "z", "part").agg(F.min("id").alias("id"), F.min_by("at", "id").alias("at")), "places")
    cubes = written(parts.groupBy("x", "y", "z").agg(F.min("id").alias("cube")), "places")

    # Each cube is paired with the occupied ones at most two steps on, each pair once.
    steps = [(i, j, k) for i in range(-2, 3) for j in range(-2, 3) for k in range(-2, 3) if (i, j, k) > (0, 0, 0)]
    ahead = cubes.select(F.col("cube").alias("a"), "x", "y", "z", F.explode(F.array(*(
        F.struct(*(F.lit(v).alias(c) for c, v in zip("ijk", s))) for s in steps))).alias("step"))
    near = written(ahead.select("a", *((F.col(c) + F.col(f"step.{d}")).alias(c) for c, d in zip("xyz", "ijk")))
                   .join(cubes.withColumnRenamed("cube", "b"), ["x", "y", "z"]).select("a", "b"), "places")

    def links(pairs: DataFrame, members: DataFrame) -> DataFrame:
        own = members.join(cubes, ["x", "y", "z"]).select("cube", "at")
        first = own.select(F.col("cube").alias("a"), F.col("at").alias("p"))
        second = own.select(F.col("cube").alias("b"), F.col("at").alias("q"))
        return pairs.join(first, "a").join(second, "b").where(_far("p", "q") <= line * line).select("a", "b").distinct()

    alone = cubes.select(F.col("cube").alias("a"), F.col("cube").alias("b"))
    sure = written(links(near, parts), "places")
    roots = connected(sure.union(alone))
    ends = [roots.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in ("a", "b")]
    open_ = near.join(ends[0], "a").join(ends[1], "b").where("a_root != b_root").select("a", "b")
    more = written(links(open_, placed.select("x", "y", "z", "at").distinct()), "places")
    if not more.isEmpty():
        roots = connected(sure.union(more).union(alone))
    return placed.join(cubes, ["x", "y", "z"]).join(roots, F.col("cube") == F.col("node")).select("id", F.col("root").alias("cluster_id"))
