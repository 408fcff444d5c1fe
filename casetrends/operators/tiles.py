"""Sums of map points by the square tiles of a zoomable web map."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_tiles(points: DataFrame, by: Sequence[str] = ("layer", "date"), value: str = "confirmed", deepest: int = 8) -> DataFrame:
    """Number, sum of ``value`` and mean place of the points in each tile, for zooms 0 to ``deepest``.

    At zoom z the world, in Mercator's projection, has 2^z by 2^z tiles. Points without a place,
    beyond the poles or the date line, or at exactly 0, 0 (which stands for unknown) are left out.
    Points are summed by their smallest tiles first; every larger tile adds those up, so the rows
    are not copied for each zoom.
    """
    side = 1 << deepest
    placed = points.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180) & ~((F.col("lat") == 0) & (F.col("lon") == 0)))
    slope = F.tan(F.radians("lat"))
    # The inverse is taken of positive values, since it loses digits of negative ones.
    height = F.signum(slope) * F.asinh(F.abs(slope)) / F.pi()

    def cell(part: Column) -> Column:
        return F.least(F.greatest(F.floor(side * part), F.lit(0)), F.lit(side - 1)).cast("int")

    smallest = placed.select(*by, cell((F.col("lon") + 180) / 360).alias("x"), cell((1 - height) / 2).alias("y"), value, "lat", "lon").groupBy(
        *by, "x", "y").agg(F.count("*").alias("n"), F.sum(value).alias("total"), F.sum("lat").alias("lats"), F.sum("lon").alias("lons"))
    zooms = F.explode(F.sequence(F.lit(0), F.lit(deepest))).alias("zoom")
    each = smallest.select(*by, zooms, "x", "y", "n", "total", "lats", "lons")
    x, y = (F.expr(f"shiftright({c}, {deepest} - zoom)").alias(c) for c in "xy")
    return each.select(*by, "zoom", x, y, "n", "total", "lats", "lons").groupBy(*by, "zoom", "x", "y").agg(
        F.sum("n").alias("locations"), F.sum("total").alias(value),
        (F.sum("lats") / F.sum("n")).alias("lat"), (F.sum("lons") / F.sum("n")).alias("lon"))
