"""Top-k lists, per-group ranks, extremes and peaks.

Global top-k runs as ``TakeOrderedAndProject``: each task keeps its own k best
rows and only those reach the final merge, so no full sort or shuffle of the
input happens. Global peaks are ``max`` aggregates over a struct that leads
with the metric; per-key peaks and latest rows are ``row_number() = 1``
filters. Both reduce per task before any exchange.
Ties are broken explicitly, so repeated runs return the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrends.functions.dates import day_number
from casetrends.operators.cleaning import latest_per_key


def top_n(df: DataFrame, by: str, n: int = 10, columns: Sequence[str] | None = None,
          ascending: bool = False, tie_break: Sequence[str] = ("country",)) -> DataFrame:
    """The ``n`` rows with the highest (or lowest) ``by``; NULL always ranks last.

    NaN counts as larger than every number, as in Spark's ordering.
    """
    order = F.asc_nulls_last(by) if ascending else F.desc_nulls_last(by)
    ties = [F.asc(c) for c in tie_break if c in df.columns]
    out = df.orderBy(order, *ties).limit(n)
    return out.select(*columns) if columns else out


def top_per_group(df: DataFrame, group: str = "who_region", by: str = "confirmed", n: int = 5,
                  columns: Sequence[str] = ("who_region", "country", "confirmed")) -> DataFrame:
    """Rows whose dense rank of ``by`` (descending, NULL last) within ``group`` is at most ``n``.

    Equal values share a rank, so a group can yield more than ``n`` rows. The
    rank filter lets Spark cut each group to its leaders on both sides of the
    shuffle (``WindowGroupLimit``), so a large group is not shipped whole.
    """
    w = Window.partitionBy(group).orderBy(F.desc_nulls_last(by))
    ranked = df.select(*columns, F.dense_rank().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= n)


def extremes(df: DataFrame, by: str, n: int = 10, columns: Sequence[str] | None = None,
             tie_break: Sequence[str] = ("country",)) -> DataFrame:
    """The ``n`` highest rows tagged ``best`` and the ``n`` lowest tagged ``worst``."""
    cols = list(columns or df.columns)
    best = top_n(df, by, n, cols, ascending=False, tie_break=tie_break)
    worst = top_n(df, by, n, cols, ascending=True, tie_break=tie_break)
    return (best.select(F.lit("best").alias("side"), *cols)
            .unionByName(worst.select(F.lit("worst").alias("side"), *cols)))


def _peak_struct(metric: str, date: str, carry: Sequence[str]):
    # Larger metric wins; among equal metrics the earlier date wins.
    return F.struct(F.col(metric).alias("_m"), (-day_number(date)).alias("_d"),
                    *[F.col(c) for c in carry])


def peak_rows(df: DataFrame, metrics: Sequence[str] = ("new_cases", "new_deaths"),
              date: str = "date", tag: str = "metric") -> DataFrame:
    """For each metric, the whole row with its largest value (earliest date on ties), tagged.

    NULL values never win; a metric with no known value yields no row.
    """
    cols = df.columns
    parts = []
    for m in metrics:
        best = (df.where(F.col(m).isNotNull() & F.col(date).isNotNull())
                .agg(F.max(_peak_struct(m, date, cols)).alias("_p")))
        parts.append(best.where(F.col("_p").isNotNull())
                     .select(F.lit(m).alias(tag), *[F.col(f"_p.{c}").alias(c) for c in cols]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def peak_per_key(df: DataFrame, key: str = "country", metric: str = "new_cases",
                 date: str = "date") -> DataFrame:
    """Per key, the date of its largest ``metric`` (earliest on ties) and that value.

    A ``row_number() = 1`` filter that Spark runs as a group limit on both
    sides of the shuffle, so each task forwards one row per key.
    """
    w = Window.partitionBy(key).orderBy(F.desc(metric), F.asc(date))
    best = df.where(F.col(metric).isNotNull() & F.col(date).isNotNull()).select(key, date, metric)
    return best.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def latest_per_group(df: DataFrame, key: str = "uid", date: str = "date", loaded: str = "loaded_at") -> DataFrame:
    """Per key, the latest loaded row of its greatest non-NULL ``date`` (whole row; ties as in ``latest_per_key``).

    Reports need no reduction per date first: one shuffle does both, and each task forwards one row per key.
    """
    return latest_per_key(df.where(F.col(date).isNotNull()), (key,), (date, loaded))
