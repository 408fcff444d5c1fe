"""Grouped totals kept current from change sets, one version per micro-batch.

Each version is a complete, small table (one row per group) written to its own
folder ``v=<version>-<batch id>``. Versions are counted on their own, since batch
ids of different streams have no order; readers take the newest complete one. A
batch that made one of the kept versions is skipped, so a retried micro-batch never
adds its changes twice. Versions older than the previous one are removed when this
process wrote them; versions left by earlier runs stay.

Sums keep a count of non-NULL values next to them, so a group whose values are
all NULL reads as NULL, and a group that loses all its rows disappears.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrends.plans.upsert import SIGN
from casetrends.sources import fs


class DeltaTotals:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[tuple[str, T.DataType]],
                 measures: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.key_names = [k for k, _ in keys]
        self.measures = list(measures)
        fields = [T.StructField(k, t) for k, t in keys] + [T.StructField("_rows", T.LongType())]
        for m in measures:
            fields += [T.StructField(f"_sum_{m}", T.LongType()), T.StructField(f"_n_{m}", T.LongType())]
        self.schema = T.StructType(fields)

    def _versions(self) -> list[tuple[int, str]]:
        """(version, folder) of all complete versions, oldest first."""
        names = [n for n in fs.list_names(self.spark, self.path) if n.startswith("v=")]
        return sorted((int(n[2:].partition("-")[0]), f"{self.path}/{n}") for n in names
                      if fs.exists(self.spark, f"{self.path}/{n}/_SUCCESS"))

    def current(self) -> DataFrame:
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(versions[-1][1])

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Add a change set (rows with ``sign`` ±1) as the next version."""
        versions = self._versions()
        if any(folder.endswith(f"-{batch_id}") for _, folder in versions):
            return
        base = self.current()
        path = f"{self.path}/v={versions[-1][0] + 1 if versions else 0}-{batch_id}"
        s = F.col(SIGN).cast("long")
        aggs = [F.sum(s).alias("_rows")]
        for m in self.measures:
            aggs += [F.sum(F.col(m) * s).alias(f"_sum_{m}"),
                     F.sum(F.when(F.col(m).isNotNull(), s).otherwise(F.lit(0))).alias(f"_n_{m}")]
        delta = changes.groupBy(*self.key_names).agg(*aggs)
        both = base.unionByName(delta.select(*self.schema.fieldNames()))
        summed = both.groupBy(*self.key_names).agg(
            *[F.sum(c).cast("long").alias(c) for c in self.schema.fieldNames() if c not in self.key_names])
        fs.record_made(path)
        summed.where(F.col("_rows") != 0).write.mode("overwrite").parquet(path)
        for _, folder in versions[:-1]:
            fs.delete_made(self.spark, folder)

    def read(self, count_as: str | None = None, prefix: str = "") -> DataFrame:
        """The current totals: keys, optional row count, and one sum per measure (NULL if none known)."""
        cur = self.current()
        cols = [F.col(k) for k in self.key_names]
        if count_as:
            cols.append(F.col("_rows").alias(count_as))
        cols += [F.when(F.col(f"_n_{m}") > 0, F.col(f"_sum_{m}")).alias(f"{prefix}{m}") for m in self.measures]
        return cur.select(*cols)
