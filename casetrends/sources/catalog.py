"""Lazy registry of the six report inputs.

A ``Catalog`` binds each table name to a location and its declared schema.
Registering reads nothing; ``table(name)`` returns a lazy DataFrame, so a job
scans only the tables (and, through Parquet column pruning, only the columns)
it actually uses.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.sources import schemas
from casetrends.sources.csv import read_csv_table


class Catalog:
    """Name → (path, declared schema) for the report inputs.

    ``root`` holds one ``<name>.parquet`` (file or folder) per table unless
    ``paths`` names other locations. ``fmt='csv'`` reads header CSV folders
    whose headers are the raw export's column titles.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, *, fmt: str = "parquet",
                 paths: Mapping[str, str] | None = None):
        if fmt not in ("parquet", "csv"):
            raise ValueError(f"unsupported format {fmt!r}")
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self._paths = dict(paths or {})
        for name in self._paths:
            schemas.schema(name)  # rejects unknown names early

    @property
    def names(self) -> tuple[str, ...]:
        return schemas.TABLE_NAMES

    def path(self, name: str) -> str:
        schemas.schema(name)
        if name in self._paths:
            return self._paths[name]
        if self.root is None:
            raise KeyError(f"no location registered for {name!r}")
        suffix = ".parquet" if self.fmt == "parquet" else ""
        return f"{self.root.rstrip('/')}/{name}{suffix}"

    def table(self, name: str) -> DataFrame:
        """The table as a lazy DataFrame under its declared schema."""
        path = self.path(name)
        if self.fmt == "csv":
            return read_csv_table(self.spark, path, name)
        return self.spark.read.schema(schemas.schema(name)).parquet(path)

    def as_parquet(self, folder: str) -> Catalog:
        """A catalog of Parquet copies of all tables, written once under ``folder``.

        Jobs that read a table several times then parse its CSV files only once, and read only
        the columns they use.
        """
        for name in self.names:
            self.table(name).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        return Catalog(self.spark, folder)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    def summary(self, names: Iterable[str] | None = None) -> DataFrame:
        """One row per table: table_name, row_count, column_count."""
        parts = []
        for name in (names or self.names):
            df = self.table(name)
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count",
                F.lit(len(df.columns)).cast("int").alias("column_count")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
