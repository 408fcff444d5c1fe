"""Result sinks: folders of part files written by the executors.

Nothing is gathered on one machine. ``overwrite`` replaces the folder's earlier
content, so writing twice leaves one copy.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from casetrends.sources.csv import read_csv_output, write_csv


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_table(df: DataFrame, path: str, formats: tuple[str, ...] = ("csv", "parquet")) -> None:
    """Write one result table in each format, under ``<path>/<format>``; its rows are computed once."""
    writers = {"csv": write_csv, "parquet": write_parquet}
    for fmt in formats:
        if fmt not in writers:
            raise ValueError(f"unsupported format {fmt!r}")
    rows = df.persist(StorageLevel.DISK_ONLY)
    try:
        for fmt in formats:
            writers[fmt](rows, f"{path}/{fmt}")
    finally:
        rows.unpersist()


__all__ = ["read_csv_output", "read_parquet", "write_csv", "write_parquet", "write_table"]
