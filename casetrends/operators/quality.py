"""Data-quality audits: counts, NULL and duplicate reports, arrival delays.

Each audit is one aggregation pass. Duplicate counts come from a single
key-count aggregate (hash-partitioned, partially combined before the shuffle),
from which both the repeated keys and the before/after totals follow.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrends.functions.dates import utc_date


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """A single row: the number of rows, repeats and NULL-bearing rows included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def null_count(df: DataFrame, column: str = "province", name: str = "missing_provinces") -> DataFrame:
    """A single row: how many rows have NULL in ``column`` (empty strings do not count)."""
    return df.agg(F.count_if(F.col(column).isNull()).cast("long").alias(name))


def null_report(df: DataFrame, key: str = "country", column: str = "province",
                name: str = "null_provinces") -> DataFrame:
    """Per key value, rows with NULL ``column``; keys without any are left out; most first."""
    return (df.where(F.col(column).isNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias(name))
            .orderBy(F.desc(name), F.asc(key)))


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per exact key value; NULL is a key value of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def duplicate_keys(df: DataFrame, keys: Sequence[str] = ("country", "date")) -> DataFrame:
    """Keys held by more than one row, with how many rows hold each."""
    return key_counts(df, keys).where(F.col("count") > 1)


def dedup_audit(df: DataFrame, keys: Sequence[str] = ("country", "date")) -> DataFrame:
    """A single row: rows_before, rows_after (distinct keys), rows_removed."""
    return key_counts(df, keys).agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
    ).withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


def copy_audit(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A single row: rows_before, rows_after, rows_removed, exact_copies, revised_keys.

    Whole rows are first counted as they are (copies collapse map-side), then
    the distinct rows are counted per key: a key with more than one distinct
    row was revised. Whole-row equality treats NULL as equal to NULL.
    """
    variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = variants.groupBy(*keys).agg(F.sum("_n").alias("_rows"),
                                          F.count(F.lit(1)).alias("_variants"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
        F.coalesce(F.sum("_variants"), F.lit(0)).cast("long").alias("_distinct_rows"),
        F.count_if(F.col("_variants") > 1).cast("long").alias("revised_keys"),
    ).select(
        "rows_before", "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
        (F.col("rows_before") - F.col("_distinct_rows")).alias("exact_copies"),
        "revised_keys",
    )


def distinct_values(df: DataFrame, column: str = "country") -> DataFrame:
    """Each distinct value of ``column`` once, NULL included if present."""
    return df.select(column).distinct()


def arrival_delays(tables: Mapping[str, DataFrame], date: str = "date",
                   loaded_at: str = "loaded_at") -> DataFrame:
    """Rows per (table, delay in whole days between the UTC load date and ``date``)."""
    parts = []
    for name, df in tables.items():
        delay = F.datediff(utc_date(loaded_at), F.col(date)).cast("int").alias("delay_days")
        parts.append(df.groupBy(delay).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "delay_days", "rows"))
    return _union_all(parts)


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count, null_cells (NULLs over all columns)."""
    parts = []
    for name, df in tables.items():
        nulls = [F.count_if(F.col(c).isNull()).cast("long") for c in df.columns]
        total = nulls[0]
        for n in nulls[1:]:
            total = total + n
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), total.alias("null_cells"))
                     .select(F.lit(name).alias("table_name"), "row_count", "null_cells"))
    return _union_all(parts)


def checks_table(checks: Mapping[str, DataFrame]) -> DataFrame:
    """Stack single-row, single-value frames into (check, value) rows."""
    parts = [df.select(F.lit(name).alias("check"), F.col(df.columns[0]).cast("long").alias("value"))
             for name, df in checks.items()]
    return _union_all(parts)
