"""Cleaning transforms: name aliasing and stripping, NULL labels, one row per key.

All are narrow projections except the key reductions, which are one shuffle
on the key with a per-task group limit before it: copies of a hot key collapse
before the shuffle, so a key holding a large share of the rows does not land
whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrends.functions.names import COUNTRY_ALIASES, alias_names, clean_country, strip_whitespace

COUNTRY_DATE = ("country", "date")
LOCATION_DATE = ("uid", "date")


def standardize_names(df: DataFrame, column: str = "country",
                      aliases: Mapping[str, str] = COUNTRY_ALIASES) -> DataFrame:
    """Replace alternative spellings by the standard name (whole value, case-sensitive)."""
    return df.withColumn(column, alias_names(column, aliases))


def trim_names(df: DataFrame, column: str = "country") -> DataFrame:
    """Strip leading and trailing ASCII white space; no-break spaces stay."""
    return df.withColumn(column, strip_whitespace(column))


def clean_names(df: DataFrame, column: str = "country",
                aliases: Mapping[str, str] = COUNTRY_ALIASES) -> DataFrame:
    """Alias, then strip: the order the report uses, so ``' US'`` ends as ``'US'``."""
    return df.withColumn(column, clean_country(column, aliases))


def fill_missing(df: DataFrame, column: str = "province", label: str = "Unknown") -> DataFrame:
    """NULL becomes ``label``; empty and blank strings are values and stay."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(label)))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("loaded_at",)) -> DataFrame:
    """One row per key: the row greatest by ``order``, whole and unchanged.

    Rows tied on ``order`` are settled by their remaining columns (descending,
    NULL lowest), so the pick is deterministic: a task recomputed after an
    executor loss picks the same row, and exact copies collapse. With
    ``order=()`` any whole input row of the key survives, deterministically.

    Spark plans the ``row_number() = 1`` filter as a group limit on both sides
    of the shuffle: each task first keeps one row per key, so the copies of a
    key holding a large share of the rows are cut down before they move.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    w = Window.partitionBy(*keys).orderBy(*[F.desc_nulls_last(c) for c in [*order, *rest]])
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def deduplicate(df: DataFrame, keys: Sequence[str] = COUNTRY_DATE) -> DataFrame:
    """One row per exact key value (NULL is a value); the latest loaded row survives when known."""
    order = ("loaded_at",) if "loaded_at" in df.columns else ()
    return latest_per_key(df, keys, order)


def reduce_reports(df: DataFrame, keys: Sequence[str] = COUNTRY_DATE,
                   aliases: Mapping[str, str] | None = COUNTRY_ALIASES,
                   name_column: str = "country") -> DataFrame:
    """Clean names (when ``aliases`` is not None), then keep the latest loaded row per key.

    This is the merged state a report table reaches after every load: one row
    per (country, date) with the most recently loaded counts.
    """
    if aliases is not None and name_column in df.columns:
        df = clean_names(df, name_column, aliases)
    return latest_per_key(df, keys, ("loaded_at",))


def reduce_country_daily(df: DataFrame) -> DataFrame:
    """Country table reduced to its latest cleaned row per (country, date)."""
    return reduce_reports(df, COUNTRY_DATE)


def reduce_county_daily(df: DataFrame) -> DataFrame:
    """County table reduced to its latest row per (uid, date); names are not touched."""
    return reduce_reports(df, LOCATION_DATE, aliases=None)


def reduce_province_daily(df: DataFrame) -> DataFrame:
    """Province table: cleaned country, NULL province read as 'Unknown', latest row per location-day."""
    df = fill_missing(clean_names(df, "country"), "province")
    return latest_per_key(df, ("country", "province", "date"), ("loaded_at",))
