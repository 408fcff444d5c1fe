"""Keep a keyed table current by merging batches of report rows.

``LatestRowTable`` stores, per key, the latest loaded row seen in any batch.
A row replaces its key's stored row only when it is greater by load time
(ties settled by the row's other values), so the final table does not depend
on how rows are split into batches or in which order the batches come, and
merging the same rows again changes nothing.

Layout under the table's folder:

- ``data/``: Parquet, partitioned by ``part_month`` (the month of the row's
  date). Report loads mostly carry recent days, so a batch rewrites only the
  few months it touches (dynamic partition overwrite); Spark prunes the
  untouched months when it reads the current rows of the touched ones.
- ``loads/<batch_id>/``: one row per merged batch (batch_id, rows, first and
  last load time), written when the batch commits.
- ``staging/<batch_id>/``: the batch's merged partitions together with the rows
  they replace, written in full before the table is touched. A batch that is retried after a
  failure reuses a complete staging folder instead of recomputing it against a
  half-committed table, so each batch takes effect exactly once. If a run stopped while it
  replaced months, the next merge of any batch first completes that one from its staging.

The change set lists, per key whose stored row changed, the old row with
``sign = -1`` (when there was one) and the new row with ``sign = +1``; streaming
totals are kept current by adding it up. It is read from the staged rows, where unchanged
rows have ``sign = 0``. Tables whose users need no change set (``track_changes=False``)
skip the old rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrends.functions.dates import month_start
from casetrends.functions.names import clean_country
from casetrends.sources import fs, schemas

PART = "part_month"
SIGN = "sign"

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("first_loaded_at", T.TimestampType()),
    T.StructField("last_loaded_at", T.TimestampType()),
])


class LatestRowTable:
    """Per key, the latest loaded row over every merged batch (see module docstring)."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                 order: Sequence[str] = ("loaded_at",), date: str = "date",
                 prepare: Callable[[DataFrame], DataFrame] | None = None, track_changes: bool = True):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = [f.name for f in schema.fields]
        self.keys = list(keys)
        self.order = list(order)
        self.date = date
        self.prepare = prepare
        self.track_changes = track_changes

    # ------------------------------------------------------------ locations
    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def loads_path(self) -> str:
        return f"{self.path}/loads"

    def staging_path(self, batch_id: int) -> str:
        return f"{self.path}/staging/{batch_id}"

    # ------------------------------------------------------------ reading
    def _stored_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField(PART, T.DateType())])

    def stored(self) -> DataFrame:
        """Stored rows with their ``part_month`` partition column."""
        if not fs.exists(self.spark, f"{self.data_path}/_SUCCESS"):
            return self.spark.createDataFrame([], self._stored_schema())
        return self.spark.read.schema(self._stored_schema()).parquet(self.data_path)

    def stored_in(self, months: list[dt.date | None]) -> DataFrame:
        """Stored rows of the given months (None: rows without a date); other partitions are not read."""
        touched = F.col(PART).isin([m for m in months if m is not None])
        return self.stored().where(touched | F.col(PART).isNull() if None in months else touched)

    def read(self) -> DataFrame:
        """The table's current rows."""
        return self.stored().select(*self.columns)

    def loads(self) -> DataFrame:
        """One row per committed batch."""
        if not fs.list_names(self.spark, self.loads_path):
            return self.spark.createDataFrame([], LOAD_LOG_SCHEMA)
        return self.spark.read.schema(LOAD_LOG_SCHEMA).parquet(f"{self.loads_path}/*")

    def is_merged(self, batch_id: int) -> bool:
        return fs.exists(self.spark, f"{self.loads_path}/{batch_id}/_SUCCESS")

    # ------------------------------------------------------------ merging
    def _row(self) -> F.Column:
        rest = [c for c in self.columns if c not in self.keys and c not in self.order]
        return F.struct(*[F.col(c) for c in [*self.order, *rest]])

    def _stage(self, batch: DataFrame, batch_id: int) -> None:
        """Write the touched months' merged rows and the rows they replace under staging."""
        stage = self.staging_path(batch_id)
        if self.prepare is not None:
            batch = self.prepare(batch)
        fs.record_made(stage)
        # One grouping finds each key's greatest incoming row and its stored row: tasks first
        # reduce their own rows, so the copies of a hot key do not move, and all others move once.
        rows = batch.select(*self.keys, self._row().alias("_new"), F.lit(None).alias("_old"))
        if fs.exists(self.spark, f"{self.data_path}/_SUCCESS"):
            # The batch's months are a handful of values; as literals they prune the stored partitions.
            months = [row[0] for row in batch.select(month_start(self.date)).distinct().collect()]
            rows = rows.union(self.stored_in(months).select(*self.keys, F.lit(None), self._row()))
        else:
            rows = rows.withColumn("_old", F.lit(None).cast(rows.schema["_new"].dataType))
        pairs = rows.groupBy(*self.keys).agg(F.max("_new").alias("_new"), F.max("_old").alias("_old"))

        seen, loaded = Observation(), F.unix_micros(F.col(f"_new.{self.order[0]}"))
        pairs = pairs.observe(seen, F.count("_new").alias("rows"), F.min(loaded).alias("first"), F.max(loaded).alias("last"))
        wins = F.col("_new").isNotNull() & (F.col("_old").isNull() | (F.col("_new") > F.col("_old")))
        kept = F.struct(F.when(wins, 1).otherwise(0).alias(SIGN), F.greatest("_new", "_old").alias("_row"))
        if self.track_changes:
            replaced = F.when(wins & F.col("_old").isNotNull(), F.struct(F.lit(-1).alias(SIGN), F.col("_old").alias("_row")))
            kept = F.explode(F.array_compact(F.array(kept, replaced)))
        staged = pairs.select(*self.keys, kept.alias("_kept")).select(
            f"_kept.{SIGN}", *[c if c in self.keys else f"_kept._row.{c}" for c in self.columns])
        # Few files per month, and several tasks for a large one.
        staged.withColumn(PART, month_start(self.date)).hint("rebalance", PART).write.mode("overwrite").partitionBy(PART).parquet(
            f"{stage}/rows")

        log = seen.get
        self.spark.range(1, numPartitions=1).select(
            F.lit(batch_id).cast("long").alias("batch_id"), F.lit(log["rows"]).cast("long").alias("rows"),
            *[F.timestamp_micros(F.lit(log[k]).cast("long")).alias(f"{k}_loaded_at") for k in ("first", "last")],
        ).write.mode("overwrite").parquet(f"{stage}/load")
        fs.touch(self.spark, f"{stage}/_DONE")

    def merge(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """Merge ``batch``; returns its change set, or None when the batch was merged and released.

        The returned frame reads the staging folder, which stays until
        ``release(batch_id)``, so downstream updates can be retried from it.
        """
        stage = self.staging_path(batch_id)
        if self.is_merged(batch_id):
            return self.changes(batch_id) if self.track_changes and self._pending(batch_id) else None
        for other in self._interrupted():
            self._commit(other)
        if not self.is_merged(batch_id):
            self._stage(batch, batch_id)
            self._commit(batch_id)
        return self.changes(batch_id) if self.track_changes else None

    def _commit(self, batch_id: int) -> None:
        """Replace the months that a completely staged batch touches, then log the batch."""
        # Writing by month sorts the rows of each task; tasks of this size do so in memory.
        session = self.spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", "32m")
        (self._staged_rows(batch_id, session).where(F.col(SIGN) >= 0).drop(SIGN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PART).parquet(self.data_path))
        if not fs.exists(self.spark, f"{self.data_path}/_SUCCESS"):
            fs.touch(self.spark, f"{self.data_path}/_SUCCESS")
        self.spark.read.schema(LOAD_LOG_SCHEMA).parquet(f"{self.staging_path(batch_id)}/load").write.mode("overwrite").parquet(
            f"{self.loads_path}/{batch_id}")

    def _staged(self) -> list[int]:
        return sorted(int(n) for n in fs.list_names(self.spark, f"{self.path}/staging") if n.isdigit())

    def _interrupted(self) -> list[int]:
        """Batches staged completely but not committed: at most one, since each merge completes it first."""
        return [i for i in self._staged() if not self.is_merged(i) and fs.exists(self.spark, f"{self.staging_path(i)}/_DONE")]

    def _staged_rows(self, batch_id: int, session: SparkSession | None = None) -> DataFrame:
        schema = T.StructType([T.StructField(SIGN, T.IntegerType()), *self._stored_schema().fields])
        return (session or self.spark).read.schema(schema).parquet(f"{self.staging_path(batch_id)}/rows")

    def changes(self, batch_id: int) -> DataFrame:
        return self._staged_rows(batch_id).where(F.col(SIGN) != 0).select(SIGN, *self.columns)

    def touched_months(self, batch_id: int) -> DataFrame:
        return self.changes(batch_id).select(month_start(self.date).alias(PART)).distinct()

    def release(self, batch_id: int) -> None:
        """Mark the batch done downstream: its staging folder is removed if this run made it.

        A staging folder left by an interrupted earlier run is not removed; it
        is marked released instead.
        """
        stage = self.staging_path(batch_id)
        if not fs.delete_made(self.spark, stage) and fs.exists(self.spark, stage):
            fs.touch(self.spark, f"{stage}/_RELEASED")

    def _pending(self, batch_id: int) -> bool:
        stage = self.staging_path(batch_id)
        return fs.exists(self.spark, f"{stage}/_DONE") and not fs.exists(self.spark, f"{stage}/_RELEASED")

    def pending_batches(self) -> list[int]:
        """Batches staged completely but not yet released (left by an interrupted run)."""
        return [i for i in self._staged() if self._pending(i)]


def _clean_country(df: DataFrame) -> DataFrame:
    return df.withColumn("country", clean_country("country"))


def _clean_location(df: DataFrame) -> DataFrame:
    return _clean_country(df).withColumn("province", F.coalesce(F.col("province"), F.lit("Unknown")))


def country_table(spark: SparkSession, root: str, track_changes: bool = True) -> LatestRowTable:
    """Merged country-by-day reports: cleaned country, latest loaded row per (country, date)."""
    return LatestRowTable(spark, f"{root.rstrip('/')}/country_daily", schemas.schema("country_daily"),
                          ("country", "date"), prepare=_clean_country, track_changes=track_changes)


def county_table(spark: SparkSession, root: str, track_changes: bool = True) -> LatestRowTable:
    """Merged county-by-day reports: latest loaded row per (uid, date)."""
    return LatestRowTable(spark, f"{root.rstrip('/')}/county_daily", schemas.schema("county_daily"),
                          ("uid", "date"), track_changes=track_changes)


def province_table(spark: SparkSession, root: str, track_changes: bool = True) -> LatestRowTable:
    """Merged province reports: cleaned country, NULL province as 'Unknown', latest row per location-day."""
    return LatestRowTable(spark, f"{root.rstrip('/')}/province_daily", schemas.schema("province_daily"),
                          ("country", "province", "date"), prepare=_clean_location, track_changes=track_changes)
