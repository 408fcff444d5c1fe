"""Input tables, intermediate tables and the split into learning and held-out rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casetrends.llm.text import slices
from casetrends.session import work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """The same rows, written once to the session's shared work folder and read from there.

    Later steps then neither repeat the work nor depend on an executor that may be lost.
    """
    path = work_dir(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bits that mark keys for ``among``: 16 MB in a join, however many keys there are.
KEY_BITS = 1 << 26


def among(df: DataFrame, column: str, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose ``column`` is in the first column of ``keys``, and perhaps a few others.

    The keys' hashes are marked in a bitmap of fixed size that every task gets. So most
    other rows are gone before a join has to move them. With ``how="left_anti"`` exactly
    those other rows are returned.
    """
    bit = F.pmod(F.xxhash64(F.col(column)), F.lit(KEY_BITS))
    marks = (keys.select(F.pmod(F.xxhash64(F.col(keys.columns[0])), F.lit(KEY_BITS)).alias("bit"))
             .groupBy(F.floor(F.col("bit") / 64).alias("mark_word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 AS int)))").alias("mark_bits")))
    return df.join(F.broadcast(marks), (F.floor(bit / 64) == marks["mark_word"])
                   & (F.getbit(marks["mark_bits"], (bit % 64).cast("int")) == 1), how)


def fold(key: str, folds: int) -> Column:
    """Number of the fold that a row belongs to: crc32 of its key as text, modulo ``folds``. A null key is in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(0))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """A small file written by Spark's driver to any storage the session can reach."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    out.write(bytearray(content))
    out.close()


def with_arrays(df: DataFrame, keep: list[Column | str], inputs: dict[str, Column | str],
                function: Callable[[pa.RecordBatch], list[pa.Array]], added: str, sized_by: str | None = None) -> DataFrame:
    """``keep`` columns of ``df`` with the ``added`` ones, which ``function`` makes from Arrow batches of ``inputs``.

    Batches are cut so that their ``sized_by`` texts stay small, however long each text is.
    """
    kept = df.select(*keep).dtypes
    schema = ", ".join([*(f"`{n}` {t}" for n, t in kept), added])
    rows = df.select(F.struct(*keep).alias("kept"), *(
        (F.col(c) if isinstance(c, str) else c).alias(n) for n, c in inputs.items()))

    names = [*(n for n, _ in kept), *StructType.fromDDL(added).names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, sized_by) if sized_by else [whole]:
                yield pa.RecordBatch.from_arrays([*batch["kept"].flatten(), *function(batch)], names)

    return rows.mapInArrow(run, schema)
