"""Small file-system calls through Hadoop's ``FileSystem``, so they work on any
storage the session can write to (local disk, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Folders this process created, the only ones it may remove again.
_MADE: set[str] = set()


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def record_made(path: str) -> None:
    """Note that this process created ``path``."""
    _MADE.add(path.rstrip("/"))


def made_here(path: str) -> bool:
    return path.rstrip("/") in _MADE


def delete_made(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` recursively if this process created it; returns whether it did."""
    if not made_here(path):
        return False
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
    _MADE.discard(path.rstrip("/"))
    return True


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def file_version(spark: SparkSession, path: str) -> tuple[str, int, int]:
    """Path, length and time of the last change of a file."""
    fs, p = _fs_path(spark, path)
    status = fs.getFileStatus(p)
    return path, status.getLen(), status.getModificationTime()
