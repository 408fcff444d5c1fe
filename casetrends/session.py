"""Session settings and the shared work folder.

Jobs that write intermediate or result tables put them under one work folder.
On a cluster that folder must be shared storage, so it is taken from the
session: ``spark.casetrends.workDir`` if set, else ``spark.checkpoint.dir``
(the folder ``DataFrame.checkpoint`` uses). Only a local-mode session without
either setting gets a fresh private folder, which is then also registered as
its checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

WORK_DIR_KEY = "spark.casetrends.workDir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "casetrends",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local-mode session with the settings the jobs are tuned for."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        v = spark.conf.get(key, None)
    except Exception:
        v = None
    return v or None


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Path under the session's shared work folder (see module docstring)."""
    base = _conf(spark, WORK_DIR_KEY) or _conf(spark, CHECKPOINT_DIR_KEY)
    if base is None:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if base is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} (or {WORK_DIR_KEY}) to a folder on shared storage")
        base = tempfile.mkdtemp(prefix="casetrends-")
        spark.sparkContext.setCheckpointDir(os.path.join(base, "checkpoints"))
        spark.conf.set(WORK_DIR_KEY, base)
    return "/".join([base.rstrip("/"), *parts]) if parts else base


def cluster_conf(input_bytes: int, target_partition_bytes: int = 256 * 1024 * 1024,
                 broadcast_limit_bytes: int = 64 * 1024 * 1024) -> dict[str, str]:
    """Settings for a cluster run whose largest input table holds about ``input_bytes``.

    The initial shuffle partition count is sized so that each partition holds
    about ``target_partition_bytes`` of that table; adaptive execution
    then merges small partitions and splits skewed ones at run time. Scans
    split files at the same size. Broadcast joins are capped at an explicit
    size: only sides measured below it are broadcast, all others shuffle.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    conf = dict(RECOMMENDED_CONF)
    conf.update({
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_limit_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_limit_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    })
    return conf
