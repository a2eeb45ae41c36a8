"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned around: adaptive execution re-plans joins
# from runtime sizes (a small side becomes a broadcast, a skewed partition is
# split), and sessions use UTC so dates do not move with the host.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "whitespark",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, and must
    be set.  In a local session a fresh folder stands in for it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    local = tempfile.mkdtemp(prefix="whitespark-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def named_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """A folder that keeps its place from run to run and session to session.

    It lies in ``spark.checkpoint.dir`` itself, not in the part of it that belongs to
    one session.  With ``source``, the folder that a job reads, each source has a place of its own."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    own = f"-{zlib.crc32(source.rstrip('/').encode()):08x}" if source else ""
    return os.path.join(configured or checkpoint_root(spark), name + own)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, so that Spark knows its
    size and later steps do not compute it again."""
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one run."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
