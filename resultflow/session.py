"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a session should carry for these jobs.  Adaptive execution coalesces
# small shuffle partitions and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app_name: str = "resultflow", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the session has a checkpoint folder and return it.

    The folder configured on the session is used as it is.  Only a local
    session without one gets a fresh folder of its own, since on a cluster the
    folder must be shared storage that every executor reaches.
    """
    sc = spark.sparkContext
    root = checkpoint_root(spark)
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
        root = tempfile.mkdtemp(prefix="resultflow-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables, beside the session's checkpoints."""
    root = ensure_checkpoint_dir(spark)
    parent = root.rsplit("/", 1)[0] if "/" in root.rstrip("/") else root
    return f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """The file-system path of a ``file:`` URI, for checks in local runs."""
    return path[len("file:"):] if path.startswith("file:") else path


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names a single file; tables written by Spark are folders."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isFile(hpath))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop's file system so any store works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


__all__ = ["build_session", "ensure_checkpoint_dir", "new_work_dir", "exists", "local_path", "os"]
