"""Session construction and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC so that calendar days and hours are UTC
# days and hours, adaptive execution for runtime re-planning (coalescing small
# shuffles, splitting skewed join partitions, demoting joins to broadcast when
# a side turns out small at runtime).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "hushwire", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run, under the shared checkpoint folder.

    Jobs that persist state (streaming rule tables, output tables, lineage
    cuts) write below ``spark.checkpoint.dir`` so that every executor sees
    the same files.  Each call returns a new, unused path.
    """
    ensure_checkpoint_dir(spark)
    root = checkpoint_root(spark)
    return os.path.join(root.rstrip("/"), "hushwire", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    Its last stage runs once, while ``DataFrame.checkpoint()`` runs it a second
    time to write the rows.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below ``spark.checkpoint.dir``; where unset, a local session gets a folder."""
    root = checkpoint_root(spark)
    if root is None and spark.sparkContext.master.split("[")[0] == "local":
        root = tempfile.mkdtemp(prefix="hushwire-")
    if root is None:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
