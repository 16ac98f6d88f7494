"""Writing results so that re-running a job never duplicates or loses rows."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def stored_keys(spark: SparkSession, path: str, key: str = "seq") -> DataFrame | None:
    """Column ``key`` of the Parquet table at ``path``, or None where there is no table yet."""
    return spark.read.parquet(path).select(key) if _table_exists(spark, path) else None


def merge_new_rows(df: DataFrame, path: str, key: str = "seq") -> None:
    """Insert the rows of ``df`` whose ``key`` the Parquet table at ``path`` lacks; keep the others.

    Existing rows are never rewritten, so running the merge again changes
    nothing.  The new rows are found with a left anti join on the key (both
    sides shuffle on it once) and appended in one committed write.
    """
    present = stored_keys(df.sparkSession, path, key)
    fresh = df if present is None else df.join(present, key, "left_anti")
    fresh.write.mode("append").parquet(path)


def append_once(df: DataFrame, path: str, key: str = "seq") -> None:
    """Append each record of ``df`` to the output folder ``path`` at most once (by ``key``)."""
    merge_new_rows(df, path, key)


def write_together(tables: dict[str, DataFrame], path: str) -> None:
    """Write tables below the new folder ``path``, which appears only when all are complete.

    They are written to a folder beside it that then takes its name.  After a
    failure that folder is removed.
    """
    spark = next(iter(tables.values())).sparkSession
    path = path.rstrip("/")
    made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}-unfinished-{uuid4().hex[:12]}")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target):
        raise FileExistsError(path)
    try:
        for name, df in tables.items():
            df.write.parquet(f"{made}/{name}")
        if not fs.rename(made, target):
            raise OSError(f"could not rename {made} to {path}")
    finally:
        if fs.exists(made):
            fs.delete(made, True)
