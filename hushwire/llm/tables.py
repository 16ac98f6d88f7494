"""Helpers shared by the document operators: stored tables and Arrow batches."""

from __future__ import annotations

import ctypes
import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hushwire.session import checkpoint_root, work_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def saved(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to a new table in the cluster's shared folder and read it back.

    Cuts the lineage: later steps, also those repeated after an executor is
    lost, start from the stored rows.  The folder is ``spark.checkpoint.dir``;
    where that is unset, a local session gets a temporary one.

    Tasks hold a file's rows in memory together, both when they write and when
    they read them, so tables with very large rows need few ``rows_per_file`` (0: no limit).
    """
    spark = df.sparkSession
    if checkpoint_root(spark) is None and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hushwire-"))
    path = work_dir(spark, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    for names in _noted:
        names.append(path)
    return spark.read.schema(df.schema).parquet(path)


_noted: list[list[str]] = []


@contextmanager
def noting_tables(names: list[str]) -> Iterator[None]:
    """Add the folders of tables that :func:`saved` writes inside to ``names``."""
    _noted.append(names)
    try:
        yield
    finally:
        _noted.remove(names)


def remove_tables(spark: SparkSession, names: list[str], needed: DataFrame) -> None:
    """Remove noted tables, except those that ``needed`` reads, and forget them."""
    read = {f.rsplit("/", 1)[0] for f in needed.inputFiles()}
    for path in [p for p in names if not any(r.endswith(p.split(":")[-1]) for r in read)]:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        names.remove(path)


def text_key(text: Column) -> Column:
    """128-bit digest of a text (null counts as empty).

    What the operators find out about a document depends on its text alone, so
    results are joined back by this key: repeated rows and repeated or missing
    ids need no special care.
    """
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


_clear: list[Callable[[], None]] = []
_pass: list[str] = [""]


def clear_between_passes(clear: Callable[[], None]) -> None:
    """Register a module's cache of a Python worker, which Spark reuses for tasks of all kinds."""
    _clear.append(clear)


def begin_pass(name: str) -> None:
    """Empty the caches unless the worker's last task belonged to the same pass over a table."""
    if _pass[0] != name:
        for clear in _clear:
            clear()
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc keeps freed memory otherwise
            trim(0)
        _pass[0] = name


def as_columns(rows: Iterable[tuple], *names: str) -> dict[str, list]:
    """Rows as one list per column."""
    rows = list(rows)
    return {name: [r[i] for r in rows] for i, name in enumerate(names)}


def map_batches(df: DataFrame, rows: Callable[[Iterator[pa.RecordBatch]], Iterable[dict[str, object]]],
                schema: str) -> DataFrame:
    """``mapInArrow`` for a generator of column dictionaries; ``schema`` is a Spark DDL string."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow, name = to_arrow_schema(StructType.fromDDL(schema)), uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin_pass(name)
        for columns in rows(batches):
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)
