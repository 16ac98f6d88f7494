"""Importing folders of console text files, each file once.

Files are named and split into records as :mod:`hushwire.sources.console` says;
only a line feed ends a line.  Spark's file source remembers in its checkpoint
which files it has read, so each run takes the new ones.  A batch writes its
records by topic, and its rejected lines with the reason, to folders named for it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushwire.operators import records, rules
from hushwire.sources import console
from hushwire.sources import feeds as fd
from hushwire.streaming import state

LINE_SCHEMA = "file STRING, line STRING, topic STRING, key STRING, value STRING, reason STRING"
LEDGER_SCHEMA = "batch BIGINT"


def run(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Import the text files of ``folder`` that no run with the same ``root`` has taken."""
    ledger = state.Ledger(spark, root, LEDGER_SCHEMA)

    def load(batch: DataFrame, batch_id: int) -> None:
        columns = [c.split()[0] for c in LINE_SCHEMA.split(", ")]
        state.write_batch(console.split_lines(batch).select(columns), root, "lines", batch_id)
        ledger.note(batch_id, {"batch": batch_id})

    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(folder).select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("line"))
    query = (lines.writeStream.foreachBatch(load).option("checkpointLocation", os.path.join(root, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return state.Ledger(spark, root, LEDGER_SCHEMA).shown("lines", LINE_SCHEMA)


def loaded(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Records of one feed's topic: file, key, value."""
    return _lines(spark, root).filter((F.col("topic") == fd.TOPICS[feed]) & F.col("reason").isNull()).select("file", "key", "value")


def rejected(spark: SparkSession, root: str) -> DataFrame:
    """Lines that can't be split: file, line as read, reason."""
    return _lines(spark, root).filter(F.col("reason").isNotNull()).select("file", "line", "reason")


def report(spark: SparkSession, root: str) -> DataFrame:
    """Per imported file: its topic, lines, those loaded and rejected, and loaded ones that moderation can't use."""
    def event(feed: str) -> DataFrame:
        return loaded(spark, root, feed).select(F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("int").alias("partition_no"),
                                                F.lit(None).cast("timestamp").alias("ts"), "key", "value", "file")

    usable = [records.accepted(records.judge_messages(event(fd.MESSAGES), "file")),
              records.accepted(records.judge_blocks(event(fd.BLOCKS), "file")), rules.normalize_words(event(fd.WORDS), "file")]
    used = usable[0].select("file").unionByName(usable[1].select("file")).unionByName(usable[2].select("file"))
    counts = used.groupBy("file").agg(F.count(F.lit(1)).alias("usable"))
    split = F.count(F.when(F.col("reason").isNull(), 1))
    files = _lines(spark, root).groupBy("file", "topic").agg(F.count(F.lit(1)).alias("lines"), split.alias("loaded"))
    return files.join(counts, "file", "left").select(
        "file", "topic", "lines", "loaded", (F.col("lines") - F.col("loaded")).alias("rejected"),
        (F.col("loaded") - F.coalesce("usable", F.lit(0))).alias("unusable"))
