"""Console-producer text lines: ``key:value`` per line, one file per topic.

A file is named ``TOPIC-NN-NNN.txt``; the topic is the name before its first
``-`` (``messages``, ``blocked_users`` or ``censored_words``).  A leading
byte-order mark and one trailing carriage return are removed from a line; the
line is split at its first ``:`` (values may contain colons).  Empty lines and
lines without a separator are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushwire.sources.feeds import CONSOLE, read_table


def read_console_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CONSOLE).select("line_id", "file", "line")


def split_lines(lines: DataFrame) -> DataFrame:
    """Lines (file, line) with topic, key and value, or with the ``reason`` for which they can't be split."""
    return _cleaned(lines).withColumns({
        "topic": F.substring_index(F.col("file"), "-", 1),
        "key": F.when(F.col("reason").isNull(), F.expr("substring(_clean, 1, instr(_clean, ':') - 1)")),
        "value": F.when(F.col("reason").isNull(), F.expr("substring(_clean, instr(_clean, ':') + 1)"))}).drop("_clean")


def _cleaned(lines: DataFrame) -> DataFrame:
    clean = F.regexp_replace(F.regexp_replace(F.col("line"), "^\\uFEFF", ""), "\r\\z", "")
    reason = (F.when(clean == "", F.lit("empty"))
              .when(F.instr(clean, ":") == 0, F.lit("no_separator")))
    return lines.withColumn("_clean", clean).withColumn("reason", reason)


def load_keyed_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines: line_id, topic, key (before the first ':'), value (the rest)."""
    return split_lines(lines).filter(F.col("reason").isNull()).select("line_id", "topic", "key", "value")


def reject_console_lines(lines: DataFrame) -> DataFrame:
    """Quarantined lines: line_id, file, line as read, reason ('empty' or 'no_separator')."""
    return _cleaned(lines).filter(F.col("reason").isNotNull()).select("line_id", "file", "line", "reason")


def topic_records(keyed: DataFrame, topic: str) -> DataFrame:
    """Accepted lines of one topic shaped like a scanned feed (seq = line_id, value as text)."""
    return (keyed.filter(F.col("topic") == topic)
            .select(F.col("line_id").alias("seq"), F.lit(None).cast("int").alias("partition_no"),
                    F.lit(None).cast("timestamp").alias("ts"), "key", "value"))


# SQL statements of what the line loader returns, over console_lines; tests
# run them on DuckDB and compare.

_CLEAN_LINES_SQL = """
SELECT line_id, file, line,
       regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', '') AS clean
FROM console_lines
"""

LOAD_KEYED_LINES_SQL = """
SELECT line_id, split_part(file, '-', 1) AS topic,
       substring(clean, 1, strpos(clean, ':') - 1) AS key,
       substring(clean, strpos(clean, ':') + 1) AS value
FROM (""" + _CLEAN_LINES_SQL + """)
WHERE clean <> '' AND strpos(clean, ':') > 0
"""

REJECT_CONSOLE_LINES_SQL = """
SELECT line_id, file, line, CASE WHEN clean = '' THEN 'empty' ELSE 'no_separator' END AS reason
FROM (""" + _CLEAN_LINES_SQL + """)
WHERE clean = '' OR strpos(clean, ':') = 0
"""
