"""Raw feeds as read from a partitioned log, and their event-level views.

A feed row is one record read by a consumer: ``seq`` (order key comparable
across feeds), ``partition_no``, ``log_offset``, ``ts``, ``key`` and a binary
``value``.  Re-reads repeat a whole row; producer retries repeat ``seq``,
``ts``, ``key`` and ``value`` under a later offset of the same partition.  An
*event* is one distinct ``seq``; its canonical record is the one with the
smallest ``(partition_no, log_offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hushwire.functions.text import repair_utf8

MESSAGES = "chat_messages"
BLOCKS = "block_events"
WORDS = "word_events"
FEEDS = (MESSAGES, BLOCKS, WORDS)
#: Broker topic that carries each feed, and the one for delivered messages.
TOPICS = {MESSAGES: "messages", BLOCKS: "blocked_users", WORDS: "censored_words"}
OUTPUT_TOPIC = "filtered_messages"
CONSOLE = "console_lines"
ARRIVALS = "arrivals"

FEED_COLUMNS = ["seq", "partition_no", "log_offset", "ts", "key", "value"]
FEED_SCHEMA = "seq BIGINT, partition_no INT, log_offset BIGINT, ts TIMESTAMP, key STRING, value BINARY"
ARRIVAL_SCHEMA = "seq BIGINT, arrived_at TIMESTAMP"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(base_dir, name))


def read_feed(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    """Read one raw feed with its log columns, records as read."""
    return read_table(spark, base_dir, feed).select(*FEED_COLUMNS)


def events(raw: DataFrame, spread: bool = False) -> DataFrame:
    """One row per event ``seq``: the record with the smallest (partition_no, log_offset).

    A hash aggregation on ``seq`` with a map-side partial step, so copies that
    sit in the same input split collapse before the shuffle.  ``seq`` is unique
    per event, so the shuffle has no hot key.

    With ``spread`` the events stay in as many partitions as the session shuffles
    into.  Adaptive execution joins partitions by their bytes, which leaves too
    few, uneven tasks where the work on each event is far more than reading it.
    Copies then meet after the shuffle only.
    """
    if spread:
        raw = raw.repartition(int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")), "seq")
    first = F.min(F.struct("partition_no", "log_offset", "ts", "key", "value")).alias("r")
    return (raw.groupBy("seq").agg(first)
            .select("seq", "r.partition_no", "r.log_offset", "r.ts", "r.key", "r.value"))


def dedupe_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """All three feeds collapsed to one row per (feed, seq), the first record kept."""
    out = None
    for feed in FEEDS:
        part = events(read_feed(spark, base_dir, feed)).select(F.lit(feed).alias("feed"), *FEED_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def scan(raw: DataFrame, spread: bool = False) -> DataFrame:
    """:func:`events` of a feed with the payload decoded as UTF-8 (invalid bytes become U+FFFD)."""
    return events(raw, spread).withColumn("value", repair_utf8(F.col("value")))


def scan_feed(spark: SparkSession, base_dir: str, feed: str, spread: bool = False) -> DataFrame:
    return scan(read_feed(spark, base_dir, feed), spread)


def duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed: raw records, distinct records, distinct events, re-reads and retries.

    One aggregation pass per feed; the distinct counts are exact.
    """
    out = None
    for feed in FEEDS:
        raw = read_feed(spark, base_dir, feed)
        per_record = raw.groupBy("partition_no", "log_offset").agg(F.count(F.lit(1)).alias("copies"),
                                                                   F.first("seq").alias("seq"))
        counts = per_record.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("records"),
            F.count(F.lit(1)).alias("distinct_records"),
            F.count_distinct("seq").alias("events"),
        )
        part = counts.select(
            F.lit(feed).alias("feed"), "records", "distinct_records", "events",
            (F.col("records") - F.col("distinct_records")).alias("rereads"),
            (F.col("distinct_records") - F.col("events")).alias("retries"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def _running_max(recs: DataFrame, cols: list[str], chunk: int) -> DataFrame:
    """Running maxima of ``cols`` over offset order within each log partition.

    Adds ``max_<col>`` for each column: the largest value among records with a
    smaller offset.  A log has only a
    handful of partitions, so this is a two-level prefix scan rather than one
    window per partition: offsets are cut into chunks of ``chunk`` offsets,
    each chunk gets its own running maximum (a bounded window) and the maxima
    of all earlier chunks come from a small per-chunk summary.
    """
    recs = recs.withColumn("_chunk", F.floor(F.col("log_offset") / F.lit(chunk)))
    summary = recs.groupBy("partition_no", "_chunk").agg(*[F.max(c).alias("_c_" + c) for c in cols])
    before = Window.partitionBy("partition_no").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = summary.select("partition_no", "_chunk", *[F.max("_c_" + c).over(before).alias("_p_" + c) for c in cols])
    within = (Window.partitionBy("partition_no", "_chunk").orderBy("log_offset")
              .rowsBetween(Window.unboundedPreceding, -1))
    out = recs
    for c in cols:
        out = out.withColumn("_w_" + c, F.max(c).over(within))
    out = out.join(prior, ["partition_no", "_chunk"], "left")
    for c in cols:
        out = out.withColumn("max_" + c, F.greatest("_w_" + c, "_p_" + c))
    return out.drop("_chunk", *["_w_" + c for c in cols], *["_p_" + c for c in cols])


def with_arrival(rows: DataFrame, receipts: DataFrame) -> DataFrame:
    """Events with ``arrival_us``: when the first of their ``receipts`` (seq, arrived_at) came; without one, their ts."""
    first = receipts.groupBy("seq").agg(F.min(F.unix_micros("arrived_at")).alias("arrival_us"))
    return rows.join(first, "seq", "left").withColumn("arrival_us", F.coalesce("arrival_us", F.unix_micros("ts")))


def late_arrivals(spark: SparkSession, base_dir: str, chunk: int = 1 << 16) -> DataFrame:
    """Records that arrived after a record with a larger ``seq`` in their partition.

    A record is late when the largest ``seq`` among earlier offsets of its log
    partition exceeds its own; ``lag_us`` is how far its ``ts`` trails the
    largest earlier ``ts`` (see :func:`_running_max`).
    """
    out = None
    for feed in FEEDS:
        recs = read_feed(spark, base_dir, feed).dropDuplicates(["partition_no", "log_offset"])
        marked = _running_max(recs.withColumn("t", F.unix_micros("ts")), ["seq", "t"], chunk)
        late = marked.filter(F.col("max_seq") > F.col("seq")).select(
            F.lit(feed).alias("feed"), "partition_no", "log_offset", "seq", "ts",
            (F.col("max_t") - F.col("t")).alias("lag_us"),
        )
        out = late if out is None else out.unionByName(late)
    return out


def partition_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and log partition: offsets consumed, record and event counts, time span."""
    out = None
    for feed in FEEDS:
        raw = read_feed(spark, base_dir, feed)
        part = raw.groupBy("partition_no").agg(
            F.count_distinct("log_offset").alias("records"),
            F.count(F.lit(1)).alias("rows"),
            F.min("log_offset").alias("min_offset"),
            F.max("log_offset").alias("max_offset"),
            F.count_distinct("seq").alias("events"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        ).select(
            F.lit(feed).alias("feed"), "partition_no", "records", "rows", "min_offset", "max_offset",
            (F.col("max_offset") + 1).alias("next_offset"), "events", "first_ts", "last_ts",
        )
        out = part if out is None else out.unionByName(part)
    return out


# SQL statements of what some of these jobs return, over the feeds registered
# as views under their table names.  Tests run them on DuckDB and compare.

DEDUPE_EVENTS_SQL = """
SELECT * FROM (SELECT DISTINCT ON (seq) 'chat_messages' AS feed, seq, partition_no, log_offset, ts, key, value
               FROM chat_messages ORDER BY seq, partition_no, log_offset)
UNION ALL
SELECT * FROM (SELECT DISTINCT ON (seq) 'block_events' AS feed, seq, partition_no, log_offset, ts, key, value
               FROM block_events ORDER BY seq, partition_no, log_offset)
UNION ALL
SELECT * FROM (SELECT DISTINCT ON (seq) 'word_events' AS feed, seq, partition_no, log_offset, ts, key, value
               FROM word_events ORDER BY seq, partition_no, log_offset)
"""

DUPLICATE_REPORT_SQL = """
SELECT feed, records, distinct_records, events,
       records - distinct_records AS rereads, distinct_records - events AS retries
FROM (
SELECT 'chat_messages' AS feed, count(*) AS records,
       count(DISTINCT (partition_no, log_offset)) AS distinct_records, count(DISTINCT seq) AS events
FROM chat_messages
UNION ALL
SELECT 'block_events' AS feed, count(*) AS records,
       count(DISTINCT (partition_no, log_offset)) AS distinct_records, count(DISTINCT seq) AS events
FROM block_events
UNION ALL
SELECT 'word_events' AS feed, count(*) AS records,
       count(DISTINCT (partition_no, log_offset)) AS distinct_records, count(DISTINCT seq) AS events
FROM word_events
)
"""

PARTITION_OFFSETS_SQL = """
SELECT 'chat_messages' AS feed, partition_no, count(DISTINCT log_offset) AS records, count(*) AS rows,
       min(log_offset) AS min_offset, max(log_offset) AS max_offset, max(log_offset) + 1 AS next_offset,
       count(DISTINCT seq) AS events, min(ts) AS first_ts, max(ts) AS last_ts
FROM chat_messages GROUP BY partition_no
UNION ALL
SELECT 'block_events' AS feed, partition_no, count(DISTINCT log_offset) AS records, count(*) AS rows,
       min(log_offset) AS min_offset, max(log_offset) AS max_offset, max(log_offset) + 1 AS next_offset,
       count(DISTINCT seq) AS events, min(ts) AS first_ts, max(ts) AS last_ts
FROM block_events GROUP BY partition_no
UNION ALL
SELECT 'word_events' AS feed, partition_no, count(DISTINCT log_offset) AS records, count(*) AS rows,
       min(log_offset) AS min_offset, max(log_offset) AS max_offset, max(log_offset) + 1 AS next_offset,
       count(DISTINCT seq) AS events, min(ts) AS first_ts, max(ts) AS last_ts
FROM word_events GROUP BY partition_no
"""

LATE_ARRIVALS_SQL = """
SELECT 'chat_messages' AS feed, partition_no, log_offset, seq, ts,
       epoch_us(max_ts) - epoch_us(ts) AS lag_us
FROM (SELECT *,
             max(seq) OVER (PARTITION BY partition_no ORDER BY log_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seq,
             max(ts) OVER (PARTITION BY partition_no ORDER BY log_offset
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_ts
      FROM (SELECT DISTINCT ON (partition_no, log_offset) * FROM chat_messages))
WHERE max_seq > seq
UNION ALL
SELECT 'block_events' AS feed, partition_no, log_offset, seq, ts,
       epoch_us(max_ts) - epoch_us(ts) AS lag_us
FROM (SELECT *,
             max(seq) OVER (PARTITION BY partition_no ORDER BY log_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seq,
             max(ts) OVER (PARTITION BY partition_no ORDER BY log_offset
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_ts
      FROM (SELECT DISTINCT ON (partition_no, log_offset) * FROM block_events))
WHERE max_seq > seq
UNION ALL
SELECT 'word_events' AS feed, partition_no, log_offset, seq, ts,
       epoch_us(max_ts) - epoch_us(ts) AS lag_us
FROM (SELECT *,
             max(seq) OVER (PARTITION BY partition_no ORDER BY log_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seq,
             max(ts) OVER (PARTITION BY partition_no ORDER BY log_offset
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_ts
      FROM (SELECT DISTINCT ON (partition_no, log_offset) * FROM word_events))
WHERE max_seq > seq
"""
