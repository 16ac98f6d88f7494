"""Messages published at once and corrected later, against plain Python that follows every arrival."""

import time
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hushwire import jobs
from hushwire.sources import feeds as fd
from hushwire.streaming import live
from tests.test_rule_effects import Timed


def followed(m: Timed) -> set[tuple]:
    """Every record that a moderator publishes who judges anew at each moment."""
    out = set()
    events = [(s, m.arrival(s, t)) for s, t, _ in m.block_rows + m.word_rows]
    for seq, msg in m.messages.items():
        at = m.arrival(seq, msg["ts"])
        last = None
        for moment in sorted({at} | {a for s, a in events if s <= seq and a > at}):
            verdict = m.judge(msg, lambda s, t: s <= seq and m.arrival(s, t) <= moment)
            if verdict != last and (last or verdict[0] == "delivered"):
                action = "publish" if last is None else "withdraw" if verdict[0] == "blocked" else "correct"
                out.add((seq, moment.replace(tzinfo=None), action, msg["key"], msg["sender"], msg["recipient"], verdict[1]))
            last = verdict
            if verdict[0] == "blocked":
                break
    return out


def arriving(spark, base) -> DataFrame:
    receipts = fd.read_table(spark, base, fd.ARRIVALS)
    return reduce(DataFrame.unionByName, [
        fd.with_arrival(fd.read_feed(spark, base, feed), receipts).withColumn("feed", F.lit(feed)) for feed in fd.FEEDS]).withColumn(
            "arrived_at", F.timestamp_micros("arrival_us"))


@pytest.mark.parametrize("folder, parts", [("sf0001", 1), ("odd_dir", 4)])
def test_live_moderation(spark, request, folder, parts, scratch):
    base = request.getfixturevalue(folder)
    rows = arriving(spark, base)
    cuts = [-1e18, *rows.approxQuantile("arrival_us", [i / parts for i in range(parts)], 0.001)[1:], 1e18]
    for low, high in zip(cuts, cuts[1:]):
        part = rows.filter((F.col("arrival_us") > low) & (F.col("arrival_us") <= high)).drop("arrival_us")
        part.write.mode("append").parquet(f"{scratch}/in")
        got = jobs.moderate_live(spark, live.record_stream(spark, f"{scratch}/in"), f"{scratch}/state").collect()
    want = followed(Timed(base))
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert {r.action for r in got} > {"publish"}
    final = {}
    for r in sorted(got, key=lambda r: r.published_at):
        final[r.seq] = r
    assert {(r.seq, r.text) for r in final.values() if r.action != "withdraw"} == {(r.seq, r.text) for r in jobs.moderate(spark, base).collect()}


def test_corrections_of_one_message(spark):
    """Made-up rules: a late term, one that comes with the message, a later seq, a late block, and a term after it."""
    messages = spark.createDataFrame(
        [(10, 0, 0, None, "k", "a", "b", "one two six", 100), (11, 0, 1, None, None, None, "b", None, 100), (12, 0, 2, None, "k", "a", "c", "two", 90)],
        live.MESSAGE_SCHEMA)
    edges = spark.createDataFrame([("b", "a", 3, 300), ("b", "a", 2, 400), ("b", "a", 11, 50), ("c", "a", 12, 90)],
                                  "blocker string, blocked string, seq long, arrival_us long")
    terms = spark.createDataFrame([("one", 9, 200), ("two", 1, 100), ("six", 10, 350), ("six", 11, 20)], "word string, seq long, arrival_us long")
    rows = live.publications(messages, edges, terms, -1).select("seq", F.unix_micros("published_at"), "action", "text").collect()
    want = [(10, 100, "publish", "one *** six"), (10, 200, "correct", "*** *** six"), (10, 300, "withdraw", None), (11, 100, "publish", None)]
    assert sorted(map(tuple, rows)) == want
    later = live.publications(messages, edges, terms, 100).select("seq", "action").collect()
    assert sorted(map(tuple, later)) == [(10, "correct"), (10, "withdraw")]


TOPIC_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def topic_files(spark, base, path, files):
    """The feeds as files with the columns of the kafka source, all records of the same millisecond."""
    rows = reduce(DataFrame.unionByName, [fd.read_feed(spark, base, feed).select(
        F.col("key").cast("binary").alias("key"), "value", F.lit(topic).alias("topic"), F.col("partition_no").alias("partition"),
        F.col("log_offset").alias("offset"), F.lit("2026-03-02").cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"))
        for feed, topic in fd.TOPICS.items()])
    rows.repartition(files).write.mode("append").parquet(path)
    return spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(path)


def wait_for(rows, enough, query, seconds=120):
    end = time.time() + seconds
    while time.time() < end and query.isActive:
        if enough(rows().count()):
            return True
        time.sleep(1)
    return False


def test_topics_are_judged_while_the_query_runs(spark, sf0001, scratch):
    """Records that share a timestamp stay apart, and messages go out before the stream stops."""
    stream = topic_files(spark, sf0001, f"{scratch}/in", 2)
    records = fd.read_feed(spark, sf0001, fd.MESSAGES).select("partition_no", "log_offset").distinct().count()
    query = live.start(spark, live.topic_stream(stream), f"{scratch}/live", every="1 second")
    try:
        assert wait_for(lambda: live.published(spark, f"{scratch}/live"), lambda n: n > 0.4 * records, query)
        topic_files(spark, sf0001, f"{scratch}/in", 1)  # the same records again: nothing new is published
        query.processAllAvailable()
    finally:
        query.stop()
    out = live.published_records(spark, f"{scratch}/live").filter("action = 'publish'")
    places = [tuple(r) for r in out.select("source_partition", "source_offset").collect()]
    assert len(places) == len(set(places)) > 0.7 * records
    assert out.filter("topic <> 'filtered_messages' or value is null").count() == 0


def rows_median(spark, base):
    return arriving(spark, base).approxQuantile("arrival_us", [0.5], 0.001)[0]
