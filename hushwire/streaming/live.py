"""Publishing messages the moment they arrive, and correcting them when late rules do.

A message is judged by the rules that have arrived by then.  A rule event with a
smaller ``seq`` than the message may still come: the message is then withdrawn
if that event blocks its sender, or published anew if its masked text changes.

Each micro-batch judges its own messages at every moment at which a rule for them
became known.  Of the earlier messages it reads those days again that a rule new
to it can reach back to, mostly none or the current one.  What is published
depends on the order of arrival alone, not on how it is cut into batches; equal
moments must not be cut apart.  Every write overwrites folders named for the
batch, so a restart neither loses nor repeats a record.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hushwire.functions.jsonrec import encode_flat_record
from hushwire.operators import blocking, masking, records, rules
from hushwire.plans import rule_effects as effects
from hushwire.sources import feeds as fd
from hushwire.sources import kafka
from hushwire.streaming import state
from hushwire.streaming.moderation import ALWAYS, EDGE, NEVER, REJECT_SCHEMA, TERM, scanned

RECORD_SCHEMA = "feed STRING, " + fd.FEED_SCHEMA + ", arrived_at TIMESTAMP"
MESSAGE_SCHEMA = ("seq BIGINT, partition_no INT, log_offset BIGINT, ts TIMESTAMP, key STRING, sender STRING, recipient STRING, "
                  "text STRING, arrival_us BIGINT")
PUBLISHED_SCHEMA = ("seq BIGINT, partition_no INT, log_offset BIGINT, published_at TIMESTAMP, action STRING, key STRING, "
                    "sender STRING, recipient STRING, text STRING")
LEDGER_SCHEMA = "arrived_us BIGINT"
PUBLISH, CORRECT, WITHDRAW = "publish", "correct", "withdraw"


def topic_stream(topics: DataFrame) -> DataFrame:
    """Records of the three topics as they arrive, from a stream with the ``kafka`` source's columns.

    A batch's records arrive together, at the time that Spark notes for the
    batch and keeps when it has to be repeated.
    """
    return kafka.tagged(topics).withColumn("arrived_at", F.current_timestamp()).dropDuplicates(["feed", "partition_no", "log_offset"])


def record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records with the times of their arrival, from Parquet files that arrive in a folder; each (feed, seq) once."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).dropDuplicates(["feed", "seq"])


def _ahead(events: DataFrame, rule: list[str]) -> DataFrame:
    """Only those events of a rule that came before all its events of smaller seq: no other one is ever the first known."""
    known = effects.known_rules(events, *rule).select(*rule, F.explode("known").alias("k"))
    return known.select(*rule, "k.seq", "k.arrival_us")


def publications(messages: DataFrame, edges: DataFrame, terms: DataFrame, after_us: int) -> DataFrame:
    """All records published for accepted messages after a moment.

    ``edges`` and ``terms`` hold rule events (seq, arrival_us).  Messages need
    ``arrival_us``.  One pass finds the moments that matter for each message and
    its text at each of them.
    """
    def listed(events: DataFrame, *rule: str) -> DataFrame:
        return events.groupBy(*rule).agg(F.min("seq").alias("since"), F.collect_list(F.struct("seq", "arrival_us")).alias("known"))

    marked = blocking.mark_blocked(messages, listed(edges, "blocker", "blocked").withColumnRenamed("known", "edge_known"),
                                   carry=("edge_known",))
    arrival = F.col("arrival_us")
    passed = marked.withColumn("withdrawn_us", effects.known_from(F.col("edge_known"))).filter(
        F.col("withdrawn_us").isNull() | (F.col("withdrawn_us") > arrival)).drop("edge_known", "blocked")
    rows, found = masking.with_candidates(passed, listed(terms, "word"), "text", lambda d: d["since"] <= F.col("seq"), fields=("known",))
    # the terms of each row with the moment from which they are known, in masking order
    rows = rows.withColumn("terms", F.transform(found, lambda d: F.struct(
        d["word"].alias("word"), d["first"].alias("first"), d["pattern"].alias("pattern"), d["literal"].alias("literal"),
        F.greatest(effects.known_from(d["known"]), arrival).alias("from_us")))).drop(*masking.CANDIDATE_COLUMNS)
    changes = F.array_union(F.array(arrival), F.transform("terms", lambda d: d["from_us"]))
    moments = F.array_sort(F.filter(F.coalesce(changes, F.array(arrival)), lambda t: F.col("withdrawn_us").isNull() | (t < F.col("withdrawn_us"))))
    texts = F.transform(moments, lambda t: F.struct(t.alias("at_us"), masking.fold(
        F.col("text"), F.filter("terms", lambda d: d["from_us"] <= t)).alias("text")))
    rows = rows.withColumn("texts", texts)

    def differs(x: Column, i: Column) -> Column:
        return (i == 0) | ~x["text"].eqNullSafe(F.get("texts", i - 1)["text"])

    steps = F.transform(F.filter("texts", differs), lambda x: F.struct(x["at_us"].alias("at_us"), F.when(
        x["at_us"] == arrival, F.lit(PUBLISH)).otherwise(F.lit(CORRECT)).alias("action"), x["text"].alias("text")))
    last = F.struct(F.col("withdrawn_us").alias("at_us"), F.lit(WITHDRAW).alias("action"), F.lit(None).cast("string").alias("text"))
    steps = F.when(F.col("withdrawn_us").isNull(), steps).otherwise(F.array_append(steps, last))
    # explode_outer: a plain explode would let the optimizer run the masking twice
    return rows.select("seq", "partition_no", "log_offset", "key", "sender", "recipient", F.explode_outer(steps).alias("s")).filter(
        F.col("s.at_us") > after_us).select("seq", "partition_no", "log_offset", F.timestamp_micros("s.at_us").alias("published_at"),
                                            "s.action", "key", "sender", "recipient", "s.text")


@dataclass
class LiveModeration:
    """The batch function of the live stream, bound to its state folder."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        def table(name: str, rule: dict[str, str]) -> state.RuleTable:
            return state.RuleTable(self.spark, self.root, name, rule, values="seq BIGINT, arrival_us BIGINT", merged=_ahead)

        self.edges, self.terms = table("edge_events", EDGE), table("term_events", TERM)
        self.messages = state.Backlog(self.spark, self.root, MESSAGE_SCHEMA, "messages")
        self.ledger = state.Ledger(self.spark, self.root, LEDGER_SCHEMA)

    def _new_rules(self, table: state.RuleTable, events: DataFrame, batch_id: int) -> int | None:
        """Store a batch's rule events; returns the time of the earliest that tells something new."""
        rule = list(table.rule)
        known = table.read(batch_id - 1).groupBy(*rule).agg(F.min("seq").alias("since"))
        table.add(_ahead(events, rule), batch_id)
        news = events.join(known, rule, "left").filter("since is null or seq < since")
        return news.agg(F.min(F.unix_micros("ts"))).first()[0]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("arrival_us", F.unix_micros("arrived_at")).persist()
        newest = batch.agg(F.max("arrival_us")).first()[0]
        if newest is None:
            batch.unpersist()
            return
        before = (self.ledger.last(below=batch_id)[1] or {"arrived_us": NEVER})["arrived_us"]
        judged_b = records.judge_blocks(scanned(batch, fd.BLOCKS, "arrival_us"), "arrival_us")
        words = rules.normalize_words(scanned(batch, fd.WORDS, "arrival_us"), "arrival_us")
        reach = [self._new_rules(self.edges, records.accepted(judged_b), batch_id), self._new_rules(self.terms, words, batch_id)]
        judged_m = records.judge_messages(scanned(batch, fd.MESSAGES, "arrival_us"), "log_offset", "arrival_us")
        state.write_batch(records.rejects(judged_m, fd.MESSAGES).unionByName(records.rejects(judged_b, fd.BLOCKS)),
                          self.root, "rejects", batch_id)
        new = records.accepted(judged_m).select([c.split()[0] for c in MESSAGE_SCHEMA.split(", ")]).persist()
        self.messages.add(new.withColumn("due_us", F.unix_micros("ts")), batch_id)

        # all messages of this batch, and earlier ones that its rules reach back to
        since = [x for x in reach if x is not None]
        rows = new.unionByName(self.messages.due(min(since), ALWAYS, before_batch=batch_id).drop("due_us")) if since else new
        out = publications(rows, self.edges.read(batch_id), self.terms.read(batch_id), before)
        state.write_batch(out, self.root, "published", batch_id)
        self.ledger.note(batch_id, {"arrived_us": max(before, newest)})
        new.unpersist()
        batch.unpersist()


def _writer(spark: SparkSession, stream: DataFrame, root: str):
    return stream.writeStream.foreachBatch(LiveModeration(spark, root)).option("checkpointLocation", os.path.join(root, "checkpoint"))


def start(spark: SparkSession, stream: DataFrame, root: str, every: str = "10 seconds") -> StreamingQuery:
    """Moderate :func:`topic_stream` or :func:`record_stream` without end."""
    with state.state_on_disk(spark):
        return _writer(spark, stream, root).trigger(processingTime=every).start()


def run(spark: SparkSession, stream: DataFrame, root: str) -> None:
    """Moderate what the stream has to read now, resuming from ``root``'s checkpoint."""
    with state.state_on_disk(spark):
        query = _writer(spark, stream, root).trigger(availableNow=True).start()
    query.awaitTermination()


def published(spark: SparkSession, root: str) -> DataFrame:
    """Everything published so far: seq, published_at, action, key, sender, recipient, text."""
    return state.Ledger(spark, root, LEDGER_SCHEMA).shown("published", PUBLISHED_SCHEMA).drop("partition_no", "log_offset")


def published_records(spark: SparkSession, root: str) -> DataFrame:
    """The same as records of the output topic, with the place of each one's input; withdrawn messages have no value.

    Consumers tell by ``action`` and that place which record to correct or take back.
    """
    value = encode_flat_record([("from", F.col("sender")), ("to", F.col("recipient")), ("text", F.col("text"))])
    return state.Ledger(spark, root, LEDGER_SCHEMA).shown("published", PUBLISHED_SCHEMA).select(
        F.lit(fd.OUTPUT_TOPIC).alias("topic"), "key", F.when(F.col("action") != WITHDRAW, value).alias("value"), "action",
        F.col("partition_no").alias("source_partition"), F.col("log_offset").alias("source_offset"), "published_at")


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    return state.Ledger(spark, root, LEDGER_SCHEMA).shown("rejects", REJECT_SCHEMA)
