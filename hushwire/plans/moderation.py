"""Moderation jobs over the three feeds.

:class:`Feeds` wires the building blocks over one data folder and hands out
the shared intermediate DataFrames (decoded events, rule tables); the
functions below are the jobs.  Every job is one lazy DataFrame plan: Spark
reads only the columns each job needs and pushes filters into the scans.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hushwire.functions.jsonrec import encode_flat_record
from hushwire.functions.text import repair_utf8
from hushwire.operators import blocking, masking, records, rules
from hushwire.session import ensure_checkpoint_dir
from hushwire.sources import console, kafka
from hushwire.sources import feeds as fd

DELIVERED = "delivered"
BLOCKED = "blocked"
MALFORMED = "malformed"
REJECTED = "rejected"

OUTPUT_COLUMNS = ["seq", "key", "sender", "recipient", "text"]


@dataclass
class Feeds:
    """Lazily built views of the three feeds of one data folder."""

    spark: SparkSession
    base_dir: str
    mask_strategy: str = "auto"
    _memo: dict = field(default_factory=dict)
    #: Columns that tell where a record was read, kept in a run's outcomes.
    place: ClassVar[tuple[str, ...]] = ()

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    # raw events
    def scanned(self, feed: str) -> DataFrame:
        return self._get(("scan", feed), lambda: fd.scan_feed(
            self.spark, self.base_dir, feed, spread=feed == fd.MESSAGES))

    # messages
    def judged_messages(self) -> DataFrame:
        return self._get("jm", lambda: records.judge_messages(self.scanned(fd.MESSAGES), *self.place))

    def messages(self) -> DataFrame:
        return self._get("m", lambda: records.accepted(self.judged_messages()))

    # blocks
    def judged_blocks(self) -> DataFrame:
        return self._get("jb", lambda: records.judge_blocks(self.scanned(fd.BLOCKS), *self.place))

    def blocks(self) -> DataFrame:
        return self._get("b", lambda: records.accepted(self.judged_blocks()))

    def edges(self) -> DataFrame:
        return self._get("e", lambda: rules.block_edges(self.blocks()))

    # words
    def words(self) -> DataFrame:
        return self._get("w", lambda: rules.normalize_words(self.scanned(fd.WORDS)))

    def terms(self) -> DataFrame:
        return self._get("t", lambda: rules.dictionary(self.words()))


def judge(f: Feeds, as_of: bool = True, scoped: bool = False, count_hits: bool = False) -> DataFrame:
    """Accepted messages with ``blocked`` and, for unblocked ones, ``masked_text``.

    Blocked messages skip masking.  With ``scoped``, rules only reach messages
    of their own log partition.
    """
    if scoped:
        edges = f.blocks().groupBy("partition_no", "blocker", "blocked").agg(F.min("seq").alias("since"))
        terms = f.words().groupBy("partition_no", "word").agg(F.min("seq").alias("since"))
    else:
        edges, terms = f.edges(), f.terms()
    return judge_frames(f.messages(), edges, terms, as_of=as_of, scoped=scoped, count_hits=count_hits,
                        mask_strategy=f.mask_strategy)


def judge_frames(messages: DataFrame, edges: DataFrame, terms: DataFrame, as_of: bool = True,
                 scoped: bool = False, count_hits: bool = False, mask_strategy: str = "auto", **masks) -> DataFrame:
    """:func:`judge` over given accepted messages, edges (blocker, blocked, since) and terms (word, since).

    With ``scoped`` both rule tables carry ``partition_no``.  ``masks`` go to
    :func:`hushwire.operators.masking.mask_texts`.
    """
    marked = blocking.mark_blocked(messages, edges, as_of=as_of, scoped=scoped)
    if not as_of:
        terms = terms.withColumn("since", F.lit(None).cast("bigint"))
    rows = marked.withColumn("_to_mask", F.when(~F.col("blocked"), F.col("text")))
    return masking.mask_texts(rows, terms, text="_to_mask", seq="seq", out="masked_text",
                              strategy=mask_strategy, count_hits=count_hits,
                              scope="partition_no" if scoped else None, **masks).drop("_to_mask")


def judge_events(f: Feeds, as_of: bool = True) -> DataFrame:
    """Every message event in one pass: malformed ones keep their ``reason`` and go through unblocked, without text."""
    return judge_frames(f.judged_messages(), f.edges(), f.terms(), as_of=as_of, mask_strategy=f.mask_strategy)


def outcomes(f: Feeds, as_of: bool = True) -> DataFrame:
    """What a run writes: feed, seq, key, value, reason and ``outcome``.

    ``delivered`` rows hold a compact JSON record with the masked text;
    ``rejected`` ones a malformed message or block event as read, and why.
    """
    passed = judge_events(f, as_of).filter(~F.col("blocked"))
    record = encode_flat_record([("from", F.col("sender")), ("to", F.col("recipient")), ("text", F.col("masked_text"))])
    value = F.when(F.col("reason").isNull(), record).otherwise(F.col("value"))
    rows = passed.select(F.lit(fd.MESSAGES).alias("feed"), "seq", "key", value.alias("value"), "reason", *f.place)
    return rows.unionByName(records.rejects(f.judged_blocks(), fd.BLOCKS, *f.place)).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit(DELIVERED)).otherwise(F.lit(REJECTED)))


def stored_outcomes(f: Feeds, path: str, as_of: bool = True) -> DataFrame:
    """Write :func:`outcomes` to the new folder ``path``; returns the delivered ones read back from it."""
    rows = outcomes(f, as_of)
    rows.write.partitionBy("outcome").parquet(path)
    return f.spark.read.schema(rows.schema).parquet(path).filter(F.col("outcome") == DELIVERED)


def write_outcomes(f: Feeds, path: str, as_of: bool = True) -> DataFrame:
    """:func:`stored_outcomes` with the fields of each message's record."""
    record = F.from_json("value", "`from` string, `to` string, `text` string")
    return stored_outcomes(f, path, as_of).select("seq", "key", record.alias("r")).select(
        "seq", "key", F.col("r.from").alias("sender"), F.col("r.to").alias("recipient"), "r.text")


def moderate(f: Feeds, done: DataFrame | None = None) -> DataFrame:
    """Delivered messages judged as of their seq: seq, key, sender, recipient, masked text.

    Messages whose ``seq`` is in ``done`` are left out before they are decoded.
    """
    if done is None:
        messages = f.messages()
    else:
        messages = records.decode_messages(f.scanned(fd.MESSAGES).join(done, "seq", "left_anti"))
    j = judge_frames(messages, f.edges(), f.terms(), mask_strategy=f.mask_strategy)
    return j.filter(~F.col("blocked")).select("seq", "key", "sender", "recipient",
                                              F.col("masked_text").alias("text"))


def moderate_snapshot(f: Feeds) -> DataFrame:
    """Delivered messages when every accepted rule applies to every message."""
    j = judge(f, as_of=False)
    return j.filter(~F.col("blocked")).select("seq", "key", "sender", "recipient",
                                              F.col("masked_text").alias("text"))


def moderate_scoped(f: Feeds) -> DataFrame:
    """Delivered messages when rules only reach messages of their own log partition."""
    j = judge(f, as_of=True, scoped=True)
    return j.filter(~F.col("blocked")).select("seq", "partition_no", "key", "sender", "recipient",
                                              F.col("masked_text").alias("text"))


def message_audit(f: Feeds) -> DataFrame:
    """One row per message event: seq, ts, key, status, masked, sender, recipient."""
    status = (F.when(F.col("reason").isNotNull(), F.lit(MALFORMED))
              .when(F.col("blocked"), F.lit(BLOCKED)).otherwise(F.lit(DELIVERED)))
    masked = F.when(status == DELIVERED, ~F.col("masked_text").eqNullSafe(F.col("text")))
    return judge_events(f).select("seq", "ts", "key", status.alias("status"), masked.alias("masked"),
                                  "sender", "recipient")


def keep_delivered(audit: DataFrame) -> DataFrame:
    return (audit.filter(F.col("status") == DELIVERED)
            .select("seq", "ts", "key", "sender", "recipient", "masked"))


def sink_records(delivered: DataFrame) -> DataFrame:
    """Output records: input key plus compact JSON of from, to and the masked text."""
    return records.encode_messages(delivered)


def rewrite_text(f: Feeds) -> DataFrame:
    """Every accepted message masked by the terms in force at its seq; blocks ignored."""
    return masking.mask_texts(f.messages(), f.terms(), text="text", seq="seq",
                              strategy=f.mask_strategy).select(*OUTPUT_COLUMNS)


def mask_dictionary(f: Feeds) -> DataFrame:
    """Every accepted message masked by the whole dictionary."""
    terms = f.terms().withColumn("since", F.lit(None).cast("bigint"))
    return masking.mask_texts(f.messages(), terms, text="text", seq="seq",
                              strategy=f.mask_strategy).select("seq", "text")


def term_hits(f: Feeds) -> DataFrame:
    """Per dictionary term: delivered messages it masked and matches it replaced."""
    j = judge(f, as_of=True, count_hits=True).filter(~F.col("blocked"))
    # explode_outer: plain explode lets the optimizer push a non-empty test of
    # `hits` below the fold, which would then run twice per row
    steps = j.select(F.explode_outer("hits").alias("h")).select("h.word", "h.n").filter(F.col("n") > 0)
    agg = steps.groupBy("word").agg(F.count(F.lit(1)).alias("messages"), F.sum("n").alias("replacements"))
    return (f.terms().select("word").join(agg, "word", "left")
            .select("word", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
                    F.coalesce("replacements", F.lit(0)).cast("bigint").alias("replacements")))


def _delivered_hits(f: Feeds) -> DataFrame:
    """Delivered messages with per-term match counts, one row per (message, term that matched)."""
    j = judge(f, as_of=True, count_hits=True).filter(~F.col("blocked"))
    # explode_outer: see term_hits
    return (j.select("seq", "key", "sender", F.explode_outer("hits").alias("h"))
            .select("seq", "key", "sender", "h.word", "h.n").filter(F.col("n") > 0))


def room_term_hits(f: Feeds) -> DataFrame:
    """Per room key and term: delivered messages the term masked and matches it replaced.

    Only (room, term) pairs with at least one hit appear, so the output grows
    with the hits, never with rooms times terms.  The aggregation combines
    map-side, so a hot room arrives at its reducer pre-counted.
    """
    return (_delivered_hits(f).groupBy("key", "word")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("n").cast("bigint").alias("replacements")))


_OFFENDER_ROWS = "array<struct<word:string,msg:int,masked:int,repl:bigint>>"


def repeat_offenders(f: Feeds) -> DataFrame:
    """Senders whose delivered messages needed masking, ranked by how many did.

    One row per sender with at least one masked delivery: delivered messages,
    masked ones, replacements, distinct terms hit, and ``rank`` (1 + the number
    of senders with more masked messages).  One pass over the masking: every
    message emits a summary row (word null) plus one row per term it hit; a
    first aggregation per (sender, word) makes words distinct, a second per
    sender adds them up.  Both combine map-side, so a hot sender stays cheap.
    """
    j = judge(f, as_of=True, count_hits=True).filter(~F.col("blocked") & F.col("sender").isNotNull())
    hit = F.filter("hits", lambda h: h["n"] > 0)
    summary = F.struct(F.lit(None).cast("string").alias("word"), F.lit(1).alias("msg"),
                       F.when(F.size(hit) > 0, 1).otherwise(0).alias("masked"),
                       F.aggregate(hit, F.lit(0).cast("bigint"), lambda a, h: a + h["n"]).alias("repl"))
    per_term = F.transform(hit, lambda h: F.struct(h["word"].alias("word"), F.lit(0).alias("msg"),
                                                   F.lit(0).alias("masked"), F.lit(0).cast("bigint").alias("repl")))
    rows = j.select("sender", F.explode_outer(F.concat(F.array(summary), F.coalesce(
        per_term, F.array().cast(_OFFENDER_ROWS)))).alias("r")).select("sender", "r.*")
    by_word = rows.groupBy("sender", "word").agg(F.sum("msg").alias("msg"), F.sum("masked").alias("masked"),
                                                 F.sum("repl").alias("repl"))
    per = (by_word.groupBy("sender").agg(
        F.sum("msg").cast("bigint").alias("messages"), F.sum("masked").cast("bigint").alias("masked_messages"),
        F.sum("repl").cast("bigint").alias("replacements"), F.count("word").alias("distinct_terms"))
        .filter(F.col("masked_messages") > 0))
    # The rank joins the table with its own histogram; written out once, the
    # masking behind it runs once instead of once per side of that join.
    ensure_checkpoint_dir(f.spark)
    per = per.checkpoint()
    return per.join(_rank_by_count(per, "masked_messages"), "masked_messages").select(
        "rank", "sender", "messages", "masked_messages", "replacements", "distinct_terms")


def _rank_by_count(df: DataFrame, col: str) -> DataFrame:
    """Competition rank (1 + rows with a larger value) for each distinct value of a count column.

    Works on the histogram of the counts: n rows whose counts sum to N have
    fewer than sqrt(2N) distinct counts, so the one ordered window here runs
    over a few thousand rows even at a trillion messages.
    """
    hist = df.groupBy(col).agg(F.count(F.lit(1)).alias("_rows"))
    above = F.sum("_rows").over(Window.orderBy(F.col(col).desc()).rowsBetween(Window.unboundedPreceding, -1))
    return hist.select(col, (F.coalesce(above, F.lit(0)) + 1).cast("bigint").alias("rank"))


class ConsoleFeeds(Feeds):
    """The three topics read from console-producer lines instead of log tables.

    ``seq`` is the line id, so repeated identical lines stay separate records.
    """

    def __init__(self, spark: SparkSession, keyed: DataFrame, mask_strategy: str = "auto"):
        super().__init__(spark, "", mask_strategy)
        self._keyed = keyed

    def scanned(self, feed: str) -> DataFrame:
        return self._get(("scan", feed), lambda: console.topic_records(self._keyed, fd.TOPICS[feed]))


class TopicFeeds(Feeds):
    """The three topics as records of the ``kafka`` source, copies of a record (topic, partition, offset) allowed."""

    place = ("partition_no", "log_offset")

    def __init__(self, spark: SparkSession, topics: DataFrame, mask_strategy: str = "auto"):
        super().__init__(spark, "", mask_strategy)
        self._topics = topics

    def scanned(self, feed: str) -> DataFrame:
        rows = self._topics.filter(F.col("topic") == fd.TOPICS[feed]).dropDuplicates(["partition", "offset"])
        return self._get(("scan", feed), lambda: kafka.feed(rows).withColumn(
            "value", repair_utf8(F.col("value"))))


def moderate_topics(f: TopicFeeds, path: str) -> DataFrame:
    """Judge the messages of a broker's topics; returns the records to publish, with the place of each one's input.

    The new folder ``path`` holds them and the malformed records with the reason.
    """
    return stored_outcomes(f, path).select(
        F.lit(fd.OUTPUT_TOPIC).alias("topic"), "key", "value", F.col("partition_no").alias("source_partition"),
        F.col("log_offset").alias("source_offset"))


class EventFeeds(Feeds):
    """The three feeds from one table of records with a ``feed`` column."""

    def __init__(self, spark: SparkSession, rows: DataFrame, mask_strategy: str = "auto"):
        super().__init__(spark, "", mask_strategy)
        self._rows = rows

    def scanned(self, feed: str) -> DataFrame:
        return self._get(("scan", feed), lambda: fd.scan(
            self._rows.filter(F.col("feed") == feed), spread=feed == fd.MESSAGES))
