"""Decoding message and block events, quarantining the malformed ones, encoding.

Input of every function here is a scanned feed (:func:`hushwire.sources.feeds.scan`):
one row per event with the payload as a repaired UTF-8 string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hushwire.functions.jsonrec import decode_flat_records, encode_flat_record

EVENT = ["seq", "partition_no", "ts", "key", "value"]
MESSAGE_FIELDS = ["from", "to", "text"]
MESSAGE_REQUIRED = ["to"]
BLOCK_FIELDS = ["blockingUser", "blockedUser"]
BLOCK_REQUIRED = ["blockingUser", "blockedUser"]


def judge_messages(scanned: DataFrame, *keep: str) -> DataFrame:
    """Every message event with ``reason`` (null when accepted) and its decoded fields.

    Keeps seq, partition_no, ts, key, value and ``keep``; adds sender, recipient, text.
    """
    df = scanned.select(*dict.fromkeys([*EVENT, *keep]))
    df = decode_flat_records(df, "value", MESSAGE_FIELDS, MESSAGE_REQUIRED)
    return df.withColumnsRenamed({"from": "sender", "to": "recipient"})


def judge_blocks(scanned: DataFrame, *keep: str) -> DataFrame:
    """Every block event with ``reason`` (null when accepted), blocker and blocked."""
    df = scanned.select(*dict.fromkeys([*EVENT, *keep]))
    df = decode_flat_records(df, "value", BLOCK_FIELDS, BLOCK_REQUIRED)
    return df.withColumnsRenamed({"blockingUser": "blocker", "blockedUser": "blocked"})


def accepted(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("reason").isNull()).drop("reason", "value")


def decode_messages(scanned: DataFrame) -> DataFrame:
    """Accepted message events: seq, partition_no, ts, key, sender, recipient, text."""
    return accepted(judge_messages(scanned))


def decode_blocks(scanned: DataFrame) -> DataFrame:
    """Accepted block events: seq, partition_no, ts, key, blocker, blocked (ids kept whole)."""
    return accepted(judge_blocks(scanned))


def rejects(judged: DataFrame, feed: str, *keep: str) -> DataFrame:
    """Quarantine rows: feed, seq, key, value (decoded string), reason and the columns ``keep``."""
    return (judged.filter(F.col("reason").isNotNull())
            .select(F.lit(feed).alias("feed"), "seq", "key", "value", "reason", *keep))


def strict_report(judged: DataFrame, feed: str) -> DataFrame:
    """One row: feed, events, malformed count and the smallest malformed seq."""
    bad = F.col("reason").isNotNull()
    return judged.agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(bad, 1)).alias("malformed"),
        F.min(F.when(bad, F.col("seq"))).alias("first_malformed_seq"),
    ).select(F.lit(feed).alias("feed"), "events", "malformed", "first_malformed_seq")


class MalformedRecordError(ValueError):
    """Raised by a strict load when a feed holds an undecodable record; ``report`` has the counts of each feed."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def check_strict(report: DataFrame) -> None:
    """Raise naming the first malformed record of each offending feed."""
    bad = [r for r in report.collect() if r["malformed"]]
    if bad:
        detail = "; ".join(f"{r['feed']}: {r['malformed']} malformed, first at seq {r['first_malformed_seq']}"
                           for r in bad)
        raise MalformedRecordError(f"strict load refused: {detail}", report)


def encode_messages(messages: DataFrame) -> DataFrame:
    """seq, key and a compact JSON value with from, to, text in that order."""
    value = encode_flat_record([("from", F.col("sender")), ("to", F.col("recipient")), ("text", F.col("text"))])
    return messages.select("seq", "key", value.alias("value"))


def encode_blocks(blocks: DataFrame) -> DataFrame:
    """seq, key and a compact JSON value with blockingUser then blockedUser."""
    value = encode_flat_record([("blockingUser", F.col("blocker")), ("blockedUser", F.col("blocked"))])
    return blocks.select("seq", "key", value.alias("value"))
