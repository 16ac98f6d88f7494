"""Reports over moderation results and rule tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hushwire.functions.text import WORD_RUN, normalize_id
from hushwire.operators import windows
from hushwire.operators.blocking import mark_blocked
from hushwire.plans.moderation import BLOCKED, DELIVERED, MALFORMED

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000


def utc_day(ts: str = "ts"):
    """Calendar day of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(DAY_US)).cast("int"))


def utc_hour(ts: str = "ts"):
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / F.lit(HOUR_US)) * F.lit(HOUR_US))


def _outcome_counts():
    st = F.col("status")
    return [
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(st == DELIVERED, 1)).alias("delivered"),
        F.count(F.when(st == BLOCKED, 1)).alias("blocked"),
        F.count(F.when(st == MALFORMED, 1)).alias("malformed"),
        F.count(F.when((st == DELIVERED) & F.col("masked"), 1)).alias("masked"),
    ]


def daily_moderation_stats(audit: DataFrame) -> DataFrame:
    accepted_sender = F.when(F.col("status") != MALFORMED, F.col("sender"))
    return (audit.withColumn("day", utc_day()).groupBy("day")
            .agg(*_outcome_counts(), F.count_distinct(accepted_sender).alias("senders")))


def room_moderation_stats(audit: DataFrame) -> DataFrame:
    return (audit.groupBy("key").agg(*_outcome_counts())
            .withColumn("share_delivered", F.col("delivered").cast("double") / F.col("messages")))


def hourly_counts(audit: DataFrame) -> DataFrame:
    return audit.withColumn("window_start", utc_hour()).groupBy("window_start").agg(*_outcome_counts())


def room_top_senders(delivered: DataFrame, k: int = 5) -> DataFrame:
    counts = (delivered.filter(F.col("key").isNotNull() & F.col("sender").isNotNull())
              .groupBy("key", "sender").agg(F.count(F.lit(1)).alias("messages")))
    ranked = windows.top_k_per_group(counts, ["key"], [F.col("messages").desc(), F.col("sender").asc()],
                                     k, tie_key="sender")
    return ranked.select("key", "rank", "sender", "messages")


def top_blocked_users(edges: DataFrame, k: int = 100) -> DataFrame:
    per = (edges.filter(F.col("blocker") != F.col("blocked")).groupBy("blocked")
           .agg(F.count(F.lit(1)).alias("blockers")))
    return windows.global_top_k(per, [F.col("blockers").desc(), F.col("blocked").asc()], k).select(
        "rank", "blocked", "blockers")


def block_surges(edges: DataFrame, limit: int = 3) -> DataFrame:
    """Edges that bring the people who first blocked the same user within 24 hours to ``limit`` or more."""
    rows = edges.filter(F.col("blocker") != F.col("blocked")).select("since", F.col("first_ts").alias("ts"), "blocked")
    counted = windows.sliding_count(rows, "blocked", "ts", 24 * HOUR_US, 24 * HOUR_US, out="blockers")
    return counted.filter(F.col("blockers") >= limit).select("since", "ts", "blocked", "blockers")


def top_blockers(edges: DataFrame, k: int = 100) -> DataFrame:
    per = (edges.filter(F.col("blocker") != F.col("blocked")).groupBy("blocker")
           .agg(F.count(F.lit(1)).alias("n_blocked"), F.sum("events").cast("bigint").alias("events")))
    return windows.global_top_k(per, [F.col("n_blocked").desc(), F.col("blocker").asc()], k).select(
        "rank", "blocker", "n_blocked", "events")


def mutual_blocks(edges: DataFrame) -> DataFrame:
    e = edges.filter(F.col("blocker") != F.col("blocked")).select("blocker", "blocked", "since")
    a, b = e.alias("a"), e.alias("b")
    pairs = a.join(b, (F.col("a.blocker") == F.col("b.blocked")) & (F.col("a.blocked") == F.col("b.blocker")))
    return (pairs.filter(F.col("a.blocker") < F.col("a.blocked"))
            .select(F.col("a.blocker").alias("user_a"), F.col("a.blocked").alias("user_b"),
                    F.greatest("a.since", "b.since").alias("since")))


def sender_block_rate(audit: DataFrame) -> DataFrame:
    rows = audit.filter(F.col("status").isin(DELIVERED, BLOCKED) & F.col("sender").isNotNull())
    is_blocked = F.col("status") == BLOCKED
    return (rows.groupBy("sender").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(is_blocked, 1)).alias("blocked"),
        F.count_distinct(F.when(is_blocked, F.col("recipient"))).alias("recipients_blocking"))
        .select("sender", "messages", "blocked", (F.col("blocked") / F.col("messages")).alias("rate"),
                "recipients_blocking"))


def edge_block_hits(messages: DataFrame, edges: DataFrame) -> DataFrame:
    """Per edge, the accepted messages it stops (recipient = blocker, sender = blocked, seq >= since).

    These are the messages that the block check marks.  They are counted where
    they were joined, so only partial counts of a busy pair meet again.
    """
    stopped = mark_blocked(messages.select("seq", "recipient", "sender"), edges).filter("blocked")
    hits = stopped.groupBy(F.col("recipient").alias("blocker"), F.col("sender").alias("blocked")).agg(
        F.count(F.lit(1)).alias("stopped"), F.max("seq").alias("last_stopped_seq"))
    return (edges.select("blocker", "blocked", "since").join(hits, ["blocker", "blocked"], "left")
            .select("blocker", "blocked", "since", F.coalesce("stopped", F.lit(0)).cast("bigint").alias("stopped"),
                    "last_stopped_seq"))


def approx_daily_senders(messages: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct senders per (day, room) and per day, one grouping-sets pass."""
    rows = messages.filter(F.col("sender").isNotNull()).withColumn("day", utc_day())
    agg = rows.rollup("day", "key").agg(F.approx_count_distinct("sender", rsd).alias("senders"),
                                        F.grouping("key").alias("_gk"), F.grouping("day").alias("_gd"))
    return (agg.filter(F.col("_gd") == 0)
            .select("day", F.when(F.col("_gk") == 1, F.lit("all")).otherwise(F.lit("room")).alias("scope"),
                    F.when(F.col("_gk") == 0, F.col("key")).alias("key"), "senders"))


def top_tokens(delivered: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Lower-cased word tokens of delivered texts holding at least ``min_share`` of all tokens.

    Counts are exact: a hash aggregation with a map-side combine, so even the
    most frequent token is pre-counted per task before the shuffle.
    """
    # explode_outer keeps the optimizer from pushing a non-empty test of the
    # token array below the masking that produced the text
    toks = delivered.select(F.explode_outer(F.regexp_extract_all(F.coalesce(F.col("text"), F.lit("")),
                                                                 F.lit(WORD_RUN), F.lit(0))).alias("t"))
    toks = toks.filter(F.col("t").isNotNull())
    counts = toks.groupBy(F.lower("t").alias("token")).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count")).scalar()
    return counts.filter(F.col("count") >= total * F.lit(min_share)).select("token", "count")


def message_length_quantiles(delivered: DataFrame, accuracy: int = 100_000) -> DataFrame:
    # Null texts drop out of the aggregates instead of through a filter: a filter on
    # the masked text would be pushed below the masking and evaluate it twice.
    rows = delivered.withColumn("day", utc_day()).withColumn("len", F.length("text"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("day").agg(q.alias("q"), F.max("len").alias("max_len"))
            .filter(F.col("max_len").isNotNull())
            .select("day", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"),
                    F.col("q")[2].cast("bigint").alias("p99"), F.col("max_len").cast("bigint").alias("max_len")))


def blocked_if_normalized(delivered: DataFrame, edges: DataFrame) -> DataFrame:
    """Delivered messages that a block edge in force would stop if ids were trimmed and lower-cased."""
    m = delivered.filter(F.col("sender").isNotNull()).select(
        "seq", "sender", "recipient", normalize_id(F.col("sender")).alias("_ns"),
        normalize_id(F.col("recipient")).alias("_nr"))
    e = edges.select("blocker", "blocked", "since", normalize_id(F.col("blocker")).alias("_nb"),
                     normalize_id(F.col("blocked")).alias("_nd"))
    hit = m.join(e, (F.col("_nr") == F.col("_nb")) & (F.col("_ns") == F.col("_nd")) & (F.col("since") <= F.col("seq")))
    best = hit.groupBy("seq", "sender", "recipient").agg(F.min(F.struct("since", "blocker", "blocked")).alias("b"))
    return best.select("seq", "sender", "recipient", "b.blocker", "b.blocked")


def id_variants(messages: DataFrame, blocks: DataFrame) -> DataFrame:
    ids = (messages.select(F.col("sender").alias("id"))
           .unionByName(messages.select(F.col("recipient").alias("id")))
           .unionByName(blocks.select(F.col("blocker").alias("id")))
           .unionByName(blocks.select(F.col("blocked").alias("id")))
           .filter(F.col("id").isNotNull()))
    per_id = ids.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    per_norm = per_id.groupBy(normalize_id(F.col("id")).alias("norm_id")).agg(
        F.sort_array(F.collect_list("id")).alias("variants"), F.sum("n").cast("bigint").alias("occurrences"))
    return per_norm.filter(F.size("variants") >= 2)


def blocks_after_contact(messages: DataFrame, blocks: DataFrame, window_us: int = HOUR_US) -> DataFrame:
    """Interval join: block events made within an hour after the blocked user wrote to the blocker.

    Messages are keyed by (pair, time bucket of one window); a block event's
    window [ts - window, ts] spans at most two buckets, so each event is joined
    to those two.  A busy pair thereby splits by time instead of meeting every
    one of its messages in one join key, and each message meets an event in
    one bucket only, so counts stay exact.
    """
    m = messages.select(F.col("seq").alias("mseq"), "sender", "recipient", F.unix_micros("ts").alias("mt"))
    m = m.withColumn("_bk", F.floor(F.col("mt") / F.lit(window_us)))
    b = blocks.select(F.col("seq").alias("block_seq"), "blocker", "blocked", F.unix_micros("ts").alias("bt"))
    own = F.floor(F.col("bt") / F.lit(window_us))
    b = b.withColumn("_bk", F.explode(F.array(own - 1, own)))
    hit = b.join(m, (F.col("sender") == F.col("blocked")) & (F.col("recipient") == F.col("blocker"))
                 & (b["_bk"] == m["_bk"])
                 & (F.col("mt") >= F.col("bt") - F.lit(window_us)) & (F.col("mt") <= F.col("bt")))
    return hit.groupBy("block_seq", "blocker", "blocked").agg(F.count(F.lit(1)).alias("messages"),
                                                              F.max("mseq").alias("last_message_seq"))


def message_bursts(messages: DataFrame, limit: int = 20, span_s: int = 60) -> DataFrame:
    rows = messages.filter(F.col("sender").isNotNull()).select("seq", "sender", "ts")
    counted = windows.sliding_count(rows, "sender", "ts", span_s * 1_000_000, HOUR_US)
    return counted.filter(F.col("in_window") > limit).select("seq", "sender", "ts", "in_window")


def sender_sessions(messages: DataFrame, gap_s: int = 1800) -> DataFrame:
    rows = messages.filter(F.col("sender").isNotNull()).select("seq", "sender", "recipient", "ts")
    tagged = windows.sessions(rows, "sender", "ts", gap_s * 1_000_000, HOUR_US)
    return tagged.groupBy("sender", "session_start").agg(
        F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("messages"),
        F.count_distinct("recipient").alias("recipients"))


def block_churn_daily(blocks: DataFrame, edges: DataFrame, k: int = 100) -> DataFrame:
    """Per UTC day: block events, new edges, new mutual pairs, and new edges aimed at the most blocked.

    An edge is new on the day of its first event; a pair becomes mutual on the
    day its second direction is first blocked (self-blocks never pair).  The
    ``k`` most blocked users are those of :func:`top_blocked_users`, a list of
    at most ``k`` rows, so it is broadcast.  All counts meet in one
    aggregation by day over a union of tagged rows.
    """
    z = F.lit(0)
    events = blocks.select(utc_day().alias("day"), F.lit(1).alias("ev"), z.alias("ne"), z.alias("nm"), z.alias("nt"))
    top = F.broadcast(top_blocked_users(edges, k).select(F.col("blocked").alias("_top")))
    new = (edges.join(top, F.col("blocked") == F.col("_top"), "left")
           .select(utc_day("first_ts").alias("day"), z.alias("ev"), F.lit(1).alias("ne"), z.alias("nm"),
                   F.when(F.col("_top").isNotNull(), 1).otherwise(0).alias("nt")))
    e = edges.filter(F.col("blocker") != F.col("blocked")).select("blocker", "blocked", "since", "first_ts")
    a, b = e.alias("a"), e.alias("b")
    pairs = a.join(b, (F.col("a.blocker") == F.col("b.blocked")) & (F.col("a.blocked") == F.col("b.blocker")))
    mutual = (pairs.filter(F.col("a.blocker") < F.col("a.blocked"))
              .select(F.when(F.col("a.since") >= F.col("b.since"), F.col("a.first_ts"))
                      .otherwise(F.col("b.first_ts")).alias("ts"))
              .select(utc_day().alias("day"), z.alias("ev"), z.alias("ne"), F.lit(1).alias("nm"), z.alias("nt")))
    agg = events.unionByName(new).unionByName(mutual).groupBy("day").agg(
        F.sum("ev").cast("bigint").alias("block_events"), F.sum("ne").cast("bigint").alias("new_edges"),
        F.sum("nm").cast("bigint").alias("new_mutual"), F.sum("nt").cast("bigint").alias("new_edges_to_top"))
    return agg.withColumn("top_share", F.when(F.col("new_edges") > 0,
                                              F.col("new_edges_to_top") / F.col("new_edges")))


def contact_block_ratio(messages: DataFrame, edges: DataFrame) -> DataFrame:
    """Per sender: distinct recipients messaged, and how many of them blocked the sender afterwards.

    "Afterwards" means the recipient's block of the sender came into force
    after the sender's first message to that recipient.  Messages collapse
    to one row per (sender, recipient) pair before the join, with a map-side
    combine, so a hot sender reaches the join as one row per contact; the
    edge side is one row per pair by construction.
    """
    pairs = (messages.filter(F.col("sender").isNotNull())
             .groupBy("sender", "recipient").agg(F.min("seq").alias("_first")))
    e = edges.select(F.col("blocker").alias("_blocker"), F.col("blocked").alias("_blocked"), "since")
    hit = pairs.join(e, (F.col("recipient") == F.col("_blocker")) & (F.col("sender") == F.col("_blocked")), "left")
    after = F.col("since") > F.col("_first")
    return (hit.groupBy("sender").agg(F.count(F.lit(1)).alias("recipients"),
                                      F.count(F.when(after, 1)).alias("blocked_after"))
            .withColumn("block_ratio", F.col("blocked_after") / F.col("recipients")))
