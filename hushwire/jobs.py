"""Every job of the library as a function of (spark, data folder).

Each function reads the tables it needs from ``base_dir`` (one Parquet table
per feed: ``chat_messages``, ``block_events``, ``word_events``,
``console_lines``) and returns the job's result as a lazy DataFrame.  Jobs
that persist state (sinks, merges, streams) write below the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushwire.operators import graph, masking, records, rules
from hushwire.plans import abuse
from hushwire.plans import analytics as an
from hushwire.plans import moderation as mod
from hushwire.plans import rule_effects as effects
from hushwire.session import work_dir
from hushwire.sources import console
from hushwire.sources import feeds as fd

# Default term for the single-term masking job.
DEFAULT_MASK_TERM = "her"

# Where the block risk stops learning and starts scoring.
DEFAULT_CUT = datetime(2026, 3, 9, tzinfo=timezone.utc)


def _feeds(spark: SparkSession, base_dir: str) -> mod.Feeds:
    return mod.Feeds(spark, base_dir)


# ------------------------------------------------------------ feeds

def dedupe_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return fd.dedupe_events(spark, base_dir)


def scan_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return fd.scan_feed(spark, base_dir, fd.MESSAGES)


def scan_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return fd.scan_feed(spark, base_dir, fd.BLOCKS)


def scan_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return fd.scan_feed(spark, base_dir, fd.WORDS)


def duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return fd.duplicate_report(spark, base_dir)


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return fd.late_arrivals(spark, base_dir)


def partition_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return fd.partition_offsets(spark, base_dir)


# ------------------------------------------------------------ records

def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return _feeds(spark, base_dir).messages().select("seq", "key", "sender", "recipient", "text")


def decode_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return _feeds(spark, base_dir).blocks().select("seq", "ts", "blocker", "blocked")


def reject_malformed(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _feeds(spark, base_dir)
    return (records.rejects(f.judged_messages(), fd.MESSAGES)
            .unionByName(records.rejects(f.judged_blocks(), fd.BLOCKS)))


def validate_strict(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Strict load: writes the decoded ``messages`` and ``blocks`` below ``out_dir`` only when nothing is malformed.

    Both tables are written beside ``out_dir``, which must not exist yet, and
    appear there together at the end.  Returns per feed the events, the malformed
    count and the first malformed seq.  Otherwise it writes nothing and raises
    :class:`~hushwire.operators.records.MalformedRecordError`, which names the
    first malformed record of each feed and carries the same report.  Without
    ``out_dir`` a fresh folder below ``spark.checkpoint.dir`` is used.
    """
    f = _feeds(spark, base_dir)
    counts = (records.strict_report(f.judged_messages(), fd.MESSAGES)
              .unionByName(records.strict_report(f.judged_blocks(), fd.BLOCKS)))
    report = spark.createDataFrame(counts.collect(), counts.schema)  # one row for each feed
    records.check_strict(report)
    from hushwire.sources import sinks
    sinks.write_together({"messages": f.messages(), "blocks": f.blocks()}, out_dir or work_dir(spark, "validate_strict"))
    return report


def validate_strict_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempt the strict load; returns its report whether it was refused or not."""
    try:
        return validate_strict(spark, base_dir)
    except records.MalformedRecordError as refused:
        return refused.report


def encode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.encode_messages(_feeds(spark, base_dir).messages())


def encode_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.encode_blocks(_feeds(spark, base_dir).blocks())


# ------------------------------------------------------------ rules

def normalize_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return _feeds(spark, base_dir).words().select("seq", "ts", "word")


def drop_blank_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.drop_blank_words(_feeds(spark, base_dir).scanned(fd.WORDS))


def dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    return _feeds(spark, base_dir).terms()


def dictionary_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.dictionary_order(_feeds(spark, base_dir).terms())


def dictionary_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.dictionary_growth(_feeds(spark, base_dir).terms())


def block_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return _feeds(spark, base_dir).edges()


def block_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.block_lists(_feeds(spark, base_dir).edges())


def block_store_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _feeds(spark, base_dir)
    return rules.block_store_changelog(f.blocks(), f.edges())


def scoped_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _feeds(spark, base_dir)
    return rules.scoped_rules(f.blocks(), f.words())


def rule_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _feeds(spark, base_dir)
    return rules.rule_audit(f.blocks(), f.words(), f.edges(), f.terms())


# ------------------------------------------------------------ blocking and masking

def drop_blocked(spark: SparkSession, base_dir: str) -> DataFrame:
    from hushwire.operators import blocking
    f = _feeds(spark, base_dir)
    return blocking.drop_blocked(f.messages(), f.edges(), as_of=False).select(*mod.OUTPUT_COLUMNS)


def drop_blocked_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    from hushwire.operators import blocking
    f = _feeds(spark, base_dir)
    return blocking.drop_blocked(f.messages(), f.edges(), as_of=True).select(*mod.OUTPUT_COLUMNS)


def mask_term(spark: SparkSession, base_dir: str, term: str = DEFAULT_MASK_TERM) -> DataFrame:
    return masking.mask_term(_feeds(spark, base_dir).messages(), term).select("seq", "text")


def mask_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    return mod.mask_dictionary(_feeds(spark, base_dir))


def rewrite_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return mod.rewrite_text(_feeds(spark, base_dir))


def dictionary_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _feeds(spark, base_dir)
    return masking.dictionary_asof(f.messages(), f.terms())


def term_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return mod.term_hits(_feeds(spark, base_dir))


def room_term_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per room and banned term, masked deliveries and replacements: where a term is endemic."""
    return mod.room_term_hits(_feeds(spark, base_dir))


def repeat_offenders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Senders who keep writing banned terms, ranked by their masked deliveries."""
    return mod.repeat_offenders(_feeds(spark, base_dir))


# ------------------------------------------------------------ moderation

def moderate(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Judge all messages; write delivered records and malformed events to ``out_dir``, return the delivered ones.

    ``out_dir`` must not exist yet; by default it is a fresh folder below
    ``spark.checkpoint.dir``.
    """
    return mod.write_outcomes(_feeds(spark, base_dir), out_dir or work_dir(spark, "moderate"))


def moderate_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return mod.moderate_snapshot(_feeds(spark, base_dir))


def moderate_scoped(spark: SparkSession, base_dir: str) -> DataFrame:
    return mod.moderate_scoped(_feeds(spark, base_dir))


def message_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return mod.message_audit(_feeds(spark, base_dir))


def keep_delivered(spark: SparkSession, base_dir: str) -> DataFrame:
    return mod.keep_delivered(mod.message_audit(_feeds(spark, base_dir)))


def sink_moderated_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered messages as output records (seq, key, compact JSON value)."""
    return mod.sink_records(mod.moderate(_feeds(spark, base_dir)))


def sink_moderated(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append each delivered message once to the output folder; returns the folder's contents.

    Without ``out_dir`` a fresh folder below ``spark.checkpoint.dir`` is used.
    """
    from hushwire.sources import sinks
    out_dir = out_dir or work_dir(spark, "sink_moderated")
    sinks.append_once(sink_moderated_records(spark, base_dir), out_dir, "seq")
    return spark.read.parquet(out_dir)


def upsert_moderated(spark: SparkSession, base_dir: str, table_dir: str) -> DataFrame:
    """Merge a full moderation run into the output table at ``table_dir`` by seq; returns the table.

    Messages that the table holds keep their rows, so they are not judged again.
    """
    from hushwire.sources import sinks
    mod.moderate(_feeds(spark, base_dir), sinks.stored_keys(spark, table_dir)).write.mode("append").parquet(table_dir)
    return spark.read.parquet(table_dir)


# ------------------------------------------------------------ console files

def load_keyed_lines(spark: SparkSession, base_dir: str, rejected_dir: str | None = None) -> DataFrame:
    """Lines split into key and value; the others are written to ``rejected_dir`` with their file and the reason.

    ``rejected_dir`` must not exist yet; by default it is a fresh folder below
    ``spark.checkpoint.dir``.
    """
    reject_console_lines(spark, base_dir).write.parquet(rejected_dir or work_dir(spark, "rejected_lines"))
    return console.load_keyed_lines(console.read_console_lines(spark, base_dir))


def reject_console_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return console.reject_console_lines(console.read_console_lines(spark, base_dir))


def moderate_console_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Moderate console lines by all their rules; ``lines`` and ``records`` below ``out_dir`` hold rejects and output."""
    out_dir = out_dir or work_dir(spark, "moderate_console_files")
    keyed = load_keyed_lines(spark, base_dir, f"{out_dir}/lines")
    out = mod.write_outcomes(mod.ConsoleFeeds(spark, keyed), f"{out_dir}/records", as_of=False)
    return out.withColumnRenamed("seq", "line_id")


def import_text_files(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Import the folder's text files that no earlier run took; returns the report on all imported files.

    ``root`` keeps the loaded records, the rejected lines and what was imported.
    """
    from hushwire.streaming import text_import
    text_import.run(spark, folder, root)
    return text_import.report(spark, root)


# ------------------------------------------------------------ reports

def daily_moderation_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.daily_moderation_stats(mod.message_audit(_feeds(spark, base_dir)))


def room_moderation_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.room_moderation_stats(mod.message_audit(_feeds(spark, base_dir)))


def room_top_senders(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.room_top_senders(mod.moderate(_feeds(spark, base_dir)))


def top_blocked_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.top_blocked_users(_feeds(spark, base_dir).edges())


def block_churn_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day, block events, new edges, new mutual pairs and the share aimed at the most blocked."""
    f = _feeds(spark, base_dir)
    return an.block_churn_daily(f.blocks(), f.edges())


def contact_block_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sender, contacts messaged and how many blocked the sender after the first message."""
    f = _feeds(spark, base_dir)
    return an.contact_block_ratio(f.messages(), f.edges())


def top_blockers(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.top_blockers(_feeds(spark, base_dir).edges())


def mutual_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.mutual_blocks(_feeds(spark, base_dir).edges())


def sender_block_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.sender_block_rate(_block_audit(spark, base_dir))


def _block_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted messages with status delivered or blocked (masking not needed)."""
    from hushwire.operators import blocking
    f = _feeds(spark, base_dir)
    marked = blocking.mark_blocked(f.messages(), f.edges(), as_of=True)
    return marked.select("seq", "sender", "recipient",
                         F.when(F.col("blocked"), F.lit(mod.BLOCKED)).otherwise(F.lit(mod.DELIVERED)).alias("status"))


def edge_block_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _feeds(spark, base_dir)
    return an.edge_block_hits(f.messages(), f.edges())


def block_graph_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.components(_feeds(spark, base_dir).edges())


def approx_daily_senders(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.approx_daily_senders(_feeds(spark, base_dir).messages())


def approx_top_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.top_tokens(mod.moderate(_feeds(spark, base_dir)))


def message_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    delivered = mod.judge(_feeds(spark, base_dir)).filter(~F.col("blocked"))
    return an.message_length_quantiles(delivered.select("ts", F.col("masked_text").alias("text")))


def blocked_if_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _feeds(spark, base_dir)
    return an.blocked_if_normalized(mod.moderate(f), f.edges())


def id_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _feeds(spark, base_dir)
    return an.id_variants(f.messages(), f.blocks())


def blocks_after_contact(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _feeds(spark, base_dir)
    return an.blocks_after_contact(f.messages(), f.blocks())


def message_bursts(spark: SparkSession, base_dir: str, limit: int = 20) -> DataFrame:
    return an.message_bursts(_feeds(spark, base_dir).messages(), limit=limit)


def sender_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.sender_sessions(_feeds(spark, base_dir).messages())


def hourly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.hourly_counts(mod.message_audit(_feeds(spark, base_dir)))


# ------------------------------------------------------------ abuse that rules miss

def disguised_terms(spark: SparkSession, base_dir: str, min_length: int = 5) -> DataFrame:
    """Words of delivered messages one character away from a banned term in force."""
    return abuse.disguised_terms(_feeds(spark, base_dir), min_length)


def spam_campaigns(spark: SparkSession, base_dir: str, limit: int = 3) -> DataFrame:
    """Nearly equal messages sent to at least ``limit`` recipients within a short time."""
    return abuse.spam_campaigns(_feeds(spark, base_dir).messages(), limit)


def block_risk(spark: SparkSession, base_dir: str, cut: datetime = DEFAULT_CUT) -> DataFrame:
    """Delivered messages from ``cut`` on, with the risk that the recipient blocks the sender."""
    return abuse.block_risk(_feeds(spark, base_dir), cut)


# ------------------------------------------------------------ effects of rules

def hold_time_errors(spark: SparkSession, base_dir: str, hours: tuple[int, ...] = effects.HOLD_HOURS) -> DataFrame:
    """Wrong verdicts caused by late rules when messages are held back for each number of hours."""
    return effects.hold_time_errors(_feeds(spark, base_dir), fd.read_table(spark, base_dir, fd.ARRIVALS), hours)


def switchover_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages that a service judging on arrival, per log partition, treats differently."""
    return effects.switchover_diff(_feeds(spark, base_dir), fd.read_table(spark, base_dir, fd.ARRIVALS))


def redact_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Correct delivered messages by all rules known today; returns the withdrawals and new texts.

    ``out_dir`` (by default a fresh folder below ``spark.checkpoint.dir``) gets
    the output of the moderation in ``records``, the ``changes`` and the
    ``corrected`` output.
    """
    out_dir = out_dir or work_dir(spark, "redact_history")
    f = _feeds(spark, base_dir)
    delivered = mod.write_outcomes(f, f"{out_dir}/records")
    effects.redactions(delivered, f).write.parquet(f"{out_dir}/changes")
    changes = spark.read.parquet(f"{out_dir}/changes")
    effects.redacted(delivered, changes).write.parquet(f"{out_dir}/corrected")
    return changes


def term_reaction_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return effects.term_reaction_time(_feeds(spark, base_dir))


def unicode_case_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return effects.unicode_case_leaks(_feeds(spark, base_dir))


def suggest_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return effects.suggest_terms(_feeds(spark, base_dir))


def moderate_topics(spark: SparkSession, topics: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Moderate records of the ``kafka`` source (all three topics); returns the records to publish.

    ``out_dir`` is as in :func:`moderate`.
    """
    return mod.moderate_topics(mod.TopicFeeds(spark, topics), out_dir or work_dir(spark, "moderate_topics"))


# ------------------------------------------------------------ streams

def _feed_paths(base_dir: str, feeds=fd.FEEDS) -> dict[str, str]:
    return {feed: fd.table_path(base_dir, feed) for feed in feeds}


def stream_moderate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three feeds read as streams and moderated; returns the accumulated output."""
    from hushwire.streaming import moderation as sm
    root = work_dir(spark, "stream_moderate")
    sm.run(spark, _feed_paths(base_dir), root, flush=True)
    return sm.delivered(spark, root)


def moderate_live(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """Judge records the moment they arrive and correct what late rules change; returns everything published so far.

    ``records`` is a stream (see :mod:`hushwire.streaming.live`), of which this
    reads what is there now.  A later call with the same ``root`` goes on from there.
    """
    from hushwire.streaming import live
    live.run(spark, records, root)
    return live.published(spark, root)


def stream_message_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    from hushwire.streaming import moderation as sm
    root = work_dir(spark, "stream_message_audit")
    sm.run(spark, _feed_paths(base_dir), root, flush=True)
    return sm.audit(spark, root)


def stream_hourly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    from hushwire.streaming import moderation as sm
    root = work_dir(spark, "stream_hourly_counts")
    sm.run(spark, _feed_paths(base_dir), root, flush=True)
    sm.hourly_counts_stream(spark, root)
    return sm.hourly(spark, root)


def stream_block_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    from hushwire.streaming import moderation as sm
    root = work_dir(spark, "stream_block_lists")
    sm.run_rules(spark, fd.table_path(base_dir, fd.BLOCKS), root, "edges")
    return sm.edges(spark, root)


def stream_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    from hushwire.streaming import moderation as sm
    root = work_dir(spark, "stream_dictionary")
    sm.run_rules(spark, fd.table_path(base_dir, fd.WORDS), root, "terms")
    return sm.terms(spark, root)


def stream_dedupe_events(spark: SparkSession, base_dir: str) -> DataFrame:
    from hushwire.streaming import moderation as sm
    return sm.run_dedupe(spark, _feed_paths(base_dir), work_dir(spark, "stream_dedupe_events"))


def stream_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    from hushwire.streaming import moderation as sm
    return sm.run_rejects(spark, _feed_paths(base_dir, (fd.MESSAGES, fd.BLOCKS)), work_dir(spark, "stream_rejects"))


def stream_late_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages judged differently when rules count by arrival rather than by seq, over feeds and receipts read as streams."""
    from hushwire.streaming import moderation as sm
    root = work_dir(spark, "stream_late_rules")
    rows = sm.run_dedupe(spark, _feed_paths(base_dir), root)
    receipts = sm.run_receipts(spark, fd.table_path(base_dir, fd.ARRIVALS), root)
    return effects.late_rule_verdicts(mod.EventFeeds(spark, rows), receipts)


def stream_block_surges(spark: SparkSession, base_dir: str, limit: int = 3) -> DataFrame:
    """New block edges by which at least ``limit`` people have blocked the same user within a day."""
    from hushwire.streaming import moderation as sm
    root = work_dir(spark, "stream_block_surges")
    sm.run_rules(spark, fd.table_path(base_dir, fd.BLOCKS), root, "edges")
    return an.block_surges(sm.edges(spark, root), limit)
