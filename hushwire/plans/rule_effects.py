"""What rules do beyond the messages they were meant for: late, in hindsight, or not at all.

These jobs judge messages as :mod:`hushwire.plans.moderation` does and ask what
would change if rules had been known earlier, later or by another spelling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hushwire.functions.jsonrec import decode_flat_records
from hushwire.functions.text import lowered_word_runs
from hushwire.operators import blocking, masking
from hushwire.operators.records import BLOCK_FIELDS
from hushwire.plans import moderation as mod
from hushwire.session import ensure_checkpoint_dir, stored
from hushwire.sources import feeds as fd

HOUR_US = 3_600_000_000
HOLD_HOURS = (0, 1, 6, 12, 24, 48)


def _status(blocked: str) -> Column:
    return F.when(F.col(blocked), F.lit(mod.BLOCKED)).otherwise(F.lit(mod.DELIVERED))


def _two_verdicts(f: mod.Feeds, messages: DataFrame, edges: DataFrame, terms: DataFrame, scoped: bool = False) -> DataFrame:
    """``messages`` with two different verdicts: by seq, and by arrival under rules whose ``since`` is a time of arrival.

    The second verdict comes from the same code with arrival times in place of seqs.
    """
    by_seq = mod.judge_frames(messages, f.edges(), f.terms(), mask_strategy=f.mask_strategy)
    rows = by_seq.withColumnsRenamed({"blocked": "blocked_by_seq", "masked_text": "text_by_seq",
                                      "seq": "message", "arrival_us": "seq"})
    both = mod.judge_frames(rows, edges, terms, scoped=scoped, mask_strategy=f.mask_strategy).withColumnRenamed(
        "masked_text", "text_by_arrival")
    differs = (F.col("blocked") != F.col("blocked_by_seq")) | ~F.col("text_by_seq").eqNullSafe(F.col("text_by_arrival"))
    return both.filter(differs).select(
        F.col("message").alias("seq"), "key", "sender", "recipient", _status("blocked_by_seq").alias("status_by_seq"),
        _status("blocked").alias("status_by_arrival"), "text_by_seq", "text_by_arrival")


def late_rule_verdicts(f: mod.Feeds, receipts: DataFrame) -> DataFrame:
    """Messages whose verdict differs when a rule starts as the first of its events arrives, instead of by seq."""
    first = F.min("arrival_us").alias("since")
    edges = fd.with_arrival(f.blocks(), receipts).groupBy("blocker", "blocked").agg(first)
    terms = fd.with_arrival(f.words(), receipts).groupBy("word").agg(first)
    return _two_verdicts(f, fd.with_arrival(f.messages(), receipts), edges, terms)


def switchover_diff(f: mod.Feeds, receipts: DataFrame) -> DataFrame:
    """Messages that a per-partition service judging on arrival treats differently, with both verdicts.

    Such a service knows only the rules that reached a message's log partition
    before it.  It keeps blocked ids in one comma-joined text, so an id with
    commas blocks each of its parts instead, and a missing id the user ``null``.
    Messages without text or with an empty sender, which it cannot handle, are left out.
    """
    blocks = decode_flat_records(f.scanned(fd.BLOCKS), "value", BLOCK_FIELDS, ["blockingUser"]).filter("reason is null").select(
        "seq", "ts", "partition_no", F.col("blockingUser").alias("blocker"),
        F.explode(F.split(F.coalesce("blockedUser", F.lit("null")), ",")).alias("blocked"))
    first = F.min("arrival_us").alias("since")
    edges = fd.with_arrival(blocks, receipts).groupBy("partition_no", "blocker", "blocked").agg(first)
    terms = fd.with_arrival(f.words(), receipts).groupBy("partition_no", "word").agg(first)
    messages = f.messages().filter(F.col("text").isNotNull() & (F.col("sender").isNull() | (F.col("sender") != "")))
    return _two_verdicts(f, fd.with_arrival(messages, receipts), edges, terms, scoped=True).select(
        "seq", "key", "sender", "recipient", F.col("status_by_arrival").alias("status_original"),
        F.col("status_by_seq").alias("status_new"), F.col("text_by_arrival").alias("text_original"),
        F.col("text_by_seq").alias("text_new"))


def known_rules(events: DataFrame, *rule: str) -> DataFrame:
    """Per rule: ``since`` and ``known``, its events (seq, arrival_us) that came before all those of smaller seq.

    Repeats of a rule nearly always come after its first event.  They are
    dropped before the window, so that it stays small for rules sent very often.
    """
    first = events.groupBy(*rule).agg(F.min("seq").alias("since"), F.min_by("arrival_us", "seq").alias("first_us"))
    rows = events.select(*rule, "seq", "arrival_us").join(first, list(rule)).filter("seq = since or arrival_us < first_us")
    before = Window.partitionBy(*rule).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    ahead = rows.withColumn("before_us", F.min("arrival_us").over(before)).filter("before_us is null or arrival_us < before_us")
    return ahead.groupBy(*rule).agg(F.min("seq").alias("since"), F.collect_list(F.struct("seq", "arrival_us")).alias("known"))


def known_from(known: Column) -> Column:
    """When the moderator first knows a rule that is in force at the row's seq."""
    return F.array_min(F.transform(F.filter(known, lambda k: k["seq"] <= F.col("seq")), lambda k: k["arrival_us"]))


def hold_time_errors(f: mod.Feeds, receipts: DataFrame, hours: tuple[int, ...] = HOLD_HOURS) -> DataFrame:
    """Per holding time: accepted messages, and those judged wrongly because a rule had not arrived when it ended.

    One pass judges all messages and notes when the last rule that took effect
    became known.  Only texts for which that was too late are kept and masked again.
    """
    values = f.spark.createDataFrame([(h,) for h in sorted(set(hours))], "hold_hours int")
    edges = known_rules(fd.with_arrival(f.blocks(), receipts), "blocker", "blocked").withColumnRenamed("known", "edge_known")
    terms = stored(known_rules(fd.with_arrival(f.words(), receipts), "word"), "hold_time_terms")
    marked = blocking.mark_blocked(fd.with_arrival(f.messages(), receipts), edges, carry=("edge_known",))
    judged = masking.mask_texts(marked.withColumn("to_mask", F.when(~F.col("blocked"), F.col("text"))), terms, text="to_mask",
                                out="right_text", strategy=f.mask_strategy, count_hits=True, fields=("known",))
    needed = F.when(F.col("blocked"), known_from(F.col("edge_known"))).otherwise(
        F.array_max(F.transform("hits", lambda h: known_from(h["known"]))))
    noted = judged.select("seq", "arrival_us", "blocked", needed.alias("needed_us"), "to_mask", "right_text")
    ever_late = F.col("needed_us") > F.col("arrival_us") + F.lit(min(hours, default=0) * HOUR_US)
    verdicts = stored(noted.select("seq", "arrival_us", "blocked", "needed_us", *[
        F.when(ever_late, F.col(c)).alias(c) for c in ("to_mask", "right_text")]), "hold_time_verdicts")

    late = F.col("needed_us") > F.col("arrival_us") + F.col("hold_hours") * F.lit(HOUR_US)
    held = verdicts.filter(ever_late).withColumn("hold_hours", F.explode(F.array(*[F.lit(h) for h in sorted(set(hours))]))).filter(
        late).withColumn("ends_us", F.col("arrival_us") + F.col("hold_hours") * F.lit(HOUR_US))
    again = masking.mask_texts(held, terms, text="to_mask", out="late_text", strategy=f.mask_strategy, fields=("known",),
                               applies=lambda d: known_from(d["known"]) <= F.col("ends_us"))
    wrong = again.groupBy("hold_hours").agg(
        F.count(F.when(F.col("blocked"), 1)).alias("wrong_status"),
        F.count(F.when(~F.col("blocked") & (F.col("late_text") != F.col("right_text")), 1)).alias("wrong_text"))
    return values.crossJoin(verdicts.agg(F.count(F.lit(1)).alias("messages"))).join(wrong, "hold_hours", "left").na.fill(0).select(
        "hold_hours", "messages", "wrong_status", "wrong_text")


def redactions(delivered: DataFrame, f: mod.Feeds) -> DataFrame:
    """What all rules known today would change in ``delivered``: seq, key, action and the new text.

    ``withdraw`` takes a message back, ``remask`` gives it a text masked anew
    from the original one.
    """
    now = mod.judge(f, as_of=False).select("seq", "blocked", F.col("masked_text").alias("new_text"))
    changed = F.col("blocked") | ~F.col("text").eqNullSafe(F.col("new_text"))
    return delivered.join(now, "seq").filter(changed).select(
        "seq", "key", F.when(F.col("blocked"), F.lit("withdraw")).otherwise(F.lit("remask")).alias("action"),
        F.when(~F.col("blocked"), F.col("new_text")).alias("text"))


def redacted(delivered: DataFrame, changes: DataFrame) -> DataFrame:
    """``delivered`` with the withdrawals and new texts of :func:`redactions` applied."""
    new = changes.select("seq", "action", F.col("text").alias("new_text"))
    text = F.when(F.col("action").isNull(), F.col("text")).otherwise(F.col("new_text"))
    return delivered.join(new, "seq", "left").filter("action is null or action <> 'withdraw'").withColumn(
        "text", text).select(delivered.columns)


def term_reaction_time(f: mod.Feeds) -> DataFrame:
    """Per term: the first delivered message it masked, how long after the term's arrival, and the deliveries it missed.

    Missed are those of the 24 hours before its arrival that it would have
    masked in its turn.  The same pass over the texts finds both: terms that
    arrive within a day are watched while those in force are applied.
    """
    terms = f.terms()
    watched = terms.withColumn("watch_from", F.col("first_ts") - F.expr("INTERVAL 24 HOURS"))
    judged = mod.judge_frames(f.messages(), f.edges(), watched, mask_strategy=f.mask_strategy, count_hits=True,
                              fields=("watch_from",),
                              watch=lambda d: (d["since"] > F.col("seq")) & (d["watch_from"] <= F.col("ts")))
    # explode_outer: a plain explode would let the optimizer run the masking twice
    hits = judged.filter(~F.col("blocked")).select("seq", "ts", F.explode_outer("hits").alias("h")).filter("h.n > 0")
    masked = F.when(F.col("h.since") <= F.col("seq"), F.col("seq"))
    found = hits.groupBy("h.word").agg(F.min(masked).alias("first_masked_seq"), F.min_by("ts", masked).alias("masked_ts"),
                                       F.count(F.when(masked.isNull(), 1)).alias("missed"))
    return terms.join(found, "word", "left").select(
        "word", F.col("first_ts").alias("arrived"), "first_masked_seq",
        F.when(F.col("first_masked_seq").isNotNull(), F.unix_micros("masked_ts") - F.unix_micros("first_ts")).alias("reaction_us"),
        F.coalesce("missed", F.lit(0)).cast("long").alias("missed"))


def unicode_case_leaks(f: mod.Feeds) -> DataFrame:
    """Delivered messages with a banned term that only its letters' case, beyond A to Z, has kept readable."""
    delivered = mod.judge(f).filter(~F.col("blocked"))
    both = masking.mask_texts(delivered, f.terms(), out="text_unicode_case", strategy=f.mask_strategy, unicode_case=True)
    return both.filter(F.col("masked_text") != F.col("text_unicode_case")).select(
        "seq", F.col("masked_text").alias("text"), "text_unicode_case")


def resented(messages: DataFrame, blocks: DataFrame, window_us: int = HOUR_US) -> DataFrame:
    """Messages with ``resented``: whether the recipient blocks the sender within the window after it.

    A message's window touches two stretches of time.  In its own, the pair's
    last block decides, in the next one the first.  So a pair has one row for
    each stretch, however often it blocks.
    """
    at = F.unix_micros("ts")
    stretch = F.floor(at / F.lit(window_us))
    own = blocks.select("blocker", "blocked", stretch.alias("stretch"), at.alias("last_us"), F.lit(None).cast("long").alias("next_us"))
    following = blocks.select("blocker", "blocked", (stretch - 1).alias("stretch"), F.lit(None).cast("long").alias("last_us"),
                              at.alias("next_us"))
    seen = own.unionByName(following).groupBy("blocker", "blocked", "stretch").agg(
        F.max("last_us").alias("last_us"), F.min("next_us").alias("next_us")).withColumnsRenamed(
            {"blocker": "recipient", "blocked": "sender"})
    hit = (F.col("last_us") >= at) | (F.col("next_us") <= at + F.lit(window_us))
    return messages.withColumn("stretch", stretch).join(seen, ["recipient", "sender", "stretch"], "left").withColumn(
        "resented", F.coalesce(hit, F.lit(False))).drop("stretch", "last_us", "next_us")


def suggest_terms(f: mod.Feeds) -> DataFrame:
    """Words of delivered messages whose recipient then blocks the sender, with how much more often they occur there."""
    ensure_checkpoint_dir(f.spark)
    judged = mod.judge_frames(resented(f.messages(), f.blocks()), f.edges(), f.terms(), mask_strategy=f.mask_strategy)
    delivered = judged.filter(~F.col("blocked") & F.col("text").isNotNull())
    # the empty word stands for the message itself, so one pass also gives the totals
    words = delivered.select("resented", F.explode_outer(F.concat(
        F.array(F.lit("")), lowered_word_runs(F.col("masked_text")))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("messages"),
                                       F.count(F.when(F.col("resented"), 1)).alias("resented")).filter("resented > 0").checkpoint()
    share = counts.filter("word = ''").select(F.col("resented") / F.col("messages")).scalar()
    return counts.filter("word <> ''").join(f.terms().select("word"), "word", "left_anti").select(
        "word", "messages", "resented", (F.col("resented") / F.col("messages") / share).alias("lift"))
