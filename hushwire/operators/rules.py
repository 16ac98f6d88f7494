"""Rule tables: the banned-term dictionary and the directed block edges.

Rules are only ever added.  A rule comes into force at its ``since``: the
smallest ``seq`` of the accepted events that state it.  Both tables are built
with hash aggregations (map-side partial step, then one shuffle on the rule
key), so repeats of a rule collapse early; the aggregation buffers are all
fixed-width (``min``, ``min_by``, ``count``) so Spark keeps them hash-based.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hushwire.functions.text import strip_edge_controls
from hushwire.operators.ordered import ordered_scan

LIST_PART = 1_000  # members of a block list for which its changelog gets another copy

# ---------------------------------------------------------------- words

def judge_words(scanned_words: DataFrame, *keep: str) -> DataFrame:
    """Word events with ``word`` (normalized), ``kind`` ('null', 'blank' or null when kept) and the columns ``keep``.

    Normalization strips U+0000..U+0020 at both ends and lower-cases by full
    Unicode rules; inner spacing is kept.
    """
    stripped = strip_edge_controls(F.col("value"))
    kind = F.when(F.col("value").isNull(), F.lit("null")).when(stripped == "", F.lit("blank"))
    return scanned_words.select("seq", "partition_no", "ts", "key", kind.alias("kind"),
                                F.lower(stripped).alias("word"), *keep)


def normalize_words(scanned_words: DataFrame, *keep: str) -> DataFrame:
    """Kept word events: seq, partition_no, ts, key, word and the columns ``keep``."""
    return judge_words(scanned_words, *keep).filter(F.col("kind").isNull()).drop("kind")


def drop_blank_words(scanned_words: DataFrame) -> DataFrame:
    """Ignored word events: seq, ts, key, kind ('null' or 'blank')."""
    return judge_words(scanned_words).filter(F.col("kind").isNotNull()).select("seq", "ts", "key", "kind")


def dictionary(words: DataFrame) -> DataFrame:
    """Distinct terms: word, since, first_ts (ts of the introducing event), events."""
    return words.groupBy("word").agg(F.min("seq").alias("since"), F.min_by("ts", "seq").alias("first_ts"),
                                     F.count(F.lit(1)).alias("events"))


def dictionary_order(terms: DataFrame) -> DataFrame:
    """Terms ranked in masking order: ascending UTF-8 bytes (Spark's binary collation).

    The rank is a global row number, computed per sampled key range with the
    counts of earlier ranges added, so no single task sees the whole dictionary.
    """
    return ordered_scan(terms.select("word", "since"), "word", rank="rank").select("word", "rank", "since")


def dictionary_growth(terms: DataFrame) -> DataFrame:
    """Dictionary versions: per distinct since, new terms and terms in force."""
    per_since = terms.groupBy("since").agg(F.min("first_ts").alias("ts"), F.count(F.lit(1)).alias("new_terms"))
    return (ordered_scan(per_since, "since", sums={"terms_in_force": "new_terms"})
            .select("since", "ts", "new_terms", F.col("terms_in_force").cast("bigint").alias("terms_in_force")))


# ---------------------------------------------------------------- blocks

def block_edges(blocks: DataFrame) -> DataFrame:
    """Distinct directed edges: blocker, blocked, since, first_ts, events."""
    return blocks.groupBy("blocker", "blocked").agg(
        F.min("seq").alias("since"), F.min_by("ts", "seq").alias("first_ts"), F.count(F.lit(1)).alias("events"))


def block_lists(edges: DataFrame) -> DataFrame:
    """Per blocker the sorted set of blocked ids (byte order) and its size."""
    return (edges.groupBy("blocker").agg(F.sort_array(F.collect_list("blocked")).alias("blocked"))
            .select("blocker", "blocked", F.size("blocked").cast("bigint").alias("n_blocked")))


def block_store_changelog(blocks: DataFrame, edges: DataFrame) -> DataFrame:
    """After each accepted block event, the blocker's whole list as the rule store holds it.

    The list of event e is every edge of its blocker with since <= e.seq.  The
    output is quadratic in the events of a blocker, so lists are only made as
    rows are put out: each event meets its blocker's final list and keeps what
    was known by then.  The events of a blocker with a long list are dealt to
    several copies of it, one for each ``LIST_PART`` members.
    """
    parts = F.ceil(F.count(F.lit(1)) / F.lit(LIST_PART)).cast("int").alias("parts")
    lists = edges.groupBy("blocker").agg(parts, F.sort_array(F.collect_list(F.struct("blocked", "since"))).alias("known"))
    # merged, as a broadcast would hold all copies
    copies = lists.select("blocker", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "known").hint("merge")
    firsts = edges.select("blocker", "blocked", F.col("since").alias("edge_since"))
    events = (blocks.select("seq", "ts", "blocker", "blocked").join(firsts, ["blocker", "blocked"])
              .join(edges.groupBy("blocker").agg(parts), "blocker")
              .withColumn("part", F.pmod(F.xxhash64("seq"), F.col("parts")).cast("int")))
    members = F.transform(F.filter("known", lambda k: k["since"] <= F.col("seq")), lambda k: k["blocked"])
    return (events.join(copies, ["blocker", "part"]).withColumn("members", members)
            .select("seq", "ts", "blocker", "blocked", (F.col("seq") == F.col("edge_since")).alias("is_new"),
                    F.size("members").cast("bigint").alias("list_size"),
                    F.array_join("members", ",").alias("list_value")))


# ---------------------------------------------------------------- both

def scoped_rules(blocks: DataFrame, words: DataFrame) -> DataFrame:
    """Rules known within each log partition with their per-partition since and event count."""
    b = blocks.select("partition_no", F.lit("block").alias("kind"), F.col("blocker").alias("subject"),
                      F.col("blocked").alias("object"), "seq")
    w = words.select("partition_no", F.lit("word").alias("kind"), F.col("word").alias("subject"),
                     F.lit("").alias("object"), "seq")
    return (b.unionByName(w).groupBy("partition_no", "kind", "subject", "object")
            .agg(F.min("seq").alias("since"), F.count(F.lit(1)).alias("events")))


def rule_audit(blocks: DataFrame, words: DataFrame, edges: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per accepted rule event, with ``first`` marking the event that introduced its rule."""
    b = (blocks.join(edges.select("blocker", "blocked", "since"), ["blocker", "blocked"])
         .select("seq", "ts", F.lit("block").alias("kind"), "blocker", "blocked",
                 F.lit(None).cast("string").alias("word"), (F.col("seq") == F.col("since")).alias("first")))
    w = (words.join(terms.select("word", "since"), "word")
         .select("seq", "ts", F.lit("word").alias("kind"), F.lit(None).cast("string").alias("blocker"),
                 F.lit(None).cast("string").alias("blocked"), "word",
                 (F.col("seq") == F.col("since")).alias("first")))
    return b.unionByName(w)
