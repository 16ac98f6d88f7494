"""Ranking and time-window helpers that stay parallel under hot keys.

A window partitioned by a hot key (a chat room holding a tenth of all rows, a
spamming sender) lands in one task.  These helpers split such groups:
top-k is taken per (group, hash bucket) before a final top-k per group;
sliding and session windows are evaluated per (group, time bucket), with the
few rows near a bucket edge copied into the next bucket as context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    tie_key: str, buckets: int = 64, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must make rows distinct).

    Stage one keeps the top k of each (group, hash(tie_key) mod buckets); the
    final ranking sees at most k * buckets rows per group.
    """
    b = F.pmod(F.xxhash64(F.col(tie_key)), F.lit(buckets))
    w1 = Window.partitionBy(*group, "_b").orderBy(*order)
    pre = df.withColumn("_b", b).withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (pre.withColumn(rank, F.row_number().over(w2).cast("int")).filter(F.col(rank) <= k)
            .drop("_b", "_r"))


def global_top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows by ``order`` with ranks 1..k.

    ``orderBy().limit()`` runs as a distributed take-ordered (a top k per
    input partition, then one merge of those), so only k rows per partition
    travel; the final rank is a window over at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _micros(ts: str) -> Column:
    return F.unix_micros(F.col(ts))


def sliding_count(df: DataFrame, group: str, ts: str, span_us: int, bucket_us: int,
                  out: str = "in_window") -> DataFrame:
    """For each row, the rows of its group with ts in [its ts - span, its ts], itself included.

    Rows are evaluated per (group, time bucket); rows within ``span`` of the
    next bucket's start are copied there as context only.  ``bucket_us`` must
    be at least ``span_us``.
    """
    t = _micros(ts)
    base = df.withColumn("_t", t).withColumn("_bk", F.floor(F.col("_t") / F.lit(bucket_us)))
    own = base.withColumn("_own", F.lit(True))
    ctx = (base.filter(F.col("_t") >= (F.col("_bk") + 1) * F.lit(bucket_us) - F.lit(span_us))
           .withColumn("_bk", F.col("_bk") + 1).withColumn("_own", F.lit(False)))
    both = own.unionByName(ctx)
    w = Window.partitionBy(group, "_bk").orderBy("_t").rangeBetween(-span_us, 0)
    return (both.withColumn(out, F.count(F.lit(1)).over(w)).filter(F.col("_own"))
            .drop("_t", "_bk", "_own"))


def sessions(df: DataFrame, group: str, ts: str, gap_us: int, bucket_us: int) -> DataFrame:
    """Adds ``session_start``: the ts opening the row's session within its group.

    A session opens at a row whose gap to the group's previous row is at least
    ``gap_us`` (or which has no previous row).  Work is split per (group, time
    bucket); what a bucket needs from earlier buckets (the last ts before it
    and the last session start before it) comes from a per-bucket summary.
    """
    t = _micros(ts)
    base = df.withColumn("_t", t).withColumn("_bk", F.floor(F.col("_t") / F.lit(bucket_us)))
    summ = base.groupBy(group, "_bk").agg(F.max("_t").alias("_last"))
    prev_w = Window.partitionBy(group).orderBy("_bk")
    summ = summ.withColumn("_prev_last", F.lag("_last").over(prev_w))
    inner = Window.partitionBy(group, "_bk").orderBy("_t")
    marked = (base.join(summ.select(group, "_bk", "_prev_last"), [group, "_bk"])
              .withColumn("_prev", F.coalesce(F.lag("_t").over(inner), F.col("_prev_last")))
              .withColumn("_start", F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") >= F.lit(gap_us))))
    # last session start at or before each row, first within the bucket ...
    running = Window.partitionBy(group, "_bk").orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
    marked = marked.withColumn("_in_bk", F.max(F.when(F.col("_start"), F.col("_t"))).over(running))
    # ... then carried from earlier buckets through the per-bucket summary
    starts = marked.groupBy(group, "_bk").agg(F.max(F.when(F.col("_start"), F.col("_t"))).alias("_bk_start"))
    carry_w = Window.partitionBy(group).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_carry", F.max("_bk_start").over(carry_w))
    out = (marked.join(starts.select(group, "_bk", "_carry"), [group, "_bk"])
           .withColumn("session_start", F.timestamp_micros(F.coalesce(F.col("_in_bk"), F.col("_carry")))))
    return out.drop("_t", "_bk", "_prev_last", "_prev", "_start", "_in_bk", "_carry")
