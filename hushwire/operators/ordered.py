"""Scans in one global order, split across tasks.

A window ordered over a whole table, with no partition key, runs in a single
task.  These helpers cut the order into ranges instead: the range bounds are
taken from a bounded sample of the order key and fixed as literals, so every
row falls into the same range on every evaluation.  Each range is scanned in
its own task, and the totals of all earlier ranges come from a summary with one
row per range, which is small by construction and joined by broadcast.

The order key must be unique for ranks and running sums to be exact; callers
aggregate to one row per key first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 256
SAMPLE_PER_RANGE = 20
MIN_ROWS_PER_RANGE = 10_000


def range_bounds(keys: DataFrame, key: str, ranges: int = RANGES,
                 min_rows_per_range: int = MIN_ROWS_PER_RANGE) -> list:
    """Up to ``ranges - 1`` ascending, distinct split points of column ``key``.

    The sample is bounded: about ``SAMPLE_PER_RANGE`` values per range reach
    the driver, never more than four times that, whatever the table's size.
    """
    n = keys.count()
    want = max(1, min(ranges, n // max(1, min_rows_per_range)))
    if want <= 1:
        return []
    target = want * SAMPLE_PER_RANGE
    frac = min(1.0, 2.0 * target / n)
    sample = sorted({r[0] for r in keys.select(key).where(F.col(key).isNotNull())
                     .sample(False, frac, seed=17).limit(4 * target).collect()})
    if len(sample) < 2:
        return []
    step = len(sample) / want
    return sorted({sample[int(i * step)] for i in range(1, want)})


def range_of(col: Column, bounds: list) -> Column:
    """Index of the range holding ``col``: the number of bounds <= it (a binary tree of comparisons)."""
    def tree(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(col < F.lit(bounds[mid]), tree(lo, mid)).otherwise(tree(mid + 1, hi))
    return tree(0, len(bounds)).cast("int")


def ordered_scan(df: DataFrame, key: str, rank: str | None = None, sums: dict[str, str] | None = None,
                 bounds: list | None = None) -> DataFrame:
    """Add a global rank (1.., by ascending ``key``) and running sums in that order.

    ``sums`` maps an output column to the column it sums over every row with a
    key up to and including this row's.
    """
    sums = sums or {}
    if bounds is None:
        bounds = range_bounds(df, key)
    ranged = df.withColumn("_rg", range_of(F.col(key), bounds))
    summary = ranged.groupBy("_rg").agg(F.count(F.lit(1)).alias("_n"),
                                        *[F.sum(c).alias("_t_" + o) for o, c in sums.items()])
    before = Window.orderBy("_rg").rowsBetween(Window.unboundedPreceding, -1)
    prior = summary.select("_rg", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_pn"),
                           *[F.coalesce(F.sum("_t_" + o).over(before), F.lit(0)).alias("_pt_" + o) for o in sums])
    within = Window.partitionBy("_rg").orderBy(key)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged
    if rank:
        out = out.withColumn("_rn", F.row_number().over(within))
    for o, c in sums.items():
        out = out.withColumn("_s_" + o, F.sum(c).over(running))
    out = out.join(F.broadcast(prior), "_rg")
    if rank:
        out = out.withColumn(rank, (F.col("_rn") + F.col("_pn")).cast("int"))
    for o in sums:
        out = out.withColumn(o, F.col("_s_" + o) + F.col("_pt_" + o))
    return out.drop("_rg", "_rn", "_pn", *[p + o for o in sums for p in ("_s_", "_pt_")])


def asof_last(left: DataFrame, right: DataFrame, key: str, right_key: str, values: list[str],
              bounds: list | None = None) -> DataFrame:
    """For each row of ``left``, ``values`` of the ``right`` row with the largest ``right_key <= key``.

    ``right_key`` must be unique in ``right``.  Both sides are cut into the
    same key ranges (bounds sampled from both), so a range's task holds its
    share of both; inside a range the sides are merged in key order, the right
    row winning a tie.  A left row with no right row earlier in its range takes
    the last right row of the earlier ranges, read from a per-range summary.
    The values must not shrink as ``right_key`` grows (running counts and the
    key itself qualify), so that summary is a plain maximum.  Values are null
    when no right row qualifies.
    """
    if bounds is None:
        keys = left.select(F.col(key).alias("_k")).unionByName(right.select(F.col(right_key).alias("_k")))
        bounds = range_bounds(keys, "_k")
    r = right.select(F.col(right_key).alias("_k"), F.lit(0).alias("_side"), *values)
    lft = left.select(F.col(key).alias("_k"), F.lit(1).alias("_side"),
                      F.struct(*left.columns).alias("_row"), *[F.lit(None).cast(right.schema[v].dataType).alias(v)
                                                        for v in values])
    rr = r.withColumn("_row", F.lit(None).cast(lft.schema["_row"].dataType))
    both = lft.unionByName(rr).withColumn("_rg", range_of(F.col("_k"), bounds))
    summary = (r.withColumn("_rg", range_of(F.col("_k"), bounds)).groupBy("_rg")
               .agg(*[F.max(v).alias("_m_" + v) for v in values]))
    # every range index that can occur, so a range without right rows still gets the carry
    ranges = left.sparkSession.range(len(bounds) + 1).select(F.col("id").cast("int").alias("_rg"))
    before = Window.orderBy("_rg").rowsBetween(Window.unboundedPreceding, -1)
    prior = ranges.join(summary, "_rg", "left").select(
        "_rg", *[F.max("_m_" + v).over(before).alias("_p_" + v) for v in values])
    w = (Window.partitionBy("_rg").orderBy("_k", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = both.select("_rg", "_side", "_row", *[F.last(v, ignorenulls=True).over(w).alias(v) for v in values])
    joined = scanned.filter(F.col("_side") == 1).join(F.broadcast(prior), "_rg", "left")
    return joined.select("_row.*", *[F.coalesce(F.col(v), F.col("_p_" + v)).alias(v) for v in values])
