"""The block check: an equi anti join of messages to directed block edges.

A message is blocked when its sender is non-null and an edge has
``blocker = recipient`` and ``blocked = sender`` (exact, case-sensitive ids).
As of a message, only edges with ``since <= seq`` count, so a rule wins a tie
and later blocks are not retroactive.

The join is keyed on (recipient, sender).  Messages without a sender can
never match; their key is spread by ``seq`` under a flag no edge carries, so a
mass of null senders does not pile into one shuffle partition.  Edges are one
row per key, so a hot (recipient, sender) pair only skews the message side,
which adaptive execution splits.  Spark broadcasts the edge side on its own
when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _message_keys(messages: DataFrame) -> DataFrame:
    no_sender = F.col("sender").isNull()
    return (messages.withColumn("_nk", no_sender)
            .withColumn("_sk", F.when(no_sender, F.col("seq").cast("string")).otherwise(F.col("sender"))))


def mark_blocked(messages: DataFrame, edges: DataFrame, as_of: bool = True, scoped: bool = False,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """Add boolean ``blocked`` to accepted messages (false for a null sender).

    With ``scoped``, edges carry ``partition_no`` and only reach messages of
    the same log partition.  Columns ``carry`` of the edge that blocks a
    message are added to it.
    """
    cols = ["blocker", "blocked", "since", *carry] + (["partition_no"] if scoped else [])
    e = edges.select(*[F.col(c).alias("_e_" + c) for c in cols]).withColumn("_e_nk", F.lit(False))
    m = _message_keys(messages)
    cond = ((F.col("recipient") == F.col("_e_blocker")) & (F.col("_sk") == F.col("_e_blocked"))
            & (F.col("_nk") == F.col("_e_nk")))
    if scoped:
        cond = cond & (F.col("partition_no") == F.col("_e_partition_no"))
    if as_of:
        cond = cond & (F.col("_e_since") <= F.col("seq"))
    joined = m.join(e, cond, "left")
    out = joined.withColumn("blocked", F.col("_e_since").isNotNull()).withColumns({c: F.col("_e_" + c) for c in carry})
    return out.drop("_nk", "_sk", *[c for c in joined.columns if c.startswith("_e_")])


def drop_blocked(messages: DataFrame, edges: DataFrame, as_of: bool = True, scoped: bool = False) -> DataFrame:
    """Messages that pass the block check (left anti join on the same key)."""
    cols = ["blocker", "blocked", "since"] + (["partition_no"] if scoped else [])
    e = edges.select(*[F.col(c).alias("_e_" + c) for c in cols]).withColumn("_e_nk", F.lit(False))
    m = _message_keys(messages)
    cond = ((F.col("recipient") == F.col("_e_blocker")) & (F.col("_sk") == F.col("_e_blocked"))
            & (F.col("_nk") == F.col("_e_nk")))
    if scoped:
        cond = cond & (F.col("partition_no") == F.col("_e_partition_no"))
    if as_of:
        cond = cond & (F.col("_e_since") <= F.col("seq"))
    return m.join(e, cond, "left_anti").drop("_nk", "_sk")
