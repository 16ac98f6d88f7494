"""Connected components of an undirected graph by alternating stars.

The edges are rewritten until every vertex points to the smallest vertex of its
component.  A large star joins each vertex's larger neighbours to its smallest
neighbour; a small star does so with its smaller neighbours and itself.  Both
keep the components and shorten paths quickly, so that the number of rounds
grows with the logarithm of the longest path, not with its length.

Smallest neighbours are found by an aggregation that combines before the
shuffle, and the join back to the edges is an ordinary equi-join, which
adaptive execution splits at a vertex with very many edges.  Every round's edges
are checkpointed to the shared folder, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hushwire.session import ensure_checkpoint_dir


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def roots(edges: DataFrame) -> DataFrame:
    """``vertex, root`` for each vertex of ``edges`` (columns a, b) that isn't its component's smallest.

    Vertices may be of any type that has an order.  Edges with a null end and
    edges from a vertex to itself are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before, state = None, _state(now)
    while state != before:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smaller = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(smaller, "a")
        small = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").unionByName(
            smaller.select("a", F.col("m").alias("b")))
        now = small.distinct().checkpoint()
        before, state = state, _state(now)
    return now.select(F.col("a").alias("vertex"), F.col("b").alias("root"))


def components(edges: DataFrame) -> DataFrame:
    """user, component (smallest id in its component, byte order), size, for edges blocker -> blocked."""
    users = edges.select(F.explode(F.array("blocker", "blocked")).alias("user")).distinct()
    found = roots(edges.select(F.col("blocker").alias("a"), F.col("blocked").alias("b")))
    labels = users.join(found, users["user"] == found["vertex"], "left").select(
        "user", F.coalesce("root", "user").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("user", "component", "size")
