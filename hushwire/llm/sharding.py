"""Sharding by a hierarchical weighted hash tree.

Shards are the leaves of a tree of regions and racks.  A document descends the
tree: at each level every child draws a number from the hash of the document's
key and the child's name, scaled by the child's weight, and the smallest draw
wins.  A child wins with a probability in proportion to its weight, and a draw
depends on nothing but its own child, so when a weight changes, documents move
only into or out of the subtrees whose weights changed.  New capacity is
therefore added as a new region: it takes documents only into itself.

Everything is expressed in DataFrame functions; no data leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hushwire.llm.tables import documents

SHARDS = 40
SLOT_CHUNKS = 1024  # parts of a shard that are numbered independently


@dataclass(frozen=True)
class Shard:
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 5, racks: int = 4) -> list[Shard]:
    """``shards`` equal shards, ``per_rack`` to a rack and ``racks`` racks to a region."""
    return [Shard(i // (per_rack * racks), i // per_rack, i) for i in range(shards)]


def expanded(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region and rack of its own."""
    return [*tree, Shard(max(s.region for s in tree) + 1, max(s.rack for s in tree) + 1,
                         max(s.shard for s in tree) + 1, weight)]


def _weight(shards: list[Shard]) -> Column:
    return F.lit(float(sum(s.weight for s in shards))).alias("weight")


def _groups(shards: list[Shard], level: str) -> dict[int, list[Shard]]:
    return {k: [s for s in shards if getattr(s, level) == k] for k in sorted({getattr(s, level) for s in shards})}


def _literal(tree: list[Shard]) -> Column:
    """The tree as nested arrays of (name, weight, children)."""
    return F.array(*[
        F.struct(F.lit(f"region {r}").alias("name"), _weight(in_region), F.array(*[
            F.struct(F.lit(f"rack {k}").alias("name"), _weight(in_rack), F.array(*[
                F.struct(F.lit(f"shard {s.shard}").alias("name"), _weight([s]), F.lit(s.shard).alias("shard"))
                for s in in_rack]).alias("children"))
            for k, in_rack in _groups(in_region, "rack").items()]).alias("children"))
        for r, in_region in _groups(tree, "region").items()])


def _choose(key: Column, children: Column) -> Column:
    """The child with the smallest weighted draw, -ln(u) / weight for u uniform in (0, 1)."""
    def draw(child: Column) -> Column:
        u = (F.pmod(F.xxhash64(key, child["name"]), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        return F.struct((-F.log(u) / child["weight"]).alias("draw"), child.alias("child"))
    return F.array_min(F.transform(children, draw))["child"]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard that a key falls into."""
    rack = _choose(key, _choose(key, _literal(tree))["children"])
    return _choose(key, rack["children"])["shard"]


def slots(rows: DataFrame, key: Column, order: list[str]) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, as ``slot``.

    A shard's rows are split by the hash of their key into ``SLOT_CHUNKS``
    parts that are numbered side by side; the parts' sizes, one small row for
    each part of each shard, give where each part begins.
    """
    parted = rows.withColumn("_chunk", F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(SLOT_CHUNKS)).cast("int"))
    before = Window.partitionBy("shard").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    begins = (parted.groupBy("shard", "_chunk").agg(F.count(F.lit(1)).alias("_n"))
              .select("shard", "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("shard", "_chunk").orderBy(*order)
    return (parted.withColumn("_row", F.row_number().over(within)).join(begins, ["shard", "_chunk"])
            .withColumn("slot", F.col("_before") + F.col("_row") - 1).drop("_chunk", "_row", "_before"))


def shard_documents(docs: DataFrame, tree: list[Shard], grown: list[Shard] | None = None,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place each document: doc_id, size, text_crc32, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 bytes plus 16; a null text counts as empty.
    The doc_id alone decides the shard (rows without one are spread by their
    text); repeated rows go to one shard and get slots of their own.
    ``grown_shard`` is the shard in the tree ``grown``.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 16).cast("long").alias("size"),
                       F.crc32(body.cast("binary")).alias("text_crc32"))
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.col("text_crc32")))
    placed = rows.withColumn("shard", shard_of(key, tree))
    numbered = slots(placed, key, ["doc_id", "text_crc32", "size"])
    after = shard_of(key, grown) if grown else F.lit(None).cast("int")
    return numbered.withColumn("grown_shard", after)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over 40 equal shards, and where each goes once a 41st is added."""
    tree = even_tree(SHARDS)
    out = shard_documents(documents(spark, folder), tree, expanded(tree))
    return out.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
