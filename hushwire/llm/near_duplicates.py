"""Near-duplicate documents by MinHash with sequential Bayesian verification.

A document is the set of its 5-word shingles; two are linked when their sets'
similarity (intersection over union) is at least 0.75.

1. Each text gets a MinHash signature.  Texts with equal words form one class
   from here on, so exact copies cost one row.
2. Bands of the signature are hashed to buckets; texts that share a bucket are
   candidates.  In each bucket, everyone is compared with its few hubs only, so
   the number of pairs grows with the members and not with their square.
3. A pair's signatures are compared batch by batch.  After each batch the
   posterior probability that the similarity reaches the threshold is bounded,
   and the pair is dropped once that falls below the chosen miss probability.
4. Survivors are confirmed on their full sets of shingles.
5. Buckets whose members the links have not joined into one component are gone
   through completely, in tiles of bounded size, comparing only members of
   different components.  So no link is lost to the use of hubs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushwire.llm.hashing import BASES, Stretches, mix
from hushwire.llm.tables import documents, map_batches, saved, text_key
from hushwire.operators.graph import roots

WORDS = 5
SIMILARITY = 0.75
#: 30 bands of 4: two texts of similarity 0.75 share no band with probability (1 - 0.75 ** 4) ** 30, about 1e-5.
BANDS, ROWS = 30, 4
HASHES = BANDS * ROWS
STEP = 12  # hashes compared between two looks at the posterior
MISS = 1e-5  # probability at which a pair is given up
TILE = 512  # members compared with each other in one step
BLOCK = 1 << 20  # bytes of text hashed at a time

_random = np.random.default_rng(20240607)
MULTIPLIERS = _random.integers(0, 1 << 32, HASHES, np.uint32) | np.uint32(1)
OFFSETS = _random.integers(0, 1 << 32, HASHES, np.uint32)


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: runs of characters other than ASCII white space, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def shingles(text: str | None) -> set[tuple]:
    """Distinct runs of 5 words; of a shorter text the whole sequence; of no words none."""
    w = words_of(text)
    return set(zip(*(w[i:] for i in range(WORDS)))) if len(w) >= WORDS else {tuple(w)} if w else set()


def shingle_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all shingles of texts with single spaces, and where each text's begin (none is empty)."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero((data == 32) | (data == 10))
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = np.flatnonzero(data[ends] == 10)  # each text's last word
    first = np.concatenate([[0], last[:-1] + 1])
    n = np.maximum(last - first + 1 - (WORDS - 1), 1)  # shingles of each text
    begin = np.cumsum(n) - n
    word = np.arange(n.sum()) + np.repeat(first - begin, n)
    stop = np.minimum(word + WORDS - 1, np.repeat(last, n))
    return Stretches(data).hash(starts[word], ends[stop]), begin


def signatures(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """MinHash signatures, a row of ``HASHES`` numbers per text."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(low * a + b, begin) for a, b in zip(MULTIPLIERS, OFFSETS, strict=True)], 1)


def bands(signature: np.ndarray) -> np.ndarray:
    """A 64-bit bucket for each band of each signature; different bands never mean the same bucket."""
    parts = signature.reshape(-1, BANDS, ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(ROWS):
        key = mix(key * np.uint64(BASES[0]) + parts[:, :, i])
    return key.view(np.int64)


SIGNED = "doc_id long, text_key binary, node long, n_shingles long, bands array<long>, signature binary"


def signed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Signature and buckets of each document.

    ``node`` is a 64-bit digest of its words, equal for texts with equal words.
    A text without words has no shingles, node, buckets or signature.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            ids, keys, texts = batch["id"].to_pylist(), batch["key"].to_pylist(), batch["text"]
            at = 0
            while at < len(ids):
                plain, size, begin = [], 0, at
                while at < len(ids) and size < BLOCK:
                    plain.append(b" ".join(words_of(texts[at].as_py())))
                    size += len(plain[-1])
                    at += 1
                out = {"doc_id": ids[begin:at], "text_key": keys[begin:at], "node": [None] * len(plain),
                       "n_shingles": [0] * len(plain), "bands": [None] * len(plain), "signature": [None] * len(plain)}
                full = [i for i, t in enumerate(plain) if t]
                if full:
                    hashes, starts = shingle_hashes([plain[i] for i in full])
                    sign = signatures(hashes, starts)
                    for i, h, b, s in zip(full, np.split(hashes, starts[1:]), bands(sign), sign.astype("<u2"), strict=True):
                        out["node"][i] = int.from_bytes(blake2b(plain[i], digest_size=8).digest(), "little", signed=True)
                        out["n_shingles"][i] = len(np.unique(h))
                        out["bands"][i], out["signature"][i] = b, s.tobytes()
                yield out

    rows = docs.select(F.col(doc_id).alias("id"), text_key(F.col(text)).alias("key"), F.col(text).alias("text"))
    return map_batches(rows, run, SIGNED)


@lru_cache
def least_matches(similarity: float = SIMILARITY, miss: float = MISS) -> dict[int, int]:
    """Equal hashes that a pair needs after each step to be kept.

    With an even prior, m equal hashes of n leave a posterior probability
    P(Binomial(n + 1, similarity) <= m) that the pair is at least so similar.
    """
    need = {}
    for n in range(STEP, HASHES + 1, STEP):
        p, m = (1 - similarity) ** (n + 1), 0
        while p < miss:
            m += 1
            p += comb(n + 1, m) * similarity ** m * (1 - similarity) ** (n + 1 - m)
        need[n] = m
    return need


def plausible(a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs (a[left[i]], b[right[i]]) of signatures survive the sequential comparison."""
    alive, equal = np.arange(len(left)), np.zeros(len(left), np.int64)
    for n, need in least_matches().items():
        cut = slice(n - STEP, n)
        equal[alive] += (a[left[alive], cut] == b[right[alive], cut]).sum(1)
        alive = alive[equal[alive] >= need]
    return alive


def similar(a: set, b: set) -> bool:
    both = len(a & b)
    return 100 * both >= round(100 * SIMILARITY) * (len(a) + len(b) - both)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, HASHES)


def _surviving(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        if batch.num_rows:
            each = np.arange(batch.num_rows)
            keep = plausible(_matrix(batch["signature_a"]), _matrix(batch["signature_b"]), each, each)
            yield {"a": batch["a"].take(pa.array(keep)), "b": batch["b"].take(pa.array(keep))}


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    hub, known = None, set()
    for batch in batches:
        found = []
        for a, b, ta, tb in zip(*(batch[c].to_pylist() for c in ("a", "b", "text_a", "text_b")), strict=True):
            if a != hub:
                hub, known = a, shingles(ta)
            if similar(known, shingles(tb)):
                found.append((a, b))
        yield {"a": [a for a, _ in found], "b": [b for _, b in found]}


def _tile_links(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Links between members of different components in each tile; one is enough to join two components."""
    for batch in batches:
        for tile in batch["members"]:
            rows = tile.as_py()
            sign = _matrix(pa.array([r["signature"] for r in rows]))
            root = np.array([r["root"] for r in rows])
            left, right = np.triu_indices(len(rows), 1)
            apart = np.flatnonzero(root[left] != root[right])
            left, right = left[apart], right[apart]
            keep = plausible(sign, sign, left, right)
            owner, sets, found = {r: r for r in root.tolist()}, {}, []

            def top(x: int) -> int:
                while owner[x] != x:
                    owner[x] = x = owner[owner[x]]
                return x

            for i, j in zip(left[keep].tolist(), right[keep].tolist(), strict=True):
                x, y = top(int(root[i])), top(int(root[j]))
                if x != y:
                    for k in (i, j):
                        if k not in sets:
                            sets[k] = shingles(rows[k]["text"])
                    if similar(sets[i], sets[j]):
                        owner[x] = y
                        found.append((rows[i]["node"], rows[j]["node"]))
            yield {"a": [a for a, _ in found], "b": [b for _, b in found]}


def links(rows: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """Pairs ``a, b`` of nodes of a stored ``signed`` table that connect the same nodes as all links do.

    Links to hubs are given by the component that they form, so that joining
    the components that the tiles connect takes few rounds.
    """
    dealt = rows.where("node is not null").select("node", F.explode("bands").alias("bucket")).repartition("bucket")
    # a bucket's hubs: its smallest and largest node, and the smallest in another order
    hubs = dealt.groupBy("bucket").agg(F.min("node").alias("x"), F.max("node").alias("y"), F.min(
        F.struct(F.xxhash64("node").alias("h"), "node")).getField("node").alias("z")).where("x <> y")
    members = saved(dealt.join(hubs, "bucket").distinct(), "near-members")
    wanted = rows.join(members.select("node").distinct(), "node").groupBy("node").agg(
        F.min(F.struct("text_key", "signature")).alias("r")).select("node", "r.*")
    texts = docs.select(text_key(F.col(text)).alias("text_key"), F.col(text).alias("text")).dropDuplicates(["text_key"])
    # rows with equal texts would each find the same node
    known = saved(wanted.join(texts, "text_key").groupBy("node").agg(
        F.any_value("signature").alias("signature"), F.any_value("text").alias("text")), "near-candidates")

    pairs = members.select(F.explode(F.array("x", "y", "z")).alias("a"), F.col("node").alias("b")).where(
        "a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    def with_both(pairs: DataFrame, column: str) -> DataFrame:
        for end in ("b", "a"):
            pairs = pairs.join(known.select(F.col("node").alias(end), F.col(column).alias(f"{column}_{end}")), end)
        return pairs

    likely = map_batches(with_both(pairs, "signature"), _surviving, "a long, b long")
    starred = saved(map_batches(with_both(likely, "text"), _confirmed, "a long, b long"), "near-links")

    root = roots(starred).withColumnRenamed("vertex", "node")
    placed = members.select("bucket", "node").join(root, "node", "left").withColumn("root", F.coalesce("root", "node"))
    apart = placed.groupBy("bucket").agg(F.min("root").alias("x"), F.max("root").alias("y"), F.count(F.lit(1)).alias("n")).where(
        "x <> y").select("bucket", F.ceil(F.col("n") / TILE).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("node", F.lit("tile")), F.col("tiles")).cast("int")
    dealt = placed.join(apart, "bucket").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    tiles = dealt.join(known, "node").groupBy("bucket", F.least("own", "other"), F.greatest("own", "other")).agg(
        F.collect_list(F.struct("node", "root", "signature", "text")).alias("members")).select("members")
    return root.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(
        map_batches(tiles, _tile_links, "a long, b long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, text_key, n_shingles, component, component_id, kept.

    ``component`` identifies the group of linked documents (null without words).
    ``component_id`` is the smallest doc_id that can be reached over links, the
    document's own included; ``kept`` marks the document that has it.  A text
    without words is linked with nothing.  Rows without a doc_id take part; they
    are kept only where their whole component has no doc_id.
    """
    rows = saved(signed(docs, doc_id, text), "near-signatures")
    root = roots(saved(links(rows, docs, text), "near-links")).withColumnRenamed("vertex", "node")
    grouped = rows.where("node is not null").select("doc_id", "text_key", "n_shingles", "node").join(
        root, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    alone = rows.where("node is null").select(
        "doc_id", "text_key", "n_shingles", F.col("node").alias("component"), F.col("doc_id").alias("component_id"))
    return grouped.join(smallest, "root").withColumnRenamed("root", "component").select(alone.columns).unionByName(alone).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the component of near-duplicates that each belongs to."""
    return near_duplicates(documents(spark, folder)).drop("text_key", "component")
