"""Removal of long repeated passages by blockwise suffix sorting.

A passage counts as repeated where 400 bytes also start anywhere else, in the
same document or another.  Sorting all suffixes of a corpus would bring such
places together, but needs many times its size.  Instead:

1. Each 400-byte window is assigned to its anchor, the 100-byte string inside it
   with the smallest hash.  Equal windows have equal anchors, so the suffixes
   starting at the windows of one anchor form a bucket that can be sorted on its
   own, and buckets with one member hold nothing repeated.  Neighbouring windows
   share an anchor, and are handled as one stretch of text.
2. Stretches that occur several times as a whole are repeated as a whole.
3. The different stretches of a bucket are sorted by suffix, a bounded block of
   buckets at a time.  Suffixes that agree in their first bytes are ordered by
   the precomputed ranks of a difference-cover sample: for any two suffixes there
   is a short distance at which both meet the sample.  So long ties cost one
   lookup, and memory stays in proportion to the block.

A bucket with very many stretches is split by the distance from window to anchor,
which equal windows share, and in the end by the windows' hashes.

Passages can also be measured in words.  Each word is then replaced by a code of
a fixed number of bytes, so that a number of words is a number of bytes too, and
the same search runs over the codes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushwire.llm.hashing import BASES, Stretches
from hushwire.llm.tables import as_columns, documents, map_batches, saved, text_key

LENGTH = 400
GRAM = 100
CHUNK = 1 << 20  # bytes searched for anchors at a time
BLOCK = 1 << 20  # bytes of text sorted at a time
BUCKET = 4_096  # stretches that a bucket holds before it is split
CODE = 6  # bytes that stand for a word
CODES = 200_000  # distinct words whose codes a task remembers

#: A run without spaces; in scripts that put none between words, each character counts.
NO_SPACES = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff"
WORD = re.compile(rf"[^\s{NO_SPACES}]+|[{NO_SPACES}]")

PERIOD = 32


def difference_cover(period: int) -> list[int]:
    """Residues such that every number below ``period`` is a difference of two of them, chosen greedily."""
    cover, missing = [0], set(range(1, period))
    while missing:
        new = lambda x: {(x - c) % period for c in cover} | {(c - x) % period for c in cover}
        best = max(range(period), key=lambda x: len(missing & new(x)))
        missing -= new(best)
        cover.append(best)
    return sorted(cover)


COVER = difference_cover(PERIOD)
#: For two residues, the smallest distance at which both positions are in the sample.
MEET = np.array([[min(d for d in range(PERIOD) if (a + d) % PERIOD in COVER and (b + d) % PERIOD in COVER)
                  for b in range(PERIOD)] for a in range(PERIOD)])


class WordCodes(dict):
    """The code of each word, from its digest."""

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CODES:
            self.clear()
        code = self[word] = blake2b(word.encode("utf-8", "replace"), digest_size=CODE).digest()
        return code


def text_bytes() -> Callable[[str], bytes]:
    return lambda text: text.encode("utf-8", "replace")


def word_bytes() -> Callable[[str], bytes]:
    codes = WordCodes()
    return lambda text: b"".join([codes[w] for w in WORD.findall(text)])


def _windows_min(x: np.ndarray, n: int) -> np.ndarray:
    """The minimum of each ``n`` neighbouring values, from running minima of blocks in both directions."""
    blocks = np.full(-(-len(x) // n) * n, np.iinfo(x.dtype).max, x.dtype)
    blocks[:len(x)] = x
    blocks = blocks.reshape(-1, n)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[:len(x) - n + 1], ahead[n - 1:len(x)])


def stretches(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Stretches of windows that share an anchor: text number, start, windows, lead, anchor hash, two content hashes.

    ``lead`` is the distance from the first window to the anchor.  Every text
    has at least ``length`` bytes, the size of a window.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    first, second = (Stretches(data, b) for b in BASES)
    gram = first.all_of(GRAM)
    low = np.uint64((1 << 40) - 1)  # the place in the lower bits makes the leftmost of equal strings the smallest
    best = _windows_min((gram & ~low) | np.arange(len(gram), dtype=np.uint64), length - GRAM + 1)
    n = sizes - length + 1
    number = np.repeat(np.arange(len(texts)), n)
    window = np.arange(n.sum()) + np.repeat(begins - (np.cumsum(n) - n), n)
    anchor = (best[window] & low).astype(np.int64)
    new = np.flatnonzero(np.diff(anchor, prepend=-1))
    count = np.diff(new, append=len(anchor))
    start, anchor, number = window[new], anchor[new], number[new]
    stop = start + count - 1 + length
    return (number, start - begins[number], count, anchor - start, gram[anchor].view(np.int64),
            first.hash(start, stop).view(np.int64), second.hash(start, stop).view(np.int64))


def repeated(texts: list[bytes], windows: list[int], length: int = LENGTH) -> np.ndarray:
    """For the first ``windows[i]`` positions of each text, whether their ``length`` bytes also start at another of them."""
    whole = b"".join(texts) + bytes(2 * length + 4 * PERIOD)
    data = np.frombuffer(whole, np.uint8)
    size = len(whole) - 8
    eight = np.zeros(size, np.uint64)  # the 8 bytes from each position as a number
    for i in range(8):
        eight |= data[i:size + i].astype(np.uint64) << np.uint64(56 - 8 * i)

    def by_prefix(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order of positions by their first ``PERIOD`` bytes, and where in it those bytes change."""
        keys = [eight[at + i] for i in range(0, PERIOD, 8)]
        order = np.lexsort(keys[::-1])
        change = np.zeros(len(at), bool)
        for k in keys:
            k = k[order]
            change[1:] |= k[1:] != k[:-1]
        return order, change

    # ranks of the sample by their first PERIOD bytes, then by twice as many until they cover a window
    sample = np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[np.arange(len(whole) - length - 2 * PERIOD) % PERIOD])
    order, change = by_prefix(sample)
    rank = np.zeros(len(whole) + 2 * length, np.int64)
    rank[sample[order]] = np.cumsum(change) + 1
    reach = PERIOD
    while reach < length:
        rank[sample] = np.unique(rank[sample] << 32 | rank[sample + reach], return_inverse=True)[1] + 1
        reach *= 2

    counts, sizes = np.array(windows), np.array([len(t) for t in texts])
    before = np.cumsum(counts) - counts
    at = np.arange(counts.sum()) + np.repeat(np.cumsum(sizes) - sizes - before, counts)
    order, change = by_prefix(at)
    group = np.cumsum(change)
    tied, twin = group.copy(), np.zeros(len(at), bool)
    active = np.flatnonzero(np.bincount(group)[group] > 1)
    while len(active):
        # compare each suffix of a group with the one in its middle, which leaves a smaller, an equal and a larger part
        own, item = group[active], order[active]
        starts = np.flatnonzero(np.diff(own, prepend=-1))
        members = np.diff(starts, append=len(own))
        pivot, position = np.repeat(at[item[starts + members // 2]], members), at[item]
        meet = MEET[position % PERIOD, pivot % PERIOD]
        side = np.sign(rank[position + meet] - rank[pivot + meet])
        part = np.repeat(np.arange(len(starts)), members) * 3 + side + 1
        placed = np.argsort(part, kind="stable")
        part, side, item = part[placed], side[placed], item[placed]
        order[active] = item
        many = np.bincount(part)[part] > 1
        twin[item[many & (side == 0)]] = True
        group[active] = part
        active = active[many & (side != 0)]
    # suffixes may agree in a whole window and differ after it: these are neighbours now
    for k in np.flatnonzero((tied[1:] == tied[:-1]) & ~(twin[order[1:]] & twin[order[:-1]])).tolist():
        i, j = order[k], order[k + 1]
        a, b = at[i], at[j]
        if whole[a:a + length] == whole[b:b + length]:
            twin[i] = twin[j] = True
    return twin


FOUND = "text_key binary, start long, windows int, lead int, anchor long, content1 long, content2 long"


def _anchored(batches: Iterator[pa.RecordBatch], length: int, coding: Callable) -> Iterator[dict]:
    """Stretches of each text as coded; one longer than ``CHUNK`` is searched in overlapping parts."""
    coded = coding()

    def searched(keys: list[bytes], offsets: list[int], texts: list[bytes]) -> dict:
        number, start, *rest = stretches(texts, length)
        return dict(zip(("text_key", "start", "windows", "lead", "anchor", "content1", "content2"), (
            pa.array(keys, pa.binary()).take(pa.array(number)), start + np.array(offsets)[number], *rest), strict=True))

    for batch in batches:
        keys, offsets, texts, size = [], [], [], 0
        for key, text in zip(batch["text_key"].to_pylist(), batch["text"], strict=True):
            data = coded(text.as_py())
            for at in range(0, max(1, len(data) - length + 1), CHUNK):
                part = data[at:at + CHUNK + length - 1]
                if len(part) >= length:
                    keys.append(key)
                    offsets.append(at)
                    texts.append(part)
                    size += len(part)
                if size >= CHUNK:
                    yield searched(keys, offsets, texts)
                    keys, offsets, texts, size = [], [], [], 0
        if texts:
            yield searched(keys, offsets, texts)


def _sorted_blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[dict]:
    """Repeated places of stretches that come sorted by bucket, a block of whole buckets at a time."""
    def block(rows: list[tuple]) -> dict:
        marks = repeated([r[4] for r in rows], [r[3] for r in rows], length)
        out, at = [], 0
        for _, key, start, windows, _, single in rows:
            edges = np.flatnonzero(np.diff(marks[at:at + windows].astype(np.int8), prepend=0, append=0)).tolist()
            at += windows
            if single:
                out += [(key, start + a, start + b - 1 + length) for a, b in zip(edges[::2], edges[1::2], strict=True)]
        return as_columns(out, "text_key", "begin", "end")

    rows, size = [], 0
    for batch in batches:
        columns = (batch[c].to_pylist() for c in ("bucket", "text_key", "start", "windows", "body", "single"))
        for row in zip(*columns, strict=True):
            if size >= BLOCK and row[0] != rows[-1][0]:
                yield block(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[4])
    if rows:
        yield block(rows)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Texts without their repeated stretches."""
    for batch in batches:
        out = []
        for key, text, parts in zip(*(batch[c].to_pylist() for c in ("text_key", "text", "parts")), strict=True):
            data, kept, at, spans = text.encode("utf-8", "replace"), [], 0, 0
            for a, b in sorted((p["begin"], p["end"]) for p in parts):
                if a > at or not spans:
                    kept.append(data[at:a])
                    spans += 1
                at = max(at, b)
            kept = b"".join([*kept, data[at:]])
            out.append((key, len(data) - len(kept), spans, kept.decode("utf-8", "ignore"), sha256(kept).hexdigest()))
        yield as_columns(out, "text_key", "n_removed", "n_spans", "kept", "kept_sha256")


def _coded(batches: Iterator[pa.RecordBatch], coding: Callable) -> Iterator[dict]:
    coded = coding()
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            yield {"text_key": batch["text_key"][at:at + 500], "text": [coded(t.as_py()) for t in batch["text"][at:at + 500]]}


def _cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Texts without the words whose codes lie in repeated stretches."""
    for batch in batches:
        out = []
        for key, text, parts in zip(*(batch[c].to_pylist() for c in ("text_key", "text", "parts")), strict=True):
            words, kept, at, done = [m.span() for m in WORD.finditer(text)], [], 0, 0
            for a, b in sorted((-(-p["begin"] // CODE), p["end"] // CODE) for p in parts):
                if b > done:  # a stretch may start or end inside a code, by chance
                    if a > done or not done:
                        kept.append(text[at:words[a][0]])
                    at, done = words[b - 1][1], b
            out.append((key, "".join([*kept, text[at:]])))
        yield as_columns(out, "text_key", "kept")


def _keyed(docs: DataFrame, text: str) -> DataFrame:
    return docs.select(text_key(F.col(text)).alias("text_key"), F.coalesce(F.col(text), F.lit("")).alias("text"))


def _places(texts: DataFrame, length: int, coding: Callable) -> tuple[DataFrame, DataFrame]:
    """Texts as coded that may hold a repeated passage of ``length`` bytes, and where such passages lie: text_key, parts."""
    span = length - GRAM + 1  # strings of an anchor's length in a window
    dealt = saved(map_batches(texts, partial(_anchored, length=length, coding=coding), FOUND), "anchors").repartition("anchor")
    several = dealt.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    found = saved(dealt.join(several, "anchor"), "shared-anchors")
    shared = texts.dropDuplicates(["text_key"]).join(found.select("text_key").distinct(), "text_key")
    if coding is not text_bytes:
        shared = map_batches(shared, partial(_coded, coding=coding), "text_key binary, text binary")
    bodies = saved(shared, "shared-texts")

    content = ["anchor", "content1", "content2"]
    contents = found.groupBy(*content).agg(F.count(F.lit(1)).alias("n"), F.min(
        F.struct("text_key", "start", "windows", "lead")).alias("sample"))
    whole = found.join(contents.where("n > 1").select(*content), content).select(
        "text_key", F.col("start").alias("begin"), (F.col("start") + F.col("windows") - 1 + length).alias("end"))

    mixed = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("m")).where("m > 1")
    # the share of distances that one part of a large bucket takes, all of them in a bucket of usual size
    step = F.ceil(F.lit(span) / F.ceil(F.col("m") / BUCKET)).cast("int")
    nearest = F.col("lead") - F.col("windows") + 1
    parts = contents.join(mixed, "anchor").select("anchor", "m", (F.col("n") == 1).alias("single"), "sample.*").withColumn(
        "step", F.greatest(step, F.lit(1))).withColumn("part", F.explode(F.sequence(
            F.floor(nearest / F.col("step")), F.floor(F.col("lead") / F.col("step")))))
    skip = F.col("lead") - F.least(F.col("lead"), (F.col("part") + 1) * F.col("step") - 1)
    last = F.col("lead") - F.greatest(nearest, F.col("part") * F.col("step"))
    cut = parts.withColumn("skip", skip).withColumn("windows", (last - F.col("skip") + 1).cast("int")).withColumn(
        "start", F.col("start") + F.col("skip")).join(bodies, "text_key").withColumn("body", F.substring(
            F.col("text").cast("binary"), (F.col("start") + 1).cast("int"), F.col("windows") - 1 + length))
    salt = F.when(F.col("m") > BUCKET * span, F.pmod(F.xxhash64("body"), F.ceil(F.col("m") / (BUCKET * span)))).otherwise(0)
    pieces = cut.select(F.xxhash64("anchor", "part", salt).alias("bucket"), "text_key", "start", "windows", "body", "single")
    partly = map_batches(pieces.repartition("bucket").sortWithinPartitions("bucket"), partial(_sorted_blocks, length=length),
                         "text_key binary, begin long, end long")

    return bodies, whole.unionByName(partly).distinct().groupBy("text_key").agg(
        F.collect_list(F.struct("begin", "end")).alias("parts"))  # no more than the text has bytes


def without_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Texts that hold a repeated passage: text_key, n_removed, n_spans, kept, kept_sha256.

    ``kept`` is what remains.  A cut may fall inside a character, whose other
    bytes are left out there, but not in the digest of the remaining bytes.  Each
    different text has one row, whatever the number of its copies.  Texts that
    are not listed, among them null and short ones, have nothing to remove.
    """
    bodies, listed = _places(_keyed(docs, text), LENGTH, text_bytes)
    return map_batches(bodies.join(listed, "text_key"), _cut, "text_key binary, n_removed long, n_spans long, kept string, kept_sha256 string")


def without_repeated_words(docs: DataFrame, words: int, text: str = "text") -> DataFrame:
    """Texts that hold ``words`` words in a row which also occur elsewhere: text_key, kept.

    Spaces between the words may differ.  ``kept`` is what remains; as with
    :func:`without_repeats`, each different text has one row, and texts without
    such a passage have none.
    """
    texts = _keyed(docs, text)
    _, listed = _places(texts, words * CODE, word_bytes)
    return map_batches(texts.dropDuplicates(["text_key"]).join(listed, "text_key"), _cut_words, "text_key binary, kept string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with what the removal of repeated passages takes from each, and a digest of the rest."""
    docs = documents(spark, folder)
    text = F.coalesce(F.col("text"), F.lit(""))
    changed = without_repeats(docs).drop("kept")
    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.octet_length(text).cast("long").alias("n_bytes"),
                       F.sha2(text.cast("binary"), 256).alias("own"))
    zero = F.lit(0).cast("long")
    return rows.join(changed, "text_key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", zero).alias("n_removed"), F.coalesce("n_spans", zero).alias("n_spans"),
        F.coalesce("kept_sha256", "own").alias("kept_sha256"))
