"""Ranked search for texts in documents through a quadtree over terms and documents.

An index segment is a grid with a row for each term, frequent ones first, and a
column for each document, in order of their ids.  Its filled cells hold how
often the term occurs.  Square blocks of cells form a quadtree, kept level by
level as bit masks of the filled quarters (so a child is found by counting
bits) with the largest impact in each block.

A search follows the paths of all its terms down the tree together.  A range of
documents can score no more than its blocks' impacts allow, so the most
promising ranges are halved first, and ranges that cannot reach the best
documents found are left out.  The result is exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hushwire.llm.contamination import words_of
from hushwire.llm.tables import documents, map_batches, saved

SEGMENT = 2_000_000  # words after which a segment is closed
TOP = 20
QUERIES = 1_000  # queries of a block
SLOTS = 256  # copies of a block, for as many tasks
RANGES = 512  # ranges of documents halved at once
STEP = 4096  # stored impacts are rounded up to multiples of it; they are below a million

INDEX = ("segment long, doc_ids array<long>, norms array<long>, words array<binary>, holding array<int>, "
         "counts binary, masks array<binary>, largest array<binary>")

_BITS = np.array([[bin(mask & ((1 << q) - 1)).count("1") for q in range(4)] for mask in range(16)], np.int64)
_FILLED = np.array([bin(mask).count("1") for mask in range(16)], np.int64)


def sizes(docs: DataFrame, text: str = "text") -> tuple[int, int]:
    """Number of documents with a word, and of all their words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            lengths = [len(words_of(t.as_py())) for t in batch["text"]]
            yield {"documents": [len(lengths) - lengths.count(0)], "words": [sum(lengths)]}

    counts = map_batches(docs.select(F.col(text).alias("text")), run, "documents long, words long")
    return tuple(x or 0 for x in counts.agg(F.sum("documents"), F.sum("words")).first())


def impact(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What ``times`` occurrences of a term count in a document."""
    return 1_000_000_000 * times // (1000 * times + 12 * norm)


def norm(words: np.ndarray, documents: int, total: int) -> np.ndarray:
    """Length of documents in per cent of the average, moved a quarter of the way from it."""
    return 75 + 25 * words * documents // total


def _apart(x: np.ndarray) -> np.ndarray:
    """Bits of 32-bit numbers with a free place before each."""
    x = x.astype(np.uint64)
    for shift, keep in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(keep)
    return x


def tree(rows: np.ndarray, columns: np.ndarray, times: np.ndarray, norms: np.ndarray) -> dict[str, object]:
    """Levels of the quadtree over filled cells, the single cells first."""
    levels = int(len(norms) - 1).bit_length()
    inside = (1 << levels) - 1
    code = (rows >> levels).astype(np.uint64) << np.uint64(2 * levels)
    code |= (_apart(rows & inside) << np.uint64(1)) | _apart(columns)
    order = np.argsort(code)
    code, times = code[order], times[order]
    most = impact(times, norms[columns[order]])
    masks, largest = [], []
    for _ in range(levels):
        block = code >> np.uint64(2)
        starts = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
        masks.append(np.bitwise_or.reduceat(1 << (code & np.uint64(3)).astype(np.uint8), starts).astype(np.uint8).tobytes())
        most = np.maximum.reduceat(most, starts)
        largest.append((-(-most // STEP)).astype(np.uint8).tobytes())
        code = block[starts]
    return {"counts": times.astype("<u4").tobytes(), "masks": masks, "largest": largest}


def build_index(docs: DataFrame, count: int, total: int, doc_id: str = "doc_id", text: str = "text",
                segment: int = SEGMENT) -> DataFrame:
    """Segments of the index over all documents with a word; ``count`` of them hold ``total`` words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        number = TaskContext.get().partitionId() << 32
        ids, lengths, numbers, codes = [], [], {}, []

        def closed() -> dict:
            column = np.empty(len(ids), np.int64)
            by_id = sorted(range(len(ids)), key=lambda i: (ids[i] is not None, ids[i]))
            column[by_id] = np.arange(len(ids))
            cells, times = np.unique(np.concatenate(codes) * len(ids) + np.repeat(column, lengths), return_counts=True)
            terms, columns = cells // len(ids), cells % len(ids)
            holding = np.bincount(terms, minlength=len(numbers))
            frequent = np.argsort(-holding, kind="stable")
            row = np.empty(len(numbers), np.int64)
            row[frequent] = np.arange(len(numbers))
            norms = norm(np.array(lengths)[by_id], count, total)
            words = list(numbers)
            parts = tree(row[terms], columns, times, norms)
            return {"segment": [number], "doc_ids": [[ids[i] for i in by_id]], "norms": [norms],
                    "words": [[words[i] for i in frequent.tolist()]], "holding": [holding[frequent]]} | {
                        name: [value] for name, value in parts.items()}

        size = 0
        for batch in batches:
            for i, t in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                words = words_of(t.as_py())
                if not words:
                    continue
                codes.append(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64))
                ids.append(i)
                lengths.append(len(words))
                size += len(words)
                if size >= segment:
                    yield closed()
                    number, size = number + 1, 0
                    ids, lengths, numbers, codes = [], [], {}, []
        if ids:
            yield closed()

    return map_batches(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), run, INDEX)


class Grid:
    """A segment's quadtree, opened for searches.  Each level ends with an empty block for missing ones."""

    def __init__(self, norms: list[int], counts: bytes, masks: list[bytes], largest: list[bytes]):
        self.norms = np.array(norms, np.int64)
        self.counts = np.append(np.frombuffer(counts, "<u4"), 0).astype(np.int64)
        self.masks = [np.frombuffer(m + b"\0", np.uint8) for m in masks]
        self.first = [np.cumsum(_FILLED[m]) - _FILLED[m] for m in self.masks]
        self.largest = [np.frombuffer(m + b"\0", np.uint8) for m in largest]

    def limits(self, level: int, start: np.ndarray, blocks: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The highest score possible in each range of documents; the score itself for single ones."""
        if level:
            return (self.largest[level - 1][blocks].astype(np.int64) * STEP) @ weights
        return impact(self.counts[blocks], self.norms[start][:, None]) @ weights

    def halves(self, level: int, start: np.ndarray, blocks: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both halves of ranges of documents with their blocks in the terms' rows."""
        masks, first = self.masks[level - 1][blocks], self.first[level - 1][blocks]
        missing = len(self.masks[level - 2]) - 1 if level > 1 else len(self.counts) - 1
        found = []
        for half in (0, 1):
            quarter = 2 * (rows >> (level - 1) & 1) + half
            found.append(np.where(masks >> quarter & 1, first + _BITS[masks, quarter], missing))
        starts = np.concatenate([start, start + (1 << (level - 1))])
        inside = starts < len(self.norms)
        return starts[inside], np.concatenate(found)[inside]

    def search(self, rows: np.ndarray, weights: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores of the ``top`` best documents, equal scores in order of the columns."""
        level = len(self.masks)
        start, blocks = np.zeros(1, np.int64), (rows >> level)[None, :]
        open_ranges = defaultdict(list)
        best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def hopeful(limit: np.ndarray, start: np.ndarray) -> np.ndarray:
            if len(best) < top:
                return limit > 0
            return (limit > scores[-1]) | ((limit == scores[-1]) & (start < best[-1]))

        while True:
            limit = self.limits(level, start, blocks, weights)
            keep = hopeful(limit, start)
            limit, start, blocks = limit[keep], start[keep], blocks[keep]
            if level == 0:
                best, scores = np.concatenate([best, start]), np.concatenate([scores, limit])
                order = np.lexsort((best, -scores))[:top]
                best, scores = best[order], scores[order]
            elif len(start):
                order = np.argsort(-limit, kind="stable")
                for i in range(0, len(order), RANGES):
                    part = order[i:i + RANGES]
                    open_ranges[level].append((int(limit[part[0]]), limit[part], start[part], blocks[part]))
            waiting = [(max(range(len(x)), key=lambda i: x[i][0]), n) for n, x in open_ranges.items() if x]
            if not waiting:
                return best, scores
            place, level = max(waiting, key=lambda w: (open_ranges[w[1]][w[0]][0], -w[1]))
            _, limit, start, blocks = open_ranges[level].pop(place)
            keep = hopeful(limit, start)
            start, blocks = self.halves(level, start[keep], blocks[keep], rows)
            level -= 1


FOUND = "query long, doc_id long, score long"


def search(index: DataFrame, queries: DataFrame, blocks: int, top: int) -> DataFrame:
    """The ``top`` documents of every segment for each query (query, block, words, weights).

    Blocks of queries are stored first, so that Spark knows their size: it
    broadcasts them if they are small, and else deals segments to ``SLOTS`` copies.
    """
    asked = saved(queries.groupBy("block").agg(F.collect_list(F.struct("query", "words", "weights")).alias("queries")), "query-blocks")
    copies = asked.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))))
    segments = index.withColumns({"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "slot": F.pmod(
        F.hash("segment"), F.lit(SLOTS))}).join(copies, ["block", "slot"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for i in range(batch.num_rows):
                grid = Grid(*(batch[c][i].as_py() for c in ("norms", "counts", "masks", "largest")))
                rows = {w: n for n, w in enumerate(batch["words"][i].as_py())}
                ids = batch["doc_ids"][i].as_py()
                out = {"query": [], "doc_id": [], "score": []}
                for query in batch["queries"][i].as_py():
                    known = [(rows[w], x) for w, x in zip(query["words"], query["weights"], strict=True) if w in rows]
                    if known:
                        found, scores = grid.search(*np.array(known, np.int64).T, top)
                        out["query"] += [query["query"]] * len(found)
                        out["doc_id"] += [ids[c] for c in found.tolist()]
                        out["score"] += scores.tolist()
                yield out

    return map_batches(segments.drop("segment", "holding", "block", "slot"), run, FOUND)


def weighted(index: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """Queries (query, text) as their distinct words that documents hold, weighted by rarity and repeats."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield {"query": batch["query"], "word": [words_of(t.as_py()) for t in batch["text"]]}

    words = map_batches(queries, cut, "query long, word array<binary>").select("query", F.explode("word").alias("word"))
    counted = words.groupBy("query", "word").agg(F.count(F.lit(1)).alias("times"))
    listed = index.select(F.explode(F.arrays_zip(F.col("words").alias("word"), "holding")).alias("t")).select("t.*")
    holding = listed.join(words.select("word").distinct(), "word").groupBy("word").agg(F.sum("holding").alias("holding"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * count + 2) / (2 * F.col("holding") + 1)))
    return counted.join(holding, "word").groupBy("query").agg(
        F.collect_list("word").alias("words"), F.collect_list(weight * F.col("times")).alias("weights"))


def ranked(docs: DataFrame, queries: DataFrame, top: int = TOP, query_id: str = "item_id", query_text: str = "text",
           doc_id: str = "doc_id", text: str = "text", segment: int = SEGMENT) -> DataFrame:
    """The ``top`` highest-scoring documents for each row of ``queries``: query_id, rank, doc_id, score.

    Equal scores are ranked by doc_id, a missing one first.  Repeated documents
    and repeated queries count as rows of their own.  Null texts and those
    without words find nothing and are not found.
    """
    count, total = sizes(docs, text)
    asked = saved(queries.select(F.monotonically_increasing_id().alias("query"), F.col(query_id).alias("item_id"),
                                 F.col(query_text).alias("text")), "queries")
    if not count:
        return asked.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                                     F.lit(0).cast("long").alias("score"))
    index = saved(build_index(docs, count, total, doc_id, text, segment), "term-grid", rows_per_file=1)
    blocks = max(1, -(-asked.count() // QUERIES))
    words = weighted(index, asked.select("query", "text"), count).withColumn("block", F.pmod(F.hash("query"), F.lit(blocks)))
    found = search(index, words, blocks, top)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).join(asked, "query").select(
        "item_id", "rank", "doc_id", "score")


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """For each item of ``benchmark`` the 20 documents closest to it in words."""
    return ranked(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
