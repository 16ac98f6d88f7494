"""Search for benchmark passages in documents through a positional inverted index.

The index holds, for each word of a segment of documents, all positions of the
word in that segment.  A phrase is looked up from its rarest word: the lists of
its words, each shifted by the word's place in the phrase, are intersected from
the shortest list on, which ends most searches after one or two steps.  The same
lists answer proximity searches.  Segments have a bounded size, and phrases are
dealt to blocks, so no task ever holds more than one segment's lists for one
block of phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hushwire.llm.tables import as_columns, documents, map_batches, saved, text_key

SEGMENT = 2_000_000  # positions after which a segment is closed
WINDOW = 10  # words of a benchmark passage that must occur in a row
PHRASES = 2_000  # phrases of a block, about

#: Words are runs of digits, letters and all characters beyond ASCII; A-Z count as a-z.
_word = [c if chr(c) in "0123456789abcdefghijklmnopqrstuvwxyz" or c > 127 else 32 for c in range(256)]
WORD_BYTES = bytes(ord(chr(c).lower()) if chr(c) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else _word[c] for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


INDEX = "segment long, word binary, positions binary, doc_ids array<long>, keys array<binary>, lengths array<long>"


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", segment: int = SEGMENT) -> DataFrame:
    """Rows (segment, word, positions), and for each segment one row without a word that lists its documents.

    Positions are little-endian 32-bit numbers in ascending order and run
    through the segment, with one left free after each document.  A null text has
    no words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        number = TaskContext.get().partitionId() << 32
        ids, keys, lengths, numbers, codes = [], [], [], {}, []

        def closed() -> dict:
            code = np.concatenate(codes)
            order = np.argsort(code, kind="stable")
            at = order + np.repeat(np.arange(len(lengths)), lengths)[order]  # one free position after each document
            ends = np.cumsum(np.bincount(code, minlength=len(numbers)))
            data = at.astype("<u4").tobytes()
            lists = [data[4 * a:4 * b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
            words = sorted(zip(numbers, lists, strict=True))  # lets a search skip most of the stored rows
            rest = [None] * len(words)
            return {"segment": [number] * (len(words) + 1), "word": [None, *[w for w, _ in words]],
                    "positions": [None, *[x for _, x in words]], "doc_ids": [ids, *rest], "keys": [keys, *rest],
                    "lengths": [lengths, *rest]}

        size = 0
        for batch in batches:
            for i, key, t in zip(batch["id"].to_pylist(), batch["key"].to_pylist(), batch["text"], strict=True):
                words = words_of(t.as_py())
                codes.append(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int32))
                ids.append(i)
                keys.append(key)
                lengths.append(len(words))
                size += len(words) + 1
                if size >= segment:
                    yield closed()
                    number, size = number + 1, 0
                    ids, keys, lengths, numbers, codes = [], [], [], {}, []
        if ids:
            yield closed()

    return map_batches(docs.select(
        F.col(doc_id).alias("id"), text_key(F.col(text)).alias("key"), F.col(text).alias("text")), run, INDEX)


def exact(lists: list[np.ndarray]) -> np.ndarray:
    """Where a phrase starts, from the positions of its words in order."""
    shifted = sorted(((x, i) for i, x in enumerate(lists)), key=lambda p: len(p[0]))
    found = shifted[0][0].astype(np.int64) - shifted[0][1]
    for x, i in shifted[1:]:
        if not len(found):
            break
        at = np.searchsorted(x, found + i)
        found = found[x[np.minimum(at, len(x) - 1)] == found + i]
    return found


def near(lists: list[np.ndarray], reach: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of each occurrence of the rarest word with all others at most ``reach`` words away."""
    lists = sorted(lists, key=len)
    middle = lists[0].astype(np.int64)
    first, last = middle, middle
    for x in lists[1:]:
        at = np.searchsorted(x, middle)
        before, after = x[np.maximum(at - 1, 0)].astype(np.int64), x[np.minimum(at, len(x) - 1)].astype(np.int64)
        best = np.where(abs(before - middle) <= abs(after - middle), before, after)
        keep = abs(best - middle) <= reach
        middle, first, last = middle[keep], np.minimum(first, best)[keep], np.maximum(last, best)[keep]
    return first, last


MATCHES = "segment long, place int, phrase_id string, start long, length long, exact boolean"


def search(index: DataFrame, phrases: DataFrame, window: int = WINDOW, reach: int = 0, phrase_id: str = "item_id",
           text: str = "text") -> DataFrame:
    """Occurrences of phrases in a stored index.

    Any ``window`` words in a row of a phrase count, or the whole phrase if it
    is shorter; overlapping occurrences of one phrase become one stretch.  With
    ``reach``, rows with ``exact`` false add the places where all words of a
    phrase are found, in any order, within that many words of its rarest one.
    Rows: the document by segment and place in it, the phrase's id as text, and
    the stretch of words.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield {"phrase_id": batch["id"], "words": [words_of(t.as_py()) for t in batch["text"]]}

    rows = phrases.select(F.col(phrase_id).cast("string").alias("id"), F.col(text).alias("text"))
    cut_rows = map_batches(rows, cut, "phrase_id string, words array<binary>").where(F.size("words") > 0)
    blocks = saved(cut_rows.withColumn("block", F.floor(F.monotonically_increasing_id() / PHRASES)), "phrases")
    wanted = blocks.select("block", F.explode("words").alias("word")).distinct()
    lists = index.select("segment", "word", "positions").join(wanted, "word").groupBy("segment", "block").agg(
        F.collect_list(F.struct("word", "positions")).alias("lists"))
    asked = blocks.groupBy("block").agg(F.collect_list(F.struct("phrase_id", "words")).alias("phrases"))
    sizes = index.where("word is null").select("segment", "lengths")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row in range(batch.num_rows):
                matches = found(*(batch[c][row].as_py() for c in ("segment", "lists", "phrases", "lengths")))
                yield as_columns(matches, "segment", "place", "phrase_id", "start", "length", "exact")

    def found(segment: int, lists: list[dict], phrases: list[dict], lengths: list[int]) -> Iterator[tuple]:
        at = {x["word"]: np.frombuffer(x["positions"], "<u4") for x in lists}
        begins = np.cumsum([0, *[n + 1 for n in lengths]])
        for phrase in phrases:
            words = phrase["words"]
            n = min(window, len(words))
            known = [at.get(w) for w in words]
            starts = [exact(known[i:i + n]) for i in range(len(words) - n + 1) if all(x is not None for x in known[i:i + n])]
            stretches = []
            for a in np.unique(np.concatenate(starts)).tolist() if starts else []:
                if stretches and a <= stretches[-1][1]:
                    stretches[-1][1] = a + n
                else:
                    stretches.append([a, a + n])
            results = [(a, b, True) for a, b in stretches]
            if reach and all(x is not None for x in known):
                for a, b in zip(*(x.tolist() for x in near([at[w] for w in set(words)], reach)), strict=True):
                    if not any(a < y and x <= b for x, y in stretches):
                        results.append((a, b + 1, False))
            places = np.searchsorted(begins, [a for a, _, _ in results], "right") - 1
            for (a, b, whole), k in zip(results, places.tolist(), strict=True):
                if b < begins[k + 1]:  # both ends in one document
                    yield segment, k, phrase["phrase_id"], a - int(begins[k]), b - a, whole

    return map_batches(lists.join(asked, "block").join(sizes, "segment"), find, MATCHES)


def _covered(stretches: Column) -> Column:
    """Words covered by a sorted array of (start, stop)."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(stretches, start, lambda s, x: F.struct(
        F.greatest(s["end"], x["stop"]).alias("end"),
        (s["n"] + F.greatest(F.lit(0), x["stop"] - F.greatest(s["end"], x["start"]))).alias("n")))["n"]


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: segment, place, doc_id, text_key, n_words, n_hit, items.

    ``n_hit`` counts the words inside an occurrence of a benchmark passage, and
    ``items`` lists the ids of the benchmark items found, sorted as texts.
    """
    index = saved(build_index(docs), "word-index")
    hits = search(index, benchmark, window).groupBy("segment", "place").agg(
        _covered(F.sort_array(F.collect_list(F.struct("start", (F.col("start") + F.col("length")).alias("stop"))))).alias("n_hit"),
        F.sort_array(F.collect_set("phrase_id")).alias("items"))
    listed = index.where("word is null").select("segment", F.posexplode(F.arrays_zip("doc_ids", "keys", "lengths")).alias("place", "d"))
    return listed.join(hits, ["segment", "place"], "left").select(
        "segment", "place", F.col("d.doc_ids").alias("doc_id"), F.col("d.keys").alias("text_key"),
        F.col("d.lengths").alias("n_words"),
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the words and items that they share with the benchmark."""
    rows = contamination(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return rows.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
