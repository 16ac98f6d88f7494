"""Packing documents into fixed-length sequences by the histogram of their lengths.

Documents longer than a sequence fill whole sequences of their own; what remains
of each has one of few possible lengths.  The plan is made on the counts of
those lengths alone: from the longest to the shortest, each goes into the packs
that have the most room (the shortest packs first), and a pack pattern keeps a
count instead of a row for each pack.  At last the emptiest packs are taken
apart again and their pieces, cut to size, fill the gaps of the others.  The
plan says, for each length and range of ranks, where those documents go; a
document's rank among the documents of its length joins it to its place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hushwire.llm.tables import documents, map_batches, saved
from hushwire.llm.tokens import PieceEncoder, tokenizer_file

SEQUENCE = 2048
END_ID = 1
MIN_GAP = 32  # gaps of fewer ids stay as padding
BATCH = 500


@dataclass(frozen=True)
class Piece:
    """Ids [start, start + size) of the remainders of one length, from a rank on, one for each pack of a group."""
    length: int
    rank: int
    start: int
    size: int

    def later(self, n: int) -> Piece:
        return replace(self, rank=self.rank + n)


@dataclass(frozen=True)
class Packs:
    """``count`` packs of one pattern."""
    count: int
    room: int
    pieces: tuple[Piece, ...] = ()

    def split(self, n: int) -> tuple[Packs, Packs]:
        """The first ``n`` packs, and the others."""
        return replace(self, count=n), Packs(self.count - n, self.room, tuple(p.later(n) for p in self.pieces))

    def take(self, piece: Piece) -> Packs:
        return Packs(self.count, self.room - piece.size, (*self.pieces, piece))


def shortest_pack_first(histogram: dict[int, int], size: int) -> list[Packs]:
    """Place all lengths, longest first, into the packs with the most room."""
    by_room: dict[int, list[Packs]] = {}
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        placed = []
        while left:
            room = max((r for r, packs in by_room.items() if packs), default=0)
            packs = by_room[room].pop() if room >= length else Packs(left, size)
            if packs.count > left:
                packs, rest = packs.split(left)
                by_room[room].append(rest)
            placed.append(packs.take(Piece(length, rank, 0, length)))
            left, rank = left - packs.count, rank + packs.count
            if placed[-1].room >= length:  # it may take more of the same length
                by_room.setdefault(placed[-1].room, []).append(placed.pop())
        for packs in placed:
            by_room.setdefault(packs.room, []).append(packs)
    return [packs for group in by_room.values() for packs in group]


def fill_gaps(packs: list[Packs], size: int, min_gap: int) -> list[Packs]:
    """Take the emptiest packs apart and cut their pieces to fill the gaps of the others."""
    done = [p for p in packs if p.room < min_gap]
    open_ = sorted((p for p in packs if p.room >= min_gap), key=lambda p: -p.room)
    spare = sum(p.count * p.room for p in open_) // size  # packs that the gaps can hold
    loose: list[tuple[Piece, int]] = []
    while spare:
        packs_, *open_ = open_
        if packs_.count > spare:
            packs_, rest = packs_.split(spare)
            open_.insert(0, rest)
        spare -= packs_.count
        loose += [(p, packs_.count) for p in packs_.pieces]
    while loose:
        piece, count = loose.pop()
        target = open_.pop(0)
        n = min(count, target.count)
        if count > n:
            loose.append((piece.later(n), count - n))
        if target.count > n:
            target, rest = target.split(n)
            open_.insert(0, rest)
        cut = min(piece.size, target.room)
        target = target.take(replace(piece, size=cut))
        if piece.size > cut:
            loose.append((replace(piece, start=piece.start + cut, size=piece.size - cut), n))
        if target.room:
            open_.insert(0, target)
        else:
            done.append(target)
    return done + open_


def plan(histogram: dict[int, int], size: int = SEQUENCE, min_gap: int = MIN_GAP) -> np.ndarray:
    """Rows (length, first rank, count, start, size, first sequence, offset), in order of length and rank.

    ``histogram`` has the number of remainders of each length from 1 to size - 1.
    """
    rows, sequence = [], 0
    for packs in fill_gaps(shortest_pack_first(histogram, size), size, min_gap):
        offset = 0
        for p in packs.pieces:
            rows.append((p.length, p.rank, packs.count, p.start, p.size, sequence, offset))
            offset += p.size
        sequence += packs.count
    return np.array(sorted(rows), np.int64).reshape(-1, 7)


TOKENS = "part int, doc_id long, n long, rest int, rank long, full long, ids binary"


def tokenized(docs: DataFrame, tokenizer: str, end_id: int = END_ID, size: int = SEQUENCE, doc_id: str = "doc_id",
              text: str = "text") -> DataFrame:
    """Each document's ids, with its rank among this task's documents of the same remainder, and full sequences so far."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder, part = PieceEncoder.of(tokenizer), TaskContext.get().partitionId()
        end = np.array([end_id], encoder.dtype).tobytes()
        seen, full = [0] * size, 0
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                some = batch.slice(at, BATCH)
                ids = [x + end for x in encoder.encode(some["text"].to_pylist())]
                n = [len(x) // encoder.dtype.itemsize for x in ids]
                ranks, fulls = [], []
                for x in n:
                    ranks.append(seen[x % size])
                    fulls.append(full)
                    seen[x % size] += 1
                    full += x // size
                yield {"part": [part] * len(n), "doc_id": some["id"], "n": n, "rest": [x % size for x in n],
                       "rank": ranks, "full": fulls, "ids": ids}

    return map_batches(docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")),
                       encode, TOKENS)


PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long"


def pack(tokens: DataFrame, width: int, size: int = SEQUENCE, with_ids: bool = True) -> DataFrame:
    """Places of all documents of a stored ``tokenized`` table, one row per piece.

    ``width`` is the number of bytes of an id.  Rows hold the piece's ids as
    little-endian numbers, or without ``with_ids`` only their crc32 as unsigned
    32-bit numbers.
    """
    counts = tokens.groupBy("part", "rest").agg(F.count(F.lit(1)).alias("c"), F.sum(F.floor(F.col("n") / size)).alias("f"))
    earlier = Window.partitionBy("rest").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_part = counts.groupBy("part").agg(F.sum("f").alias("f"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    offsets = counts.select("part", "rest", F.coalesce(F.sum("c").over(earlier), F.lit(0)).alias("rank_before")).join(
        by_part.select("part", F.coalesce(F.sum("f").over(before), F.lit(0)).alias("full_before")), "part")
    histogram = {r["rest"]: r["c"] for r in counts.groupBy("rest").agg(F.sum("c").alias("c")).collect() if r["rest"]}
    places = plan(histogram, size)
    packed = int((places[:, 5] + places[:, 2]).max(initial=0))  # sequences of the plan; full ones follow them

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            out = {c: [] for c in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")}
            columns = [batch[c].to_pylist() for c in ("doc_id", "n", "rest", "rank", "full")]
            for row, (doc, n, rest, rank, full) in enumerate(zip(*columns, strict=True)):
                ids = batch["ids"][row].as_buffer()
                spots = [(k * size, size, packed + full + k, 0) for k in range(n // size)]
                if rest:
                    spots += spots_of(rest, rank, n - rest)
                for start, length, sequence, offset in spots:
                    data = memoryview(ids)[start * width:(start + length) * width]
                    if not with_ids:
                        data = zlib.crc32(np.frombuffer(data, f"<u{width}").astype("<u4"))
                    for c, v in zip(out, (doc, start, length, n, sequence, offset, data), strict=True):
                        out[c].append(v)
            yield out if with_ids else {"ids_crc32": out.pop("ids"), **out}

    def spots_of(rest: int, rank: int, base: int) -> Iterator[tuple[int, int, int, int]]:
        """Pieces of the remainder: they are cut alike for ranges of ranks, which may differ from piece to piece."""
        lo, hi = np.searchsorted(places[:, 0], [rest, rest + 1])
        rows = places[lo:hi]
        rows = rows[(rows[:, 1] <= rank) & (rank < rows[:, 1] + rows[:, 2])]
        return [(base + int(s), int(z), int(q + rank - r), int(o)) for _, r, _, s, z, q, o in rows]

    joined = tokens.join(offsets, ["part", "rest"]).select(
        "doc_id", "n", "rest", (F.col("rank") + F.col("rank_before")).alias("rank"),
        (F.col("full") + F.col("full_before")).alias("full"), "ids")
    return map_batches(joined, place, PIECES + (", ids binary" if with_ids else ", ids_crc32 long"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 ids, with a checksum of each piece."""
    path = tokenizer_file("word_bpe_49k.json", tokenizers)
    tokens = saved(tokenized(documents(spark, folder), path), "packing")
    return pack(tokens, PieceEncoder.of(path).dtype.itemsize, with_ids=False)
