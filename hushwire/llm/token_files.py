"""Token-id files: whole documents as entropy-coded segments in doc_id order.

Documents are dealt to tasks by ranges of doc_id and sorted there, so the
stored segments follow that order.  Each row of the stored table is one segment
(see ``rans``) with the ids and lengths of its documents.  The table is written
and read by Spark, so it can lie wherever Spark can write, and each segment can
be decoded on its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hushwire.llm import rans
from hushwire.llm.tables import documents, map_batches, saved
from hushwire.llm.tokens import PieceEncoder, tokenizer_file

SEGMENT = 4_000_000  # ids after which a segment is closed; a document is never cut
BATCH = 500  # documents encoded at a time
END_ID = 2

SEGMENTS = "part int, segment int, n_tokens long, doc_ids array<long>, lengths array<long>, data binary"


def token_segments(docs: DataFrame, tokenizer: str, end_id: int = END_ID, doc_id: str = "doc_id",
                   text: str = "text", segment: int = SEGMENT) -> DataFrame:
    """Segments of all documents' ids, each document followed by ``end_id``.

    A null text counts as empty.  Rows without a doc_id come first; rows that
    share one follow each other in the order of their texts.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder, part = PieceEncoder.of(tokenizer), TaskContext.get().partitionId()
        end = np.array([end_id], encoder.dtype).tobytes()
        ids, lengths, data, size, number = [], [], [], 0, 0

        def closed() -> dict:
            whole = np.frombuffer(b"".join(data), encoder.dtype)
            return {"part": [part], "segment": [number], "n_tokens": [len(whole)], "doc_ids": [ids],
                    "lengths": [lengths], "data": [rans.encode(whole)]}

        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                some = batch.slice(at, BATCH)
                for i, tokens in zip(some["id"].to_pylist(), encoder.encode(some["text"].to_pylist()), strict=True):
                    n = len(tokens) // encoder.dtype.itemsize + 1
                    ids.append(i)
                    lengths.append(n)
                    data += [tokens, end]
                    size += n
                    if size >= segment:
                        yield closed()
                        ids, lengths, data, size, number = [], [], [], 0, number + 1
        if ids:
            yield closed()

    return map_batches(ordered, encode, SEGMENTS)


def read_documents(segments: DataFrame) -> DataFrame:
    """Decode stored segments: doc_id, start, n_tokens, ids_crc32 of each document, in file order.

    ``start`` counts the ids of all documents before it.  It comes from the
    segments' sizes: added up within each part, and over the parts.
    """
    sizes = segments.select("part", "segment", "n_tokens")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))  # one row per part
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.join(parts, "part").select(
        "part", "segment", (F.col("part_start") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).alias("begin"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, segment, ids, lengths, data = (batch[c][row].as_py() for c in (
                    "part", "segment", "doc_ids", "lengths", "data"))
                tokens = memoryview(rans.Segment(data).decode().astype("<u4")).cast("B")
                ends = np.cumsum(lengths)
                begins = ends - lengths
                yield {"part": [part] * len(ids), "segment": [segment] * len(ids), "doc_id": ids, "inner": begins,
                       "n_tokens": lengths, "ids_crc32": [
                           zlib.crc32(tokens[4 * a:4 * b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]}

    found = map_batches(segments.select("part", "segment", "doc_ids", "lengths", "data"), decode,
                        "part int, segment int, doc_id long, inner long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("begin") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token segments, and report each document as read back from them."""
    path = tokenizer_file("byte_bpe_50k.json", tokenizers)
    return read_documents(saved(token_segments(documents(spark, folder), path), "token-files"))
