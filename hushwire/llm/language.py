"""Language identification by compression.

For each language a bounded sample of labelled text becomes a raw-content
dictionary for the zstandard compressor.  A text is compressed with every
dictionary, and the language whose dictionary makes it smallest is chosen: text
in that language finds most of its words there.  Long texts are compressed in
blocks, each with a fresh dictionary, so that a text's own repetitions never
outweigh the dictionaries.  Where the two smallest sizes are nearly equal, the
choice is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hushwire.llm.tables import begin_pass, documents
from hushwire.operators.windows import top_k_per_group

SAMPLE_DOCS = 100  # labelled documents per language
SAMPLE_CHARS = 2_000  # taken from each
BLOCK = 4_096  # bytes compressed at a time
LEVEL = 6
MARGIN = 0.5  # a score up to this, as for a tie of two languages, rejects the choice

NONE = "und"


def samples(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """Text for each language's dictionary: up to ``SAMPLE_DOCS`` passages of ``SAMPLE_CHARS`` characters.

    Documents are taken in the order of a hash of their id.  The bound holds for
    any corpus, so what reaches Spark's driver does not grow.
    """
    keyed = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"),
                        F.xxhash64(F.col(doc_id), F.lit("sample")).alias("h")).where("lang is not null and text > ''")
    keyed = keyed.select("lang", "h", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    top = top_k_per_group(keyed, ["lang"], [F.col("h"), F.col("text")], SAMPLE_DOCS, tie_key="h")
    found: dict[str, list[str]] = {}
    for r in sorted(top.collect(), key=lambda r: (r["lang"], r["rank"])):
        found.setdefault(r["lang"], []).append(r["text"])
    return {k: "\n".join(v).lower().encode() for k, v in sorted(found.items())}


class Compressors:
    """One compressor per language, its dictionary digested once."""

    def __init__(self, content: dict[str, bytes]):
        import zstandard as z

        self.langs = list(content)
        self.each = []
        for data in content.values():
            book = z.ZstdCompressionDict(data, dict_type=z.DICT_TYPE_RAWCONTENT)
            book.precompute_compress(level=LEVEL)
            self.each.append(z.ZstdCompressor(level=LEVEL, dict_data=book, write_dict_id=False,
                                              write_content_size=False).compress)

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score and whether the choice is rejected.

        The score is the winner's share when each byte saved halves a language's
        weight: near 1 for a clear choice, 0.5 for a tie of two.
        """
        if not text or not self.langs or not any(map(str.isalpha, text)):
            return NONE, 0.0, True
        data = text.lower().encode("utf-8", "replace")
        blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
        sizes = [sum(len(compress(b)) for b in blocks) for compress in self.each]
        best = min(sizes)
        score = 1 / sum(2.0 ** -min(s - best, 1000) for s in sizes)
        return self.langs[sizes.index(best)], score, len(sizes) > 1 and score <= MARGIN


def language_of(text: Column, content: dict[str, bytes]) -> Column:
    """Struct (lang, score, rejected) for a text column.

    A text that is null or has no letter gets ``und``, score 0, rejected.
    """
    name = uuid4().hex

    @F.pandas_udf("lang string, score double, rejected boolean")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        begin_pass(name)
        compressors = Compressors(content)
        for texts in batches:
            yield pd.DataFrame([compressors.classify(t) for t in texts], columns=["lang", "score", "rejected"])

    return classify(text)


def held_out() -> Column:
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(3)) == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    docs = documents(spark, folder)
    content = samples(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language_of(F.col("text"), content).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.rejected")
