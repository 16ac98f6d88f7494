"""Token counts of whole texts, huge ones in overlapping chunks.

A tokenizer needs memory in proportion to the text it is given.  A huge text is
therefore encoded in chunks that overlap, and the counts are spliced where both
encodings agree: at a place where a space follows a non-space character, or a
punctuation mark or line break a letter, both have a token boundary, and both
have the same boundaries from there to the last such place in the overlap.  The tokenizer splits text into words from left to
right without looking back, so from such a common boundary on, both encodings
would continue alike.  Where a chunk's overlap has no such stretch, for example
inside one endless word, the overlap is widened until it has, in the end to the
whole text so far.  The next chunk is then as long as that, so that a text
without any such place is encoded about twice in all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hushwire.llm.tables import documents
from hushwire.llm.tokens import load_tokenizer, tokenizer_file

CHUNK = 65_536  # characters
OVERLAP = 512
STOPS = "\n\t,.;:!?()[]\"，。、；：！？（）「」『』《》…·।؟،؛"  # marks that end a word wherever they follow a letter
LIMIT = 1024  # tokens; longer documents are marked


def _starts(tokenizer, text: str, at: int) -> np.ndarray:
    """Where each token of ``text`` begins, counted from ``at``."""
    offsets = tokenizer.encode(text, add_special_tokens=False).offsets
    return np.fromiter((a for a, _ in offsets), np.int64, len(offsets)) + at


def _common(text: str, left: np.ndarray, right: np.ndarray, begin: int, end: int) -> int | None:
    """A boundary in [begin, end) from which both encodings agree up to the last boundary there."""
    breaks = [i for i in range(begin + 1, end)
              if (text[i] == " " and not text[i - 1].isspace()) or (text[i] in STOPS and text[i - 1].isalpha())]
    if len(breaks) < 3:
        return None
    first, last = breaks[0], breaks[-1]
    a = left[(left >= first) & (left < last)]
    b = right[(right >= first) & (right < last)]
    if not np.array_equal(a, b) or last not in left or last not in right:
        return None
    middle = breaks[len(breaks) // 2]
    return middle if middle in a else None


def count_long(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, never encoding much more than ``chunk`` characters at once if it has spaces."""
    total, begin = 0, 0  # tokens that start before ``begin`` are counted
    at, starts = 0, _starts(tokenizer, text[:chunk], 0)
    end = min(chunk, len(text))
    while end < len(text):
        wide = overlap
        while True:
            back = max(at, end - wide)
            nxt = min(len(text), end + chunk)
            following = _starts(tokenizer, text[back:nxt], back)
            cut = _common(text, starts, following, back, end) if back > at else None
            if cut is not None:
                total += int(np.count_nonzero((starts >= begin) & (starts < cut)))
                begin, at, starts, end = cut, back, following, nxt
                break
            if back == at:  # this chunk and the next become one, twice as long as before
                end = min(len(text), max(nxt, 2 * end - at))
                starts = following if end == nxt else _starts(tokenizer, text[at:end], at)
                break
            wide *= 4
    return total + int(np.count_nonzero(starts >= begin))


def token_count(text: Column, path: str) -> Column:
    """Tokens of each text; a null text counts as empty and has none."""
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = load_tokenizer(path)
        for texts in batches:
            values = texts.fillna("").tolist()
            out = np.zeros(len(values), np.int64)
            short = [i for i, t in enumerate(values) if len(t) <= CHUNK]
            for k in range(0, len(short), 256):
                part = short[k:k + 256]
                encoded = tokenizer.encode_batch_fast([values[i] for i in part], add_special_tokens=False)
                out[part] = [len(e) for e in encoded]
            for i, t in enumerate(values):
                if len(t) > CHUNK:
                    out[i] = count_long(tokenizer, t)
            yield pd.Series(out)

    return count(text)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the limit."""
    n = token_count(F.col("text"), tokenizer_file("byte_bpe_50k.json", tokenizers))
    counted = documents(spark, folder).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
