"""Personal data in texts: patterns with checks, and a character tagger for what they miss.

The tagger learns from passages of the documents into which made-up addresses
and numbers are written in the notations that people use.  It reads overlapping
windows of each text; every character takes its tag from the window in which it
stands farthest from an edge, and neighbouring characters of one kind form a
span, across windows too.  A span needs a digit or an at sign, so windows
without either are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hushwire.llm.tables import documents, map_batches
from hushwire.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
SAMPLE = 3_000  # documents, about, that give the tagger its passages
PASSAGES = 4_000  # passages to learn from, at most
CORE, MARGIN = 96, 32  # characters that a window tags, and those it reads on either side
UNITS, STEPS = 12, 260  # LSTM units of a direction, training steps
WINDOWS = 1_024  # windows decoded at once

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DIGITS = "0123456789"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
AT = re.compile(r"@|[(\[]at[)\]]")
MARK = re.compile(r"[0-9@]|[(\[]at[)\]]")
SYMBOLS = 130  # ASCII, one for all other characters, and one beyond either end of a text


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _email(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their at signs, so that long runs of letters cost nothing extra."""
    begin, at = 0, text.find("@")
    while at >= 0:
        start = begin + len(text[begin:at].rstrip(LOCAL))
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        begin = found.end() if found else at + 1
        at = text.find("@", begin)


def _valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in found.split("."))
    return 9 <= len(digits) <= 15 if kind == "phone" else 13 <= len(digits) <= 19 and luhn(digits)


def by_pattern(text: str, checked: bool = True) -> list[tuple[int, int, int]]:
    """Spans (kind, start, end) of the patterns, without those that fail their check."""
    spans = [(0, *s) for s in _email(text)]
    for kind, pattern in NUMBERS.items():
        for m in pattern.finditer(text):
            if _valid(kind, m[0]) if checked else len(m[0]) >= (13 if kind == "card" else 7):
                spans.append((KINDS.index(kind), *m.span()))
    return spans


# ------------------------------------------------------------ learning

def made_up(rng: np.random.Generator) -> tuple[int | None, str]:
    """An invented address or number of some kind in one of its notations, or another thing that resembles one."""
    def digits(n: int) -> str:
        return "".join(map(str, rng.integers(0, 10, n)))

    def name(most: int = 9) -> str:
        return "".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(2, most)))

    kind = int(rng.integers(0, 6))
    if kind == 0:
        at = rng.choice(["@", "@", " @ ", "(at)", " [at] ", " (at) "])
        dot = rng.choice([".", ".", ".", " . ", "[.]", " dot "]) if at != "@" else "."
        local = name() + rng.choice(["", "." + digits(2), "." + name(), "_" + name(), digits(1)])
        return kind, local + at + dot.join([name() + digits(int(rng.integers(0, 2))), *[name()] * int(rng.integers(0, 2)), name(5)])
    if kind == 1:
        return kind, str(rng.choice([".", ".", ".", "[.]", " . ", ". "])).join(str(x) for x in rng.integers(1, 256, 4))
    if kind == 2:
        n, gap = rng.choice([4, 16, 16], p=[0.6, 0.2, 0.2]), str(rng.choice([" ", "-", ".", "  "]))
        return kind, gap.join(digits(n) for _ in range(16 // n))
    if kind == 3:
        area = str(rng.choice(["({})", "{}", "{}", "({}) "])).format(digits(3))
        gap = str(rng.choice(["-", " ", "."]))
        return kind, str(rng.choice(["+", "+", "00", "tel. ", ""])) + digits(int(rng.integers(1, 3))) + " " + area + gap + digits(3) + gap + digits(4)
    others = [digits(int(rng.integers(1, 7))), "20" + digits(2) + "-" + digits(2) + "-" + digits(2), f"{digits(1)}.{digits(1)}.{digits(2)}",
              digits(2) + "." + digits(2), "".join(f"{x:02x}" for x in rng.bytes(int(rng.integers(4, 21)))), "@" + name(), digits(2) + ":" + digits(2)]
    return None, str(rng.choice(others))


def lesson(passage: str, rng: np.random.Generator, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A passage with something made up written into it, as characters and tags (0 for none, else kind + 1)."""
    kind, item = made_up(rng)
    place = passage.find(" ", int(rng.integers(0, max(1, len(passage)))))
    start = max(0, place) + 1
    before, after = passage[:max(0, place)] + " ", str(rng.choice([" ", " ", ", ", ". ", "\n", "", "!! "])) + passage[start:]
    text = before + item + after
    tags = np.zeros(len(text) + length, np.int64)
    for other, a, b in by_pattern(before, False) + [(k, a + len(before + item), b + len(before + item)) for k, a, b in by_pattern(after, False)]:
        tags[a:b] = other + 1
    if kind is not None:
        tags[len(before):len(before + item)] = kind + 1
        if item.startswith("tel. "):
            tags[len(before):len(before) + 5] = 0
    shift = int(rng.integers(0, max(1, len(before + item) - length // 2)))  # the item may stand anywhere, or be cut
    chars = np.full(len(text) + length, SYMBOLS - 1)
    chars[:len(text)] = symbols(text)
    return chars[shift:shift + length], tags[shift:shift + length]


def symbols(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), 128).astype(np.int64)


def passages(docs: DataFrame, doc_id: str, text: str, sample: int = SAMPLE) -> DataFrame:
    """A passage from each of about ``sample`` documents, around its first digit or at sign where it has one."""
    share = min(1.0, sample / max(1, docs.count()))
    size = CORE + MARGIN

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            texts = [t.as_py() for t in batch["text"]]
            starts = [max(0, m.start() - size // 2) if (m := MARK.search(t)) else len(t) // 2 for t in texts]
            yield {"passage": [t[a:a + size] for t, a in zip(texts, starts, strict=True)]}

    drawn = F.pmod(F.xxhash64(F.col(doc_id), F.col(text)), F.lit(1_000_000)) < share * 1_000_000
    chosen = docs.where(drawn).select(F.col(text).alias("text")).where("text <> ''")
    return map_batches(chosen, cut, "passage string")


def trained(texts: list[str], steps: int = STEPS, seed: int = 1) -> Tagger:
    """A tagger that has learnt from three lessons on each passage."""
    rng = np.random.default_rng(seed)
    lessons = [lesson(t, rng, CORE + MARGIN) for t in (texts or [""]) for _ in range(max(3, 3000 // max(1, len(texts))))]
    tagger = Tagger.untrained(SYMBOLS, UNITS, len(KINDS) + 1)
    tagger.train(np.array([c for c, _ in lessons]).T, np.array([t for _, t in lessons]).T, steps)
    return tagger


# ------------------------------------------------------------ finding

def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows with a digit or an at sign, and their characters."""
    marked = np.unique([m.start() // CORE for m in MARK.finditer(text)])
    near = np.unique(np.concatenate([marked - 1, marked, marked + 1]))
    starts = near[(near >= 0) & (near * CORE < len(text))].astype(np.int64) * CORE
    edge = np.full(MARGIN + CORE, SYMBOLS - 1)
    chars = np.concatenate([edge[:MARGIN], symbols(text), edge])
    return starts, chars[starts[:, None] + np.arange(CORE + 2 * MARGIN)]


def plausible(kind: int, found: str) -> bool:
    """What a span of the tagger must hold, whatever its notation."""
    digits = re.sub("[^0-9]", "", found)
    if KINDS[kind] == "email":
        return bool(re.search(r"[^\s@] ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]+ ?\W", found))
    if KINDS[kind] == "ip":
        return len(parts := re.findall("[0-9]+", found)) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    return 13 <= len(digits) <= 19 if KINDS[kind] == "card" else 9 <= len(digits) <= 15


def runs(tags: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Spans of neighbouring places with one tag."""
    filled = tags > 0
    tags, places = tags[filled], places[filled]
    cuts = np.flatnonzero((np.diff(places) != 1) | (np.diff(tags) != 0)) + 1
    for part, where in zip(np.split(tags, cuts), np.split(places, cuts), strict=True):
        if len(part):
            yield int(part[0]) - 1, int(where[0]), int(where[-1]) + 1


def trimmed(text: str, kind: int, a: int, b: int) -> tuple[int, int]:
    """A span without punctuation at its ends, and with the whole of the name or number that it starts or ends in."""
    while a < b and text[a] in " \n\t,;:|":
        a += 1
    while a < b and text[b - 1] in " \n\t,;:|.!":
        b -= 1
    if KINDS[kind] == "email" and a < b:
        if AT.match(text, a) and text[a - 1:a] == " ":
            a -= 1
        while a > 0 and text[a - 1] in LOCAL:
            a -= 1
    while 0 < a < b and text[a] in DIGITS and text[a - 1] in DIGITS:
        a -= 1
    while a < b < len(text) and text[b - 1] in DIGITS and text[b] in DIGITS:
        b += 1
    return a, b


def by_tagger(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, int]]]:
    """Plausible spans that the tagger finds in each text."""
    read = [windows(t) if MARK.search(t) else (np.zeros(0, np.int64), np.zeros((0, CORE + 2 * MARGIN), np.int64)) for t in texts]
    chars = np.concatenate([np.zeros((0, CORE + 2 * MARGIN), np.int64), *[c for _, c in read]])
    tags = [tagger.decode(chars[i:i + WINDOWS].T).T[:, MARGIN:MARGIN + CORE] for i in range(0, len(chars), WINDOWS)]
    tags, out, at = np.concatenate([np.zeros((0, CORE), np.int8), *tags]), [], 0
    for text, (starts, _) in zip(texts, read, strict=True):
        own = tags[at:at + len(starts)].ravel()
        at += len(starts)
        spans = [(kind, *trimmed(text, kind, a, b)) for kind, a, b in runs(own, (starts[:, None] + np.arange(CORE)).ravel())]
        out.append([(kind, a, b) for kind, a, b in spans if plausible(kind, text[a:b])])
    return out


SPAN = "array<struct<kind:int,start:int,stop:int>>"


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> DataFrame:
    """One row per document: doc_id, ``base`` (spans of the patterns) and ``added`` (further ones of the tagger).

    Spans are (kind, start, stop) in code points, kinds numbered as in
    ``KINDS``, in order.  An added span overlaps none of the patterns'.  A null
    text has none.  Repeated rows stay rows of their own.
    """
    tagger = trained(sorted(r["passage"] for r in passages(docs, doc_id, text, sample).limit(PASSAGES).collect()))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch["text"]]
            base = [sorted(by_pattern(t)) for t in texts]
            added = [sorted(s for s in new if not any(s[1] < b and a < s[2] for _, a, b in old))
                     for old, new in zip(base, by_tagger(texts, tagger), strict=True)]
            yield {"doc_id": batch["doc_id"], "base": structs(base), "added": structs(added)}

    def structs(rows: list[list[tuple]]) -> list[list[dict]]:
        return [[{"kind": k, "start": a, "stop": b} for k, a, b in row] for row in rows]

    return map_batches(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), find,
                       f"doc_id long, base {SPAN}, added {SPAN}")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the personal data found in them: counts of the patterns' spans, their digest, and all spans."""
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")

    def counted(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    rows = personal_data(documents(spark, folder)).withColumn("all", F.sort_array(F.concat("base", "added")))
    return rows.select("doc_id", *[counted(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
                       F.sha2(listed("base"), 256).alias("base_sha256"), listed("all").alias("spans"))
