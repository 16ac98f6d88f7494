"""A small, slow, obviously-correct model of moderation in plain Python.

Tests compare the Spark jobs with it on small tables.  It follows the rules
directly: one record per event seq, UTF-8 repair, strict JSON via the json
module, rules in force by seq, and masking by a character-by-character scan.
"""

from __future__ import annotations

import json
import unicodedata

import pyarrow.parquet as pq

_WORD_CATEGORIES = {"Lu", "Ll", "Lt", "Lm", "Lo", "Nl", "Mn", "Me", "Mc", "Nd", "Pc"}
_ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def is_word(ch: str) -> bool:
    return unicodedata.category(ch) in _WORD_CATEGORIES or ch in "‌‍"


def read(base_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{base_dir}/{name}.parquet").to_pylist()


def events(rows: list[dict]) -> list[dict]:
    best: dict[int, dict] = {}
    for r in rows:
        cur = best.get(r["seq"])
        if cur is None or (r["partition_no"], r["log_offset"]) < (cur["partition_no"], cur["log_offset"]):
            best[r["seq"]] = r
    out = []
    for r in best.values():
        r = dict(r)
        r["text_value"] = None if r["value"] is None else r["value"].decode("utf-8", "replace")
        out.append(r)
    return out


class _Raw(str):
    """A JSON number kept as written."""


def _no_constant(name):
    raise ValueError(name)


def decode(value: str | None, fields: list[str], required: list[str]):
    """(reason, {field: value}) for one record string."""
    if value is None:
        return "null_value", None
    stripped = value.strip(" \t\n\r")
    if stripped in ("", "null"):
        return "null_value", None
    dec = json.JSONDecoder(parse_float=_Raw, parse_int=_Raw, parse_constant=_no_constant,
                           object_pairs_hook=lambda pairs: ("obj", pairs))
    try:
        obj, _ = dec.raw_decode(value.lstrip(" \t\n\r"))
    except ValueError:
        return "bad_json", None
    if not (isinstance(obj, tuple) and obj and obj[0] == "obj"):
        return "bad_json", None
    pairs = obj[1]
    out: dict = {}
    for k, v in pairs:
        if k not in fields:
            return "bad_field", None
        if isinstance(v, (tuple, list)):
            return "bad_field", None
        if v is True:
            v = "true"
        elif v is False:
            v = "false"
        out[k] = v
    for r in required:
        if out.get(r) is None:
            return "missing_field", None
    return None, {f: (None if out.get(f) is None else str(out.get(f))) for f in fields}


def normalize(value: str | None) -> str | None:
    if value is None:
        return None
    s = value.strip("".join(chr(c) for c in range(0x21)))
    return s.lower() if s else None


def mask_one(text: str, term: str) -> tuple[str, int]:
    low, key = text.translate(_ASCII_LOWER), term.translate(_ASCII_LOWER)

    def boundary(p: int) -> bool:
        left = p > 0 and is_word(text[p - 1])
        right = p < len(text) and is_word(text[p])
        return left != right

    out, hits, done, i = [], 0, 0, low.find(key)
    while i >= 0:
        end = i + len(key)
        if boundary(i) and boundary(end):
            out += [text[done:i], "***"]
            done, hits, i = end, hits + 1, low.find(key, end)
        else:
            i = low.find(key, i + 1)
    return "".join(out) + text[done:], hits


def mask(text: str | None, terms: list[str]) -> str | None:
    if text is None:
        return None
    for t in sorted(terms, key=lambda w: w.encode("utf-8")):
        if t.translate(_ASCII_LOWER) in text.translate(_ASCII_LOWER):
            text, _ = mask_one(text, t)
    return text


class Model:
    def __init__(self, base_dir: str):
        self.msg_events = events(read(base_dir, "chat_messages"))
        self.block_events = events(read(base_dir, "block_events"))
        self.word_events = events(read(base_dir, "word_events"))
        self.messages = {}
        self.msg_reason = {}
        for e in self.msg_events:
            reason, f = decode(e["text_value"], ["from", "to", "text"], ["to"])
            self.msg_reason[e["seq"]] = reason
            if reason is None:
                self.messages[e["seq"]] = dict(seq=e["seq"], key=e["key"], ts=e["ts"], partition_no=e["partition_no"],
                                               sender=f["from"], recipient=f["to"], text=f["text"])
        self.edges: dict[tuple, int] = {}
        self.blocks = []
        for e in self.block_events:
            reason, f = decode(e["text_value"], ["blockingUser", "blockedUser"], ["blockingUser", "blockedUser"])
            if reason is None:
                k = (f["blockingUser"], f["blockedUser"])
                self.blocks.append((e["seq"], k))
                self.edges[k] = min(self.edges.get(k, e["seq"]), e["seq"])
        self.terms: dict[str, int] = {}
        for e in self.word_events:
            w = normalize(e["text_value"])
            if w:
                self.terms[w] = min(self.terms.get(w, e["seq"]), e["seq"])

    def verdict(self, m: dict, as_of: bool = True):
        seq = m["seq"]
        since = self.edges.get((m["recipient"], m["sender"]))
        if m["sender"] is not None and since is not None and (not as_of or since <= seq):
            return "blocked", None
        terms = [w for w, s in self.terms.items() if not as_of or s <= seq]
        return "delivered", mask(m["text"], terms)

    def moderate(self, as_of: bool = True) -> dict[int, tuple]:
        out = {}
        for seq, m in self.messages.items():
            status, text = self.verdict(m, as_of)
            if status == "delivered":
                out[seq] = (m["key"], m["sender"], m["recipient"], text)
        return out

    def audit(self) -> dict[int, tuple]:
        out = {}
        for e in self.msg_events:
            seq = e["seq"]
            if self.msg_reason[seq] is not None:
                out[seq] = ("malformed", None, None, None)
                continue
            m = self.messages[seq]
            status, text = self.verdict(m)
            masked = None if status != "delivered" else (text != m["text"])
            out[seq] = (status, masked, m["sender"], m["recipient"])
        return out
