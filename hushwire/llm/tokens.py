"""Token ids of whole texts, encoding each distinct piece of text once.

Running text repeats its words, so most of an encoder's work is repetition.
``PieceEncoder`` cuts a text at single spaces, encodes pieces it has not met
yet in bulk, and joins the stored ids.  The result equals encoding the text in
one go: a tokenizer that splits words before merging never merges across a
space that follows a non-space character.  Texts with other spacing, or with
the text of a special token, are encoded as a whole.

A new piece of Latin words, punctuation and single line breaks is put together
from those units, since such a tokenizer splits there too.  New units go
straight to the merge rules, which takes a fraction of a full encoding.
"""

from __future__ import annotations

import os
import re

import numpy as np

from hushwire.llm.tables import clear_between_passes

MAX_PIECES = 1_000_000  # distinct pieces kept per Python worker; beyond that the store starts afresh
LINE = 64  # pieces encoded in one line
FIRST = "\0"  # marks a piece without a space before it, such as the one that opens a text
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿŒœ"
MARKS = r"!-&(-/:-@\[-`{-~"  # no apostrophe: tokenizers keep endings such as 's together
UNITS = re.compile(f"[{LETTERS}]+|[{MARKS}]+|\n")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str):
    """The tokenizer, kept for the worker's life; one thread, since Spark runs a task per core."""
    if path not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        _loaded[path] = Tokenizer.from_file(path)
    return _loaded[path]


_loaded: dict = {}
_encoders: dict = {}
clear_between_passes(_loaded.clear)
clear_between_passes(_encoders.clear)


class PieceEncoder:
    """Encodes texts to ids of ``dtype`` (little-endian), without begin or end tokens."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        added = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special}
        self.special = list(added)
        self.mark, self.mark_id = next(iter(added.items()), (None, -1))
        self.pieces: dict[str, bytes] = {}
        self.spelling = {ord(c): self._spelled(c) for c in map(chr, range(0x180)) if c == " " or UNITS.match(c)}

    @staticmethod
    def of(path: str) -> PieceEncoder:
        if path not in _encoders:
            _encoders[path] = PieceEncoder(path)
        return _encoders[path]

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _spelled(self, character: str) -> str:
        """A character as the merge rules see it; empty where the tokenizer drops it."""
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(character) if normalizer else character
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _unit(self, unit: str) -> bytes:
        ids = self.pieces.get(unit)
        if ids is None:
            text = (unit[1:] if unit[0] == FIRST else " " + unit).translate(self.spelling)
            tokens = self.tokenizer.model.tokenize(text) if text else []
            ids = self.pieces[unit] = b"".join([t.id.to_bytes(self.dtype.itemsize, "little") for t in tokens])
        return ids

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces: from their units where they have no other characters."""
        others = []
        for piece in pieces:
            opens = piece[0] == FIRST
            units = UNITS.findall(piece)
            if sum(map(len, units)) + opens < len(piece) or piece[0] == "\n" or "\n\n" in piece:
                others.append(piece)
            elif len(units) > 1 or opens:
                self.pieces[piece] = b"".join(
                    [self._unit(u if i == 0 and not opens else FIRST + u) for i, u in enumerate(units)])
            else:
                self._unit(piece)
        self._learn_others(others)

    def _learn_others(self, pieces: list[str]) -> None:
        """Encode pieces in short lines, each piece followed by a special token."""
        lines = [pieces[i:i + LINE] for i in range(0, len(pieces), LINE)]
        for at in range(0, len(lines), 1000):
            some = lines[at:at + 1000]
            texts = ["".join([p[1:] + self.mark if p[0] == FIRST else " " + p + self.mark for p in x]) for x in some]
            for part, encoded in zip(some, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
                ids = np.array(encoded.ids, self.dtype)
                ends = (np.flatnonzero(ids == self.mark_id) * self.dtype.itemsize).tolist()
                data, start = ids.tobytes(), 0
                for piece, stop in zip(part, ends, strict=True):
                    self.pieces[piece] = data[start:stop]
                    start = stop + self.dtype.itemsize

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes."""
        if len(self.pieces) > MAX_PIECES:
            self.pieces.clear()
        known, rows, new = self.pieces.get, [], set()
        for text in texts:
            if not self.mark or FIRST in text or any(s in text for s in self.special):
                rows.append(([None], [], [0]))
                continue
            pieces = (FIRST + text).split(" ")
            ids = list(map(known, pieces))
            gaps = [i for i, x in enumerate(ids) if x is None] if None in ids else []
            new.update([pieces[i] for i in gaps])
            rows.append((ids, pieces, gaps))
        # an empty piece or one that ends in white space would merge with the space after it
        self._learn([p for p in new if p == FIRST or p and not p[-1].isspace()])
        out = []
        for text, (ids, pieces, gaps) in zip(texts, rows, strict=True):
            for i in gaps if pieces else ():
                ids[i] = known(pieces[i])
            out.append(self.whole(text) if gaps and None in ids else b"".join(ids))
        return out
