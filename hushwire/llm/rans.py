"""Static range asymmetric numeral system for arrays of token ids.

A segment of ids has one frequency table, shared by its blocks.  Each block is
coded on its own by many interleaved coder states ("lanes"), one step at a time
for all lanes, so that both directions run as array operations.  Checkpoints
inside a block hold the lanes' states and the place in the data, so that a
reader can start at any of them.  Checksums cover the table and every block.

Layout of a segment, all numbers little-endian::

    "TRNS"  u32 ids   u32 symbols   u32 table bytes   u32 crc of the table
    table   zlib of symbols as u32 steps, then frequencies as u32
    blocks  u32 ids   u32 lanes   u32 steps between checkpoints   u32 words   u32 crc of what follows
            u32 word offset for each checkpoint   u64 state for each checkpoint and lane   u32 words
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TRNS"
BITS = 18  # frequencies add up to 2 ** BITS, which also bounds the distinct ids of a segment
LOW = np.uint64(1 << 31)  # states stay in [LOW, LOW << 32)
BLOCK = 1 << 20
LANES = 2048
STEPS = 256
HEAD, BLOCK_HEAD = struct.Struct("<4s4I"), struct.Struct("<5I")
WORD = np.uint64(32)


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale positive counts to frequencies of at least 1 that add up to 2 ** BITS."""
    if len(counts) > 1 << BITS:
        raise ValueError(f"a segment holds at most {1 << BITS} distinct ids")
    spare = (1 << BITS) - len(counts)
    freq = 1 + (counts.astype(np.float64) * (spare / counts.sum())).astype(np.int64)
    freq[np.argmax(counts)] += (1 << BITS) - freq.sum()
    return freq.astype(np.uint64)


def _encode_block(index: np.ndarray, freq: np.ndarray, start: np.ndarray) -> bytes:
    n = len(index)
    lanes = max(1, min(LANES, n // 64))
    steps = -(-n // lanes)
    state = np.full(lanes, LOW, np.uint64)
    words, sizes = [None] * steps, np.zeros(steps, np.int64)
    saved = [None] * (-(-steps // STEPS))
    f_all, c_all = freq[index], start[index]
    limit = f_all << np.uint64(63 - BITS)
    for t in range(steps - 1, -1, -1):
        a, b = t * lanes, min(n, (t + 1) * lanes)
        x, f = state[:b - a], f_all[a:b]
        full = np.flatnonzero(x >= limit[a:b])
        out = x[full]
        words[t] = out.astype(np.uint32)  # the low half
        sizes[t] = len(out)
        x[full] = out >> WORD
        q = x // f
        state[:b - a] = (q << np.uint64(BITS)) + (x - q * f) + c_all[a:b]
        if t % STEPS == 0:
            saved[t // STEPS] = state.copy()
    offsets = (np.cumsum(sizes) - sizes)[::STEPS].astype("<u4")
    body = offsets.tobytes() + np.concatenate(saved).astype("<u8").tobytes() + np.concatenate(words).astype("<u4").tobytes()
    return BLOCK_HEAD.pack(n, lanes, STEPS, int(sizes.sum()), zlib.crc32(body)) + body


def encode(ids: np.ndarray) -> bytes:
    """The segment for an array of non-negative ids."""
    if not len(ids):
        return HEAD.pack(MAGIC, 0, 0, 0, 0)
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    place = np.cumsum(counts > 0) - 1
    index, counts = place[ids], counts[symbols]
    freq = frequencies(counts)
    start = np.cumsum(freq) - freq
    table = zlib.compress(np.diff(symbols.astype(np.int64), prepend=0).astype("<u4").tobytes()
                          + freq.astype("<u4").tobytes(), 1)
    blocks = [_encode_block(index[i:i + BLOCK], freq, start) for i in range(0, len(ids), BLOCK)]
    return HEAD.pack(MAGIC, len(ids), len(symbols), len(table), zlib.crc32(table)) + table + b"".join(blocks)


class Segment:
    """Reads a segment; each (block, checkpoint) can be decoded on its own."""

    def __init__(self, data: bytes):
        magic, self.n, symbols, size, crc = HEAD.unpack_from(data)
        table = data[HEAD.size:HEAD.size + size]
        if magic != MAGIC or zlib.crc32(table) != crc:
            raise ValueError("not a token segment, or its table is damaged")
        self.data, self.parts = data, []
        if not self.n:
            return
        both = np.frombuffer(zlib.decompress(table), "<u4").reshape(2, symbols)
        self.freq = both[1].astype(np.uint64)
        self.start = np.cumsum(self.freq) - self.freq
        self.symbols = np.cumsum(both[0], dtype=np.uint32)
        self.slots = np.repeat(np.arange(symbols, dtype=np.uint32), both[1])
        at = HEAD.size + size
        while at < len(data):
            n, lanes, every, words, crc = BLOCK_HEAD.unpack_from(data, at)
            at += BLOCK_HEAD.size
            points = -(-(-(-n // lanes)) // every)
            size = 4 * points + 8 * points * lanes + 4 * words
            if zlib.crc32(data[at:at + size]) != crc:
                raise ValueError("a block of a token segment is damaged")
            self.parts += [(at, n, lanes, every, words, points, k) for k in range(points)]
            at += size

    def decode_part(self, at: int, n: int, lanes: int, every: int, words: int, points: int, k: int) -> np.ndarray:
        """The ids from checkpoint ``k`` of a block up to the next one."""
        offset = int(np.frombuffer(self.data, "<u4", points, at)[k])
        at += 4 * points
        state = np.frombuffer(self.data, "<u8", lanes, at + 8 * lanes * k).copy()
        read = np.frombuffer(self.data, "<u4", words, at + 8 * lanes * points)
        begin, end = k * every * lanes, min(n, (k + 1) * every * lanes)
        out = np.empty(end - begin, np.uint32)
        mask = np.uint64((1 << BITS) - 1)
        for a in range(begin, end, lanes):
            b = min(end, a + lanes)
            x = state[:b - a]
            slot = x & mask
            s = self.slots[slot]
            out[a - begin:b - begin] = s
            x = self.freq[s] * (x >> np.uint64(BITS)) + slot - self.start[s]
            low = np.flatnonzero(x < LOW)
            x[low] = (x[low] << WORD) | read[offset:offset + len(low)]
            offset += len(low)
            state[:b - a] = x
        return self.symbols[out]

    def decode(self) -> np.ndarray:
        return np.concatenate([np.empty(0, np.uint32), *[self.decode_part(*p) for p in self.parts]])
