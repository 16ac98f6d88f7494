import zlib

import numpy as np
import pytest

from hushwire.llm import rans, token_files
from hushwire.llm.tables import saved
from hushwire.llm.tokens import load_tokenizer, tokenizer_file
from tests.llm.conftest import odd_documents


@pytest.mark.parametrize("n,top", [(0, 9), (1, 9), (7, 1), (1000, 5), (70_000, 50_000), (2_600_000, 200_000)])
def test_round_trip(n, top):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.zipf(1.3, n), top).astype(np.uint32)
    data = rans.encode(ids)
    segment = rans.Segment(data)
    assert np.array_equal(segment.decode(), ids)
    if n > rans.LANES * rans.STEPS:  # a part decodes without those before it
        assert len(segment.parts) > 1
        last = segment.decode_part(*segment.parts[-1])
        assert np.array_equal(last, ids[-len(last):])


def test_damage_is_found():
    data = bytearray(rans.encode(np.arange(5000, dtype=np.uint32)))
    data[-3] ^= 1
    with pytest.raises(ValueError):
        rans.Segment(bytes(data))


def test_documents(spark, odd_docs, no_docs):
    path = tokenizer_file("byte_bpe_50k.json")
    t = load_tokenizer(path)
    want, at = [], 0
    for i, text in sorted(odd_documents(), key=lambda r: (r[0] is not None, r[0], r[1] or "")):
        ids = [*t.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    segments = saved(token_files.token_segments(odd_docs, path, segment=500), "test-segments")
    assert segments.count() > 2
    got = token_files.read_documents(segments).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want
    assert token_files.read_documents(saved(token_files.token_segments(no_docs, path), "test-none")).collect() == []
