import random
from collections import defaultdict

import numpy as np

from hushwire.llm import packing
from hushwire.llm.tables import saved
from hushwire.llm.tokens import load_tokenizer, tokenizer_file
from tests.llm.conftest import odd_documents

FILE = "word_bpe_49k.json"


def check(rows, texts, size):
    """Every id in one piece, sequences gapless; returns the share of padding."""
    t = load_tokenizer(tokenizer_file(FILE))
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r.doc_id, r.doc_tokens].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    got = sorted(b"".join(x for _, x in sorted(v)) for v in docs.values())
    want = sorted(np.array([*t.encode(x or "", add_special_tokens=False).ids, 1], "<u2").tobytes() for x in texts)
    assert got == want
    for spots in sequences.values():
        at = 0
        for offset, length in sorted(spots):
            assert offset == at and length > 0
            at += length
        assert at <= size
    return 1 - sum(map(len, want)) / 2 / size / len(sequences)


def test_odd_documents(odd_docs, no_docs):
    path = tokenizer_file(FILE)
    docs = odd_docs.dropDuplicates(["doc_id"]).cache()
    tokens = saved(packing.tokenized(docs, path, size=128), "test-packing")
    padding = check(packing.pack(tokens, 2, 128).collect(), [r.text for r in docs.collect()], 128)
    assert padding < 0.02 and len(odd_documents())
    assert packing.pack(saved(packing.tokenized(no_docs, path), "test-none"), 2).collect() == []


def test_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").repartition(5)
    tokens = saved(packing.tokenized(docs, tokenizer_file(FILE)), "test-packing")
    assert check(packing.pack(tokens, 2).collect(), [r.text for r in docs.collect()], 2048) < 0.02


def test_plan_places_every_rank_once():
    rng = random.Random(3)
    for _ in range(60):
        size = rng.choice([16, 50, 128])
        histogram = {rng.randint(1, size - 1): rng.randint(1, 300) for _ in range(rng.randint(1, 30))}
        filled, covered, spots = defaultdict(int), defaultdict(int), defaultdict(list)
        for length, rank, count, start, part, sequence, offset in packing.plan(histogram, size, 4).tolist():
            for k in range(count):
                spots[sequence + k].append((offset, part))
                filled[sequence + k] += part
                covered[length, rank + k] += part
        assert covered == {(n, k): n for n, c in histogram.items() for k in range(c)}
        for s in spots.values():
            assert [a for a, _ in sorted(s)] == [sum(n for _, n in sorted(s)[:i]) for i in range(len(s))]
        assert max(filled.values()) <= size
        # what stays empty: gaps below the limit, and less than one more sequence
        assert sum(size - x for x in filled.values()) <= 4 * len(filled) + size
