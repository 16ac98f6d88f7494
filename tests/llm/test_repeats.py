import random
from collections import Counter
from hashlib import sha256

import pytest

from hushwire.llm import repeats
from tests.llm.conftest import odd_documents, prose


def brute(docs):
    texts = [(t or "").encode() for _, t in docs]
    often = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    out = []
    for (doc, _), t in zip(docs, texts, strict=True):
        gone = bytearray(len(t))
        for i in range(len(t) - 399):
            if often[t[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc or 0, len(t), sum(gone), spans, sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()))
    return sorted(out)


def found(spark, docs, tmp_path):
    df = docs if hasattr(docs, "write") else spark.createDataFrame(docs, "doc_id long, text string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    return sorted((r[0] or 0, *r[1:]) for r in repeats.document_repeats(spark, str(tmp_path)).collect())


def test_odd_documents(spark, odd_docs, no_docs, tmp_path):
    assert found(spark, odd_docs, tmp_path / "a") == brute(odd_documents())
    assert found(spark, no_docs, tmp_path / "b") == []


def test_table(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert sorted(map(tuple, repeats.document_repeats(spark, sf001).collect())) == brute(docs)


@pytest.mark.parametrize("bucket,block,chunk", [(repeats.BUCKET, repeats.BLOCK, 700), (3, 2000, 1 << 20)])
def test_passages_with_edits_and_periods(spark, tmp_path, monkeypatch, bucket, block, chunk):
    """Invented passages at lengths around the limit, edited copies, and periodic texts."""
    for name, value in (("BUCKET", bucket), ("BLOCK", block), ("CHUNK", chunk)):
        monkeypatch.setattr(repeats, name, value)
    rng, docs = random.Random(9), []
    passage = prose(1, 400)
    for i in range(60):
        a, n = rng.randrange(300), rng.choice([398, 399, 400, 401, 450, 900])
        text = prose(i + 10, rng.randint(0, 60)) + passage[a:a + n] + prose(i + 90, rng.randint(0, 60))
        if i % 3 == 0:
            at = rng.randrange(len(text))
            text = text[:at] + "#" + text[at + 1:]
        docs.append((i, text))
    docs += [(100, "ab" * 390), (101, "z" * 1500), (102, "é" * 450), (103, "ab" * 199 + "c"), (104, ("line of text\n" * 70))]
    assert found(spark, docs, tmp_path / "c") == brute(docs)


def brute_words(texts, n):
    often = Counter(tuple(w[i:i + n]) for w in map(str.split, texts) for i in range(len(w) - n + 1))
    out = {}
    for text in texts:
        w = text.split()
        gone = {j for i in range(len(w) - n + 1) if often[tuple(w[i:i + n])] > 1 for j in range(i, i + n)}
        if gone:
            out[text] = [x for j, x in enumerate(w) if j not in gone]
    return out


def test_words_in_a_row(spark):
    """Invented passages around the limit of words, with other spaces, edits and periods."""
    rng, texts, passage = random.Random(5), [], prose(1, 400).split()
    for i in range(60):
        a, n = rng.randrange(300), rng.choice([49, 50, 51, 52, 90])
        part = passage[a:a + n]
        if i % 4 == 0:
            part[rng.randrange(len(part))] = "edited"
        texts.append(f"{prose(i + 10, rng.randint(1, 60))} {rng.choice([' ', chr(10)]).join(part)} {prose(i + 90, rng.randint(1, 60))}")
    texts += ["a b " * 60, "a " * 51, "é " * 52, "", "x" * 900, f"  {' '.join(passage[:60])}\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    keys = {r.k: r.text for r in docs.select("text", repeats.text_key(docs.text).alias("k")).collect()}
    got = {keys[r.text_key]: r.kept.split() for r in repeats.without_repeated_words(docs, 51).collect()}
    assert got == brute_words(texts, 51)


def test_scripts_without_spaces(spark):
    """Invented strings of characters that are words by themselves."""
    shared = "".join(chr(0x4e00 + i * 37) for i in range(60))
    docs = spark.createDataFrame([(1, "一二" + shared + "三"), (2, "四" + shared), (3, shared[:50])], "doc_id long, text string")
    assert sorted(r.kept for r in repeats.without_repeated_words(docs, 51).collect()) == sorted(["一二三", "四"])


def test_cover():
    for n in (3, 32, 57):
        cover = repeats.difference_cover(n)
        assert {(a - b) % n for a in cover for b in cover} == set(range(n))
