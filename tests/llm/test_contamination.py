import re
from hashlib import sha256

import numpy as np

from hushwire.llm import contamination as c
from hushwire.llm.tables import saved
from tests.llm.conftest import odd_documents, prose


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute(docs, items):
    windows = {}
    for i, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(str(i))
    sizes, out = {len(w) for w in windows}, []
    for i, t in docs:
        w, hit, found = words(t), set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if (own := windows.get(tuple(w[k:k + n]))) is not None:
                    hit |= set(range(k, k + n))
                    found |= own
        out.append((i or 0, len(w), len(hit), sorted(found)))
    return sorted(out)


def test_odd_documents(spark, odd_docs, no_docs):
    texts = [t for _, t in odd_documents()]
    items = [(1, texts[0][50:300]), (2, "One-two  THREE"), (2, texts[3]), (10, None), (11, "..."), (12, "word"),
             (13, prose(99, 40)), (14, texts[11][5000:5400]), (14, texts[11][5000:5400])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = c.contamination(odd_docs, bench).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in rows) == brute(odd_documents(), items)
    assert c.contamination(no_docs, bench).collect() == []
    assert {r.n_hit for r in c.contamination(odd_docs, bench.limit(0)).collect()} == {0}


def test_table(spark, sf001):
    read = lambda t: [tuple(r) for r in spark.read.parquet(f"{sf001}/{t}.parquet").selectExpr(
        "doc_id" if t == "documents" else "item_id", "text").collect()]
    want = [(i, n, hit, len(items), sha256(",".join(items).encode()).hexdigest(), hit > 0)
            for i, n, hit, items in brute(read("documents"), read("benchmark"))]
    assert sorted(map(tuple, c.document_contamination(spark, sf001).collect())) == want
    assert any(w[5] for w in want)


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "a silver x y key z opens"), (2, "key a b c d e f silver opens"), (3, "silver key"),
                                  (4, "opens"), (5, "the silver key opens")], "doc_id long, text string")
    asked = spark.createDataFrame([("p", "silver key opens")], "item_id string, text string")
    index = saved(c.build_index(docs.coalesce(1), segment=9), "test-index")
    listed = {(r.segment, i): d for r in index.where("word is null").collect() for i, d in enumerate(r.doc_ids)}
    got = {(listed[r.segment, r.place], r.start, r.length, r.exact) for r in c.search(index, asked, reach=5).collect()}
    assert got == {(1, 1, 6, False), (5, 1, 3, True)}


def test_intersection_starts_anywhere():
    assert c.exact([np.array([1, 5, 9]), np.array([2, 10])]).tolist() == [1, 9]
