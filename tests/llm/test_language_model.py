import math
import zlib
from collections import Counter

import numpy as np
import pytest

from hushwire.llm import language_model as lm
from hushwire.llm.tables import saved
from tests.llm.conftest import odd_documents


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def check(rows, docs):
    """Counts and base scores against plain sums; returns the rows by id."""
    train = Counter(w for i, t in docs if zlib.crc32(str(i or "").encode()) % 7 != 2 for w in tokens(t))
    total = sum(train.values())
    want = sorted((i or 0, len(tokens(t)), sum(train[w] > 0 for w in tokens(t)),
                   sum(math.log10((train[w] + 1) / (total + len(train) + 1)) for w in tokens(t))) for i, t in docs)
    got = sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.base_score) for r in rows)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want])
    assert {r.train_tokens for r in rows} == {total}


@pytest.mark.parametrize("head", [lm.HEAD, 1500])
def test_table(spark, sf001, monkeypatch, head):
    monkeypatch.setattr(lm, "HEAD", head)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    rows = lm.document_scores(spark, sf001).collect()
    check(rows, docs)
    test = [r for r in rows if r.held_out]
    assert len(test) > 10 and sum(r.score for r in test) > sum(r.base_score for r in test)


def test_odd_documents(spark, odd_docs, no_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/a/documents.parquet")
    check(lm.document_scores(spark, f"{tmp_path}/a").collect(), odd_documents())
    no_docs.write.parquet(f"{tmp_path}/b/documents.parquet")
    assert lm.document_scores(spark, f"{tmp_path}/b").collect() == []


def test_probabilities_add_up_to_one(odd_docs):
    counts = saved(lm.word_counts(odd_docs), "test-counts")
    s = lm.train(odd_docs, counts)
    every = np.arange(s.model.size)
    p = np.exp(s.model.log_probability(every, np.full_like(every, 3), np.full_like(every, 5)))
    assert p.sum() == pytest.approx(1, abs=1e-4)


def test_learns_contexts_of_all_words(spark):
    """Invented pairs of 3,000 equally frequent words: the model expects the second one after the first."""
    rng = np.random.default_rng(3)
    pairs = [" ".join(f"a{i} b{i}" for i in rng.permutation(1500)) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(pairs)), "doc_id long, text string").coalesce(1)
    counts = saved(lm.word_counts(docs), "test-counts")
    s = lm.train(docs, counts)
    first, second = (s.token[s.places([f"{x}{i}".encode() for i in range(1500)])] for x in "ab")
    right = s.model.log_probability(second, first, np.roll(second, 1))
    wrong = s.model.log_probability(np.roll(second, 7), first, np.roll(second, 1))
    assert len({*first, *second}) == 3000 and (right > wrong).mean() > 0.6
