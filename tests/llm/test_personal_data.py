"""All addresses and numbers here are made up for the tests."""

import hashlib
import re

import numpy as np
import pytest

from hushwire.llm import personal_data as pd
from hushwire.llm.tagger import Tagger
from tests.llm.conftest import odd_documents, prose

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
ITEMS = ["a.b-c@x-1.org", "@x.org", "a@b", "a@b@c.de", "x@y.z_u@v.w", "a@b.co_m@x.y", "1.2.3.4", "1.2.3.256", "1.2.3.4.5.6.7.8", "0001.2.3.4",
         "4111 1111-1111 1111", "4111111111111112", "41111111111111111111111", "+1 (017) 555-7713", "+12", "+1 2 3", "+++49 30 1234567)", "5  6"]


def brute(text):
    spans = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text or ""):
            digits = [int(d) for d in re.sub("[^0-9]", "", m[0])]
            total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 13 <= len(digits) <= 19 and total % 10 == 0 or kind == 3 and 9 <= len(digits) <= 15):
                spans.append((kind, *m.span()))
    return spans


def digest(spans):
    return hashlib.sha256(",".join(f"{pd.KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans)).encode()).hexdigest()


def test_patterns():
    rng = np.random.default_rng(5)
    for _ in range(3000):
        text = "".join(rng.choice([*ITEMS, " ", "-", ".", "é", "word", "\n", "7"], 6))
        assert pd.by_pattern(text) == brute(text)
    for run in ("x" * 300_000, "1" * 300_000, "+1 " + " " * 300_000, "1." * 150_000, "a@" * 150_000):
        pd.by_pattern(run)


def test_gradients():
    rng = np.random.default_rng(3)
    tagger = Tagger.untrained(7, 3, 4)
    tagger.weights = [w.astype(np.float64) for w in tagger.weights]
    chars, tags = rng.integers(0, 7, (6, 5)), rng.integers(0, 4, (6, 5))
    _, gradients = tagger.gradient(chars, tags)
    for w, g in zip(tagger.weights, gradients, strict=True):
        at = tuple(rng.integers(0, n) for n in w.shape)
        losses = []
        for step in (1e-2, -2e-2):
            w[at] += step
            losses.append(tagger.gradient(chars, tags)[0])
        w[at] += 1e-2
        assert abs((losses[0] - losses[1]) / 2e-2 - g[at]) < 2e-3


@pytest.fixture(scope="module")
def tagger():
    return pd.trained([prose(i, 40)[:128] for i in range(400)])


def test_tagger_on_lessons_it_has_not_seen(tagger):
    rng = np.random.default_rng(99)
    lessons = [pd.lesson(prose(1000 + i, 40)[:128], rng, 128) for i in range(500)]
    got, want = tagger.decode(np.array([c for c, _ in lessons]).T).T, np.array([t for _, t in lessons])
    assert (got == want).mean() > 0.97
    assert ((got > 0) & (want > 0)).sum() > 0.9 * (want > 0).sum()


def test_other_notations_anywhere_in_a_long_text(tagger):
    """What the patterns miss is found wherever windows meet, at its place in the whole text."""
    items = {0: "jane.miller (at) example.org", 2: "7231 9921 0034 1177", 3: "0049 (170) 555-1234"}
    found = 0
    for shift in range(0, 96, 8):
        text, want = prose(7, 200)[:700 + shift] + " ", []
        for kind, item in items.items():
            want.append((kind, len(text), len(text) + len(item)))
            text += item + " " + re.sub("[0-9]", "", prose(kind, 90)) + " "
        spans = pd.by_tagger([text], tagger)[0]
        found += sum(any(k == q and a < f and e < b for q, e, f in spans) for k, a, b in want)
    assert found >= 0.85 * 12 * len(items)


def test_table(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = pd.document_personal_data(spark, sf001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        want = brute(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == i for k, _, _ in want) for i in range(4)]
        assert r.base_sha256 == digest(want)
        assert {f"{pd.KINDS[k]}:{a}:{b}" for k, a, b in want} <= set(r.spans.split(","))


def test_odd_documents(odd_docs, no_docs):
    rows = pd.personal_data(odd_docs).collect()
    assert sorted((r.doc_id or 0, [tuple(s) for s in r.base]) for r in rows) == sorted((i or 0, sorted(brute(t))) for i, t in odd_documents())
    assert pd.personal_data(no_docs).collect() == []
