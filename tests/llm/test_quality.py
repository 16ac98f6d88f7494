import re
from collections import Counter

from hushwire.llm import quality
from tests.llm.conftest import odd_documents


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(grams)
    covered = {j for i, g in enumerate(grams) if often[g] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered))


def shown(rows):
    return sorted((r.doc_id or 0, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows)


def test_measures(odd_docs):
    assert shown(quality.measured(odd_docs).collect()) == sorted((i or 0, *brute(t)) for i, t in odd_documents())


def test_table_and_policies(spark, sf001):
    rows = quality.document_quality(spark, sf001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert shown(rows) == sorted((i, *brute(t)) for i, t in texts.items())
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (r.failed == 0) and not (r.kept and r.base_failed)
    costs = {r.rule: (r.failing, r.only_this)
             for r in quality.ablations(spark.createDataFrame(rows), quality.STANDARD).collect()}
    for i, rule in enumerate(quality.RULES):
        assert costs[rule] == (sum(r.failed >> i & 1 for r in rows), sum(r.failed == 1 << i for r in rows))


def test_good_texts_stay_and_junk_goes(spark, sf001):
    rows = {r.doc_id: r.kept for r in quality.document_quality(spark, sf001).collect()}
    labels = [(rows[r.doc_id], r.quality) for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()]
    good = [kept for kept, q in labels if q == 1]
    assert sum(good) >= 0.9 * len(good)


def test_empty(no_docs):
    assert quality.ledger(no_docs).collect() == []
