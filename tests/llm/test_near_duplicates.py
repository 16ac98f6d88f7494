import random

from hushwire.llm import near_duplicates as nd
from tests.llm.conftest import odd_documents, prose


def brute(docs):
    """(doc_id, set size, smallest linked doc_id) by comparing all pairs."""
    sets = [nd.shingles(t) for _, t in docs]
    group = list(range(len(docs)))
    where = {}
    for i, s in enumerate(sets):
        for g in s:
            where.setdefault(g, []).append(i)
    for i, s in enumerate(sets):
        for j in {j for g in s for j in where[g] if j < i}:
            if group[i] != group[j] and 100 * len(s & sets[j]) >= 75 * len(s | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = lambda g: [d for (d, _), h in zip(docs, group, strict=True) if h == g and d is not None]
    return sorted((d or 0, len(s), min(ids(g), default=0)) for (d, _), s, g in zip(docs, sets, group, strict=True))


def shown(df):
    rows = df.collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in rows)


def test_odd_documents(odd_docs, no_docs):
    assert shown(nd.near_duplicates(odd_docs)) == brute(odd_documents())
    assert nd.near_duplicates(no_docs).collect() == []


def test_table(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert shown(nd.document_near_duplicates(spark, sf001)) == brute(docs)


def test_large_group_of_edited_copies(spark):
    """Copies that differ from each other in several words, and a chain of small changes."""
    rng, docs = random.Random(4), []
    base = prose(1, 200).split()
    for i in range(700):
        w = list(base)
        for _ in range(rng.randint(0, 5)):
            w[rng.randrange(len(w))] = f"edit{rng.random()}"
        docs.append((i, " ".join(w)))
    w = prose(2, 150).split()
    for i in range(700, 740):
        w[rng.randrange(len(w))] = f"step{i}"
        docs.append((i, " ".join(w)))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert shown(nd.near_duplicates(df)) == brute(docs)


def test_pairs_are_pruned_by_the_posterior():
    need = list(nd.least_matches().values())
    assert need == sorted(need) and 60 < need[-1] < 80
