import math
import re
from collections import Counter

from pyspark.sql import functions as F

from hushwire.llm import lexical_search
from hushwire.llm.tables import noting_tables
from tests.llm.conftest import odd_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def brute(docs, items, top=20):
    counted = [(i, Counter(words(t))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    n, total = len(counted), sum(x for _, _, x in counted)
    holding = Counter(w for _, c, _ in counted for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, c, length in counted:
            m, score = 75 + 25 * length * n // total, 0
            for w in words(text):
                if c[w]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1)))
                    score += weight * (10 ** 9 * c[w] // (1000 * c[w] + 12 * m))
            if score > 0:
                scores.append((-score, i is not None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=repr)


def shown(df):
    return sorted((tuple(r) for r in df.select("item_id", "rank", "doc_id", "score").collect()), key=repr)


def test_table_against_all_scores(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    pairs = [[(r[0], r[1]) for r in x.collect()] for x in (docs.select("doc_id", "text"), items.select("item_id", "text"))]
    want = brute(*pairs)
    assert shown(lexical_search.benchmark_rankings(spark, sf001)) == want
    assert shown(lexical_search.ranked(docs, items, segment=5000)) == want


def test_odd_documents_and_queries(spark, odd_docs, no_docs):
    """Repeated and missing ids, equal scores, null texts and queries without a known word."""
    items = [(1, "river river stone"), (2, None), (3, ""), (4, "nowhere"), (5, odd_documents()[0][1]), (5, "the"), (None, "one ß b")]
    asked = spark.createDataFrame([(i, t, "x", "y") for i, t in items], "item_id long, text string, rank string, score string")
    for top in (1, 3, 20):
        assert shown(lexical_search.ranked(odd_docs, asked, top, segment=700)) == brute(odd_documents(), items, top)
    assert shown(lexical_search.ranked(no_docs, asked)) == []
    assert shown(lexical_search.ranked(odd_docs, asked.limit(0))) == []


def test_segments_are_stored_apart(spark, odd_docs):
    """Tasks load a file's segments together, so there is one in each."""
    asked, tables = spark.createDataFrame([(1, "river stone")], "item_id long, text string"), []
    with noting_tables(tables):
        lexical_search.ranked(odd_docs, asked, segment=700)
    grid = spark.read.parquet(next(t for t in tables if "term-grid" in t)).select(F.input_file_name().alias("file"))
    assert grid.count() == grid.distinct().count() > 3
