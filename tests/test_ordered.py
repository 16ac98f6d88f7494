"""Global ranks, running sums and as-of lookups split by key range, against brute force."""

import bisect
import random

from pyspark.sql import functions as F

from hushwire import jobs
from hushwire.operators import masking, ordered, rules
from hushwire.plans.moderation import Feeds


def test_range_of_counts_bounds_at_or_below(spark):
    bounds = [3, 7, 7 + 1, 20]
    df = spark.createDataFrame([(v,) for v in range(-2, 25)], "v bigint")
    got = {r["v"]: r["g"] for r in df.select("v", ordered.range_of(F.col("v"), bounds).alias("g")).collect()}
    for v, g in got.items():
        assert g == bisect.bisect_right(bounds, v)


def test_ordered_scan_matches_sorted_python(spark):
    rnd = random.Random(5)
    # unicode, a prefix of another word, an empty string: byte order must decide
    words = sorted({"".join(rnd.choice("abzé中 ") for _ in range(rnd.randint(0, 4))) for _ in range(300)})
    words += ["ab", "abc", "\U0001f600", "￿"]
    words = list(dict.fromkeys(words))
    data = [(w, rnd.randint(0, 9)) for w in words]
    df = spark.createDataFrame(data, "w string, n bigint")
    bounds = sorted({w for w in rnd.sample(words, 12)}, key=lambda w: w.encode("utf-8"))
    got = ordered.ordered_scan(df, "w", rank="rank", sums={"total": "n"}, bounds=bounds).collect()
    order = sorted(data, key=lambda r: r[0].encode("utf-8"))
    running, want = 0, {}
    for i, (w, n) in enumerate(order, 1):
        running += n
        want[w] = (i, running)
    assert len(got) == len(data)
    assert {r["w"]: (r["rank"], r["total"]) for r in got} == want


def test_asof_last_matches_brute_force(spark):
    rnd = random.Random(9)
    rights = sorted(rnd.sample(range(0, 2000), 60))
    right = [(k, i + 1) for i, k in enumerate(rights)]
    lefts = list(dict.fromkeys(rnd.sample(range(-50, 2100), 400) + rights[:5]))  # some keys tie a right key
    left = spark.createDataFrame([(k, f"r{k}") for k in lefts], "seq bigint, tag string")
    rdf = spark.createDataFrame(right, "since bigint, count bigint").withColumn("version", F.col("since"))
    for bounds in ([], [100, 900, 1500], list(range(50, 2100, 50))):
        got = {r["seq"]: (r["tag"], r["count"], r["version"])
               for r in ordered.asof_last(left, rdf, "seq", "since", ["count", "version"], bounds=bounds).collect()}
        assert len(got) == len(lefts)
        for k in lefts:
            i = bisect.bisect_right(rights, k)
            want = (f"r{k}", i or None, rights[i - 1] if i else None)
            assert got[k] == want, (bounds, k)


def test_dictionary_asof_plans_agree(spark, sf0001, odd_dir):
    for base in (sf0001, odd_dir):
        f = Feeds(spark, base)
        small = masking.dictionary_asof(f.messages(), f.terms()).collect()
        large = masking.dictionary_asof(f.messages(), f.terms(), max_broadcast_terms=0).collect()
        assert sorted(map(tuple, small)) == sorted(map(tuple, large))


def test_dictionary_growth_is_running_count(spark, odd_dir):
    terms = jobs.dictionary(spark, odd_dir).collect()
    growth = {r["since"]: r for r in rules.dictionary_growth(jobs._feeds(spark, odd_dir).terms()).collect()}
    for since, r in growth.items():
        assert r["new_terms"] == sum(1 for t in terms if t["since"] == since)
        assert r["terms_in_force"] == sum(1 for t in terms if t["since"] <= since)
