"""Masking gives the same texts whichever way candidate terms reach the rows."""

import random

import pytest
from pyspark.sql import functions as F

from hushwire.operators import masking
from hushwire.plans import moderation as mod
from tests.model import mask


def test_words_are_masked_in_one_pass(spark):
    # made-up terms: 300 single words, all in the text, and a phrase that the text does not hold
    words = [f"w{i:03d}" for i in range(300)]
    terms = spark.createDataFrame([(w, 0) for w in [*words, "w007 w009"]], "word string, since bigint")
    rows, cands = masking.with_candidates(spark.createDataFrame([(1, " ".join(words))], "seq bigint, text string"), terms,
                                          "text", lambda d: d["since"] <= F.col("seq"))
    assert rows.select(F.size(masking._steps(F.col("text"), cands, False))).first()[0] == 1
    assert masking.mask_texts(rows, terms).first()["text"] == " ".join(["***"] * 300)


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle"])
def test_order_of_terms(spark, strategy):
    # made-up texts and terms of few different parts, so that terms often overlap
    draw = random.Random(5)
    parts = ["a", "B", "c", "é", " ", " ", " ", "+", "*", "-"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 25))) for _ in range(400)]
    terms = sorted({"".join(draw.choices(parts, k=draw.randint(1, 4))).lower().strip() for _ in range(60)} - {""})
    df = spark.createDataFrame(list(enumerate(texts)), "seq bigint, text string")
    table = spark.createDataFrame([(w, 0) for w in terms], "word string, since bigint")
    out = masking.mask_texts(df, table, strategy=strategy, out="masked", count_hits=True).collect()
    assert {r.text: r.masked for r in out} == {t: mask(t, terms) for t in texts}
    plain = masking.mask_texts(df, table, strategy=strategy, out="masked").collect()
    assert {r.seq: r.masked for r in plain} == {r.seq: r.masked for r in out}


def test_messages_keep_all_partitions(spark, scratch):
    # made-up messages, each read twice; together they are far smaller than one partition may be
    rows = spark.range(400).selectExpr("id % 200 as seq", "0 as partition_no", "id as log_offset", "timestamp_seconds(id % 200) as ts",
                                       "'room' as key", """encode('{"from":"a","to":"b","text":"hello"}', 'UTF-8') as value""")
    rows.write.parquet(f"{scratch}/chat_messages.parquet")
    messages = mod.Feeds(spark, scratch).messages()
    got = messages.groupBy(F.spark_partition_id()).count().collect()
    assert len(got) == int(spark.conf.get("spark.sql.shuffle.partitions")) and sum(r["count"] for r in got) == 200
