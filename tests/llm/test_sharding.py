import zlib

from hushwire.llm import sharding
from tests.llm.conftest import odd_documents


def placed(docs, shards=8):
    tree = sharding.even_tree(shards, per_rack=2, racks=2)
    return [r.asDict() for r in sharding.shard_documents(docs, tree, sharding.expanded(tree)).collect()]


def test_slots_sizes_and_growth(odd_docs):
    rows = placed(odd_docs)
    want = sorted((i or 0, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in odd_documents())
    assert sorted((r["doc_id"] or 0, r["size"], r["text_crc32"]) for r in rows) == want
    for shard in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 8) for r in rows)


def test_even_and_minimal_movement(spark):
    docs = spark.range(40_000).selectExpr("id as doc_id", "'t' as text")
    rows = placed(docs, 40)
    sizes = [sum(r["shard"] == s for r in rows) for s in range(40)]
    assert sum(sizes) == 40_000 and min(sizes) > 850 and max(sizes) < 1150
    assert 800 < sum(r["grown_shard"] == 40 for r in rows) < 1150


def test_weight_change_stays_in_its_subtrees(spark):
    tree = sharding.even_tree(8, per_rack=2, racks=2)
    heavier = [sharding.Shard(s.region, s.rack, s.shard, 3.0 if s.shard == 1 else 1.0) for s in tree]
    out = spark.range(20_000).select(sharding.shard_of(sharding.F.col("id"), tree).alias("a"),
                                     sharding.shard_of(sharding.F.col("id"), heavier).alias("b")).collect()
    assert any(r["a"] != r["b"] for r in out)
    # whoever moves between regions ends in the heavier one, whoever moves inside it in the heavier rack
    assert all(r["b"] < 4 for r in out if r["a"] // 4 != r["b"] // 4)
    assert all(r["b"] < 2 for r in out if r["a"] // 4 == r["b"] // 4 and r["a"] // 2 != r["b"] // 2)


def test_empty(no_docs):
    assert placed(no_docs) == []
