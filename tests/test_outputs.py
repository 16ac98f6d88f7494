"""What the jobs write, and the rule and block reports, against plain Python on the odd tables."""

import json
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from hushwire import jobs
from hushwire.operators import masking, records
from hushwire.session import stored
from hushwire.sources import kafka
from tests.model import Model, mask, normalize, read


@pytest.fixture(scope="module")
def model(odd_dir):
    return Model(odd_dir)


def test_moderate_writes_records_and_rejects(spark, odd_dir, model, scratch):
    jobs.moderate(spark, odd_dir, f"{scratch}/out")
    rows = spark.read.parquet(f"{scratch}/out").collect()
    sent = {r.seq: (r.key, json.loads(r.value)) for r in rows if r.outcome == "delivered"}
    assert sent == {s: (k, {"from": a, "to": b, "text": t}) for s, (k, a, b, t) in model.moderate().items()}
    rejects = sorted(tuple(r) for r in jobs.reject_malformed(spark, odd_dir).collect())
    assert sorted((r.feed, r.seq, r.reason) for r in rows if r.outcome == "rejected") == [
        (feed, seq, reason) for feed, seq, _, _, reason in rejects] != []


def test_console_run_writes_rejected_lines(spark, odd_dir, scratch):
    out = jobs.moderate_console_files(spark, odd_dir, f"{scratch}/out").collect()
    written = spark.read.parquet(f"{scratch}/out/records").where("outcome = 'delivered'").count()
    lines = {r["line_id"]: r for r in read(odd_dir, "console_lines")}
    split = {}
    for i, r in lines.items():
        line = (r["line"] or "").removeprefix("﻿").removesuffix("\r")
        if ":" in line:
            split[i] = (r["file"].split("-")[0], line.split(":", 1)[1])
    bad = spark.read.parquet(f"{scratch}/out/lines").collect()
    assert {r.line_id for r in bad} == {i for i, r in lines.items() if r["line"] is not None} - set(split)
    terms = {w for topic, v in split.values() if topic == "censored_words" and (w := normalize(v))}
    assert len(out) == written > 0
    for r in out:
        text = json.loads(split[r.line_id][1]).get("text")
        assert r.text == mask(text, list(terms))


def test_strict_load(spark, odd_dir, scratch):
    with pytest.raises(records.MalformedRecordError, match="first at seq") as refused:
        jobs.validate_strict(spark, odd_dir, f"{scratch}/refused")
    assert refused.value.report.count() == 2
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{scratch}/refused/messages")
    now = datetime(2024, 1, 1)
    for feed, value in (("chat_messages", b'{"from":"a","to":"b","text":"made up"}'),
                        ("block_events", b'{"blockingUser":"a","blockedUser":"b"}')):
        spark.createDataFrame([(1, 0, 0, now, "k", value)],
                              "seq long, partition_no int, log_offset long, ts timestamp, key string, value binary"
                              ).write.parquet(f"{scratch}/in/{feed}.parquet")
    report = jobs.validate_strict(spark, f"{scratch}/in", f"{scratch}/loaded").collect()
    assert [(r.events, r.malformed) for r in report] == [(1, 0)] * 2
    assert spark.read.parquet(f"{scratch}/loaded/messages").first().text == "made up"
    assert spark.read.parquet(f"{scratch}/loaded/blocks").first().blocker == "a"


def test_block_checks_and_rates(spark, odd_dir, model):
    verdicts = {s: model.verdict(m)[0] for s, m in model.messages.items()}
    late = {r.seq for r in jobs.drop_blocked_asof(spark, odd_dir).collect()}
    assert late == {s for s, v in verdicts.items() if v == "delivered"}
    assert {r.seq for r in jobs.drop_blocked(spark, odd_dir).collect()} == {
        s for s, m in model.messages.items() if (m["recipient"], m["sender"]) not in model.edges}
    sent = Counter(m["sender"] for m in model.messages.values() if m["sender"] is not None)
    stopped = defaultdict(list)
    for s, m in model.messages.items():
        if verdicts[s] == "blocked":
            stopped[m["sender"]].append(m["recipient"])
    got = {r.sender: (r.messages, r.blocked, r.recipients_blocking) for r in jobs.sender_block_rate(spark, odd_dir).collect()}
    assert got == {s: (n, len(stopped[s]), len(set(stopped[s]))) for s, n in sent.items()}


def test_top_blockers_and_disguised_ids(spark, odd_dir, model):
    counts = Counter(a for a, b in model.edges if a != b)
    events = Counter(a for _, (a, b) in model.blocks if a != b)
    order = sorted(counts, key=lambda a: (-counts[a], a.encode()))[:100]
    got = sorted(jobs.top_blockers(spark, odd_dir).collect())
    assert [(r.blocker, r.n_blocked, r.events) for r in got] == [(a, counts[a], events[a]) for a in order]

    def plain(user):
        return user.strip(" ").lower()

    hits = set()
    for seq, m in model.messages.items():
        if m["sender"] is not None and model.verdict(m)[0] == "delivered":
            if any(since <= seq and (plain(a), plain(b)) == (plain(m["recipient"]), plain(m["sender"])) for (a, b), since in model.edges.items()):
                hits.add(seq)
    assert {r.seq for r in jobs.blocked_if_normalized(spark, odd_dir).collect()} == hits


def test_rules_of_partitions_and_their_history(spark, odd_dir, model):
    part = {e["seq"]: e["partition_no"] for e in model.block_events}
    rules = defaultdict(list)
    for seq, (a, b) in model.blocks:
        rules[part[seq], "block", a, b].append(seq)
    words = {e["seq"]: (e["partition_no"], w) for e in model.word_events if (w := normalize(e["text_value"]))}
    for seq, (p, w) in words.items():
        rules[p, "word", w, ""].append(seq)
    got = {(r.partition_no, r.kind, r.subject, r.object): (r.since, r.events)
           for r in jobs.scoped_rules(spark, odd_dir).collect()}
    assert got == {k: (min(s), len(s)) for k, s in rules.items()}
    first = {(r.kind, r.seq): r.first for r in jobs.rule_audit(spark, odd_dir).collect()}
    assert first == ({("block", s): model.edges[k] == s for s, k in model.blocks}
                     | {("word", s): model.terms[w] == s for s, (_, w) in words.items()})
    want = {}
    for seq, m in model.messages.items():
        p = m["partition_no"]
        if min(rules.get((p, "block", m["recipient"], m["sender"]), [seq + 1])) > seq:
            want[seq] = mask(m["text"], [k[2] for k, s in rules.items() if k[:2] == (p, "word") and min(s) <= seq])
    assert {r.seq: r.text for r in jobs.moderate_scoped(spark, odd_dir).collect()} == want


def test_letter_case(spark):
    texts = spark.createDataFrame([(1, "Été ÉTÉ été"), (2, "ΟΔΟΣ οδος"), (3, "ſo SO so"), (4, None)], "seq long, text string")
    terms = spark.createDataFrame([("été", 0), ("οδος", 0), ("so", 0)], "word string, since long")
    for plan in ("broadcast", "shuffle"):
        all_letters = masking.mask_texts(texts, terms, strategy=plan, unicode_case=True).orderBy("seq")
        assert [r.text for r in all_letters.collect()] == ["*** *** ***", "*** ***", "*** *** ***", None]
        ascii_only = masking.mask_texts(texts, terms, strategy=plan).orderBy("seq")
        assert [r.text for r in ascii_only.collect()] == ["Été ÉTÉ ***", "ΟΔΟΣ ***", "ſo *** ***", None]


def test_topic_columns(spark):
    at = datetime(2024, 1, 1)
    topic = spark.createDataFrame(
        [(b"room", b"x", "t", p, o, at, 0) for p, o in ((0, 7), (0, 8), (1, 7))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    rows = kafka.feed(topic).collect()
    assert {(r.partition_no, r.log_offset, r.seq, r.key) for r in rows} == {(p, o, 1704067200000000, "room") for p, o in ((0, 7), (0, 8), (1, 7))}
    out = kafka.topic_rows(spark.createDataFrame(
        [("room", "{}", 0, 7)], "key string, value string, source_partition int, source_offset long")).first()
    assert (out.key, out.value, out.headers[0].key, bytes(out.headers[0].value)) == ("room", "{}", "source", b"0:7")


def test_stored_rows_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    assert sorted(r.id for r in stored(spark.range(10).mapInArrow(count, "id long"), "numbers").collect()) == list(range(10))
    assert seen.value == 10
