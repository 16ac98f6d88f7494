"""Late, retroactive and missed rules against plain Python on the small tables."""

import json
from collections import Counter
from datetime import datetime, timedelta

import pytest

from hushwire import jobs
from hushwire.plans import moderation as mod
from hushwire.plans import rule_effects
from hushwire.sources import feeds
from tests.model import Model, decode, is_word, mask, mask_one, normalize, read

HOUR = timedelta(hours=1)


class Timed(Model):
    """The model with the time and arrival of every rule event."""

    def __init__(self, base):
        super().__init__(base)
        self.arrived = {}
        for r in read(base, "arrivals"):
            self.arrived[r["seq"]] = min(r["arrived_at"], self.arrived.get(r["seq"], r["arrived_at"]))
        self.block_rows = []
        for e in self.block_events:
            reason, f = decode(e["text_value"], ["blockingUser", "blockedUser"], ["blockingUser", "blockedUser"])
            if reason is None:
                self.block_rows.append((e["seq"], e["ts"], (f["blockingUser"], f["blockedUser"])))
        self.word_rows = [(e["seq"], e["ts"], w) for e in self.word_events if (w := normalize(e["text_value"]))]

    def arrival(self, seq, ts):
        return self.arrived.get(seq, ts)

    def judge(self, m, known):
        """Verdict when only the rule events that pass ``known(seq, ts)`` count."""
        if m["sender"] is not None and any(p == (m["recipient"], m["sender"]) and known(s, t) for s, t, p in self.pairs_of(m)):
            return "blocked", None
        return "delivered", mask(m["text"], list({w for s, t, w in self.word_rows if known(s, t)}))

    def pairs_of(self, m):
        if not hasattr(self, "_by_pair"):
            self._by_pair = {}
            for row in self.block_rows:
                self._by_pair.setdefault(row[2], []).append(row)
        return self._by_pair.get((m["recipient"], m["sender"]), [])


@pytest.fixture(scope="module", params=["sf0001", "odd_dir"])
def case(request):
    base = request.getfixturevalue(request.param)
    return base, Timed(base)


def utc(ts):
    return ts.replace(tzinfo=None)


def test_late_rules(spark, case):
    base, m = case
    want = {}
    for seq, msg in m.messages.items():
        at = m.arrival(seq, msg["ts"])
        by_seq, by_arrival = m.verdict(msg), m.judge(msg, lambda s, t: m.arrival(s, t) <= at)
        if by_seq != by_arrival:
            want[seq] = (msg["key"], by_seq[0], by_arrival[0], by_seq[1], by_arrival[1])
    got = jobs.stream_late_rules(spark, base).collect()
    assert {r.seq: (r.key, r.status_by_seq, r.status_by_arrival, r.text_by_seq, r.text_by_arrival) for r in got} == want
    assert len(got) == len(want) > 0


def test_switchover(spark, case):
    base, m = case
    edges, terms, want = {}, {}, {}
    for e in m.block_events:
        reason, f = decode(e["text_value"], ["blockingUser", "blockedUser"], ["blockingUser"])
        if reason is None:
            for part in ("null" if f["blockedUser"] is None else f["blockedUser"]).split(","):
                edges.setdefault((e["partition_no"], f["blockingUser"], part), []).append(m.arrival(e["seq"], e["ts"]))
    for e in m.word_events:
        if w := normalize(e["text_value"]):
            terms.setdefault((e["partition_no"], w), []).append(m.arrival(e["seq"], e["ts"]))
    for seq, msg in m.messages.items():
        if msg["text"] is None or msg["sender"] == "":
            continue
        at, part = m.arrival(seq, msg["ts"]), msg["partition_no"]
        if msg["sender"] is not None and any(t <= at for t in edges.get((part, msg["recipient"], msg["sender"]), [])):
            original = "blocked", None
        else:
            original = "delivered", mask(msg["text"], [w for (p, w), times in terms.items() if p == part and min(times) <= at])
        if original != (new := m.verdict(msg)):
            want[seq] = (msg["key"], msg["sender"], msg["recipient"], original[0], new[0], original[1], new[1])
    got = jobs.switchover_diff(spark, base).collect()
    assert {r.seq: tuple(r)[1:] for r in got} == want
    assert len(got) == len(want) > 0


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle"])
def test_hold_times(spark, case, strategy):
    base, m = case
    want = []
    for h in (0, 6, 48):
        wrong = Counter()
        for seq, msg in m.messages.items():
            end = m.arrival(seq, msg["ts"]) + h * HOUR
            right, held = m.verdict(msg), m.judge(msg, lambda s, t: s <= seq and m.arrival(s, t) <= end)
            wrong["status"] += right[0] != held[0]
            wrong["text"] += right[0] == held[0] == "delivered" and right[1] != held[1]
        want.append((h, len(m.messages), wrong["status"], wrong["text"]))
    found = rule_effects.hold_time_errors(mod.Feeds(spark, base, strategy), feeds.read_table(spark, base, "arrivals"), (0, 6, 48))
    assert sorted(map(tuple, found.collect())) == want
    assert want[0][2] + want[0][3] > 0


def test_redaction_brings_the_output_up_to_date(spark, case, scratch):
    base, m = case
    then, now = m.moderate(), m.moderate(as_of=False)
    want = {s: (r[0], "remask", now[s][3]) if s in now else (r[0], "withdraw", None)
            for s, r in then.items() if s not in now or now[s][3] != r[3]}
    changes = jobs.redact_history(spark, base, f"{scratch}/out")
    assert {r.seq: (r.key, r.action, r.text) for r in changes.collect()} == want != {}
    corrected = spark.read.parquet(f"{scratch}/out/corrected")
    assert {r.seq: (r.key, r.sender, r.recipient, r.text) for r in corrected.collect()} == now
    assert rule_effects.redactions(corrected, mod.Feeds(spark, base)).count() == 0


def test_term_reaction_time(spark, case):
    base, m = case
    first = {w: t for _, t, w in sorted(m.word_rows, reverse=True)}
    masked, missed = {}, Counter()
    for seq, msg in sorted(m.messages.items()):
        if m.verdict(msg)[0] == "delivered" and msg["text"] is not None:
            text = msg["text"]
            for w in sorted(m.terms, key=lambda w: w.encode()):
                if m.terms[w] <= seq:
                    text, n = mask_one(text, w)
                    if n:
                        masked.setdefault(w, (seq, msg["ts"]))
                elif msg["ts"] >= first[w] - 24 * HOUR:
                    missed[w] += mask_one(text, w)[1] > 0
    want = {w: (utc(first[w]), *((masked[w][0], (masked[w][1] - first[w]) // timedelta(microseconds=1)) if w in masked else (None, None)),
                missed[w]) for w in m.terms}
    got = jobs.term_reaction_time(spark, base).collect()
    assert {r.word: (r.arrived, r.first_masked_seq, r.reaction_us, r.missed) for r in got} == want
    assert masked


def test_suggested_terms(spark, case):
    base, m = case
    count, resented, total, angry = Counter(), Counter(), 0, 0
    for seq, msg in m.messages.items():
        status, text = m.verdict(msg)
        if status == "delivered" and text is not None:
            bad = msg["sender"] is not None and any(msg["ts"] <= t <= msg["ts"] + HOUR for _, t, _ in m.pairs_of(msg))
            words = {w.lower() for w in "".join(c if is_word(c) else "\n" for c in text).split("\n") if w}
            total, angry = total + 1, angry + bad
            count.update(words)
            resented.update(words if bad else ())
    want = {w: (count[w], n, pytest.approx(n / count[w] / (angry / total))) for w, n in resented.items() if w not in m.terms}
    assert {r.word: (r.messages, r.resented, r.lift) for r in jobs.suggest_terms(spark, base).collect()} == want


def test_unicode_case_leaks(spark, case):
    base, m = case

    def fold(c):
        up = c.upper() if len(c.upper()) == 1 else c
        return up.lower() if len(up.lower()) == 1 else {"İ": "i"}.get(up, up)

    want = {}
    for seq, (_, _, _, text) in m.moderate().items():
        if text is not None:
            new = m.messages[seq]["text"]
            for w in sorted((w for w, s in m.terms.items() if s <= seq), key=lambda w: w.encode()):
                folded, key, at, out = "".join(map(fold, new)), "".join(map(fold, w)), 0, ""
                edge = lambda p: (p > 0 and is_word(new[p - 1])) != (p < len(new) and is_word(new[p]))
                while (i := folded.find(key, at)) >= 0:
                    hit = edge(i) and edge(i + len(w))
                    out, at = (out + new[at:i] + "***", i + len(w)) if hit else (out + new[at:i + 1], i + 1)
                new = out + new[at:]
            if new != text:
                want[seq] = (text, new)
    assert {r.seq: (r.text, r.text_unicode_case) for r in jobs.unicode_case_leaks(spark, base).collect()} == want


def test_topics_are_judged_by_timestamp(spark, scratch):
    """Users, texts and terms are made up for the test."""
    at = datetime(2024, 5, 1, 12)
    say = lambda who, to, text: json.dumps({"from": who, "to": to, "text": text}).encode()
    rows = [("messages", 0, 0, at, b"lobby", say("ann", "bo", "a plum, please")),
            ("messages", 0, 0, at, b"lobby", say("ann", "bo", "a plum, please")),
            ("messages", 0, 1, at, b"lobby", say("ann", "bo", "a plum, please")),
            ("messages", 1, 0, at - HOUR, b"", say(None, "bo", "plum")),
            ("messages", 1, 1, at, None, say("cy", "bo", "hello")),
            ("messages", 1, 2, at - HOUR, None, say("cy", "bo", None)),
            ("messages", 1, 3, at, None, b"{oops"),
            ("censored_words", 2, 9, at, None, b" Plum "),
            ("blocked_users", 0, 5, at, None, b'{"blockingUser":"bo","blockedUser":"cy"}'),
            ("blocked_users", 0, 6, at, None, b'{"blockingUser":"bo"}')]
    topics = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    got = jobs.moderate_topics(spark, topics, f"{scratch}/out").collect()
    assert {(r.source_partition, r.source_offset): (r.topic, r.key, r.value) for r in got} == {
        (0, 0): ("filtered_messages", "lobby", '{"from":"ann","to":"bo","text":"a ***, please"}'),
        (0, 1): ("filtered_messages", "lobby", '{"from":"ann","to":"bo","text":"a ***, please"}'),
        (1, 0): ("filtered_messages", "", '{"from":null,"to":"bo","text":"plum"}'),
        (1, 2): ("filtered_messages", None, '{"from":"cy","to":"bo","text":null}')}
    assert len(got) == 4
    bad = spark.read.parquet(f"{scratch}/out").where("outcome = 'rejected'").collect()
    assert sorted((r.feed, r.log_offset, r.reason) for r in bad) == [
        ("block_events", 6, "missing_field"), ("chat_messages", 3, "bad_json")]
