"""Disguised terms and spam campaigns against brute force."""

import collections
import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from hushwire import jobs
from tests.model import Model, is_word

HOUR = dt.timedelta(hours=1)


def words_of(text):
    runs = "".join(c if is_word(c) else " " for c in text or "").split(" ")
    return {w.lower() for w in runs if w}


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_disguised_terms(spark, request, folder):
    base = request.getfixturevalue(folder)
    model, want = Model(base), collections.defaultdict(list)
    hidden = [t for t in model.terms if len(t) >= 4 and all(map(is_word, t))]
    near = {}
    for seq, (_, sender, _, text) in model.moderate().items():
        for word in words_of(text):
            if word not in near:
                near[word] = [t for t in hidden if one_apart(word, t)]
            for term in near[word]:
                if model.terms[term] <= seq and model.terms.get(word, seq + 1) > seq:
                    want[word, term].append((seq, sender))
    got = {(r.word, r.term): (r.messages, r.senders, r.first_seq) for r in jobs.disguised_terms(spark, base, 4).collect()}
    assert got == {k: (len(v), len({s for _, s in v} - {None}), min(v, key=lambda x: x[0])[0]) for k, v in want.items()}
    assert got or folder == "odd_dir"


def campaigns(rows, limit):
    """Groups found by comparing all pairs."""
    rows = [(*r, words_of(r[4])) for r in rows if words_of(r[4])]
    group = {r[0]: r[0] for r in rows}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for a, b in itertools.combinations(rows, 2):
        if abs(a[1] - b[1]) <= HOUR and 5 * len(a[5] & b[5]) >= 4 * len(a[5] | b[5]):
            x, y = sorted((root(a[0]), root(b[0])))
            group[y] = x
    members = collections.defaultdict(list)
    for r in rows:
        members[root(r[0])].append(r)
    out = set()
    for first, m in members.items():
        senders, recipients = ({r[i] for r in m} - {None} for i in (2, 3))
        if len(recipients) >= limit:
            out.add((first, len(m), len(senders), len(recipients), min(r[1] for r in m), max(r[1] for r in m)))
    return out


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_spam_campaigns_of_the_feed(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = [(m["seq"], m["ts"].replace(tzinfo=None), m["sender"], m["recipient"], m["text"]) for m in Model(base).messages.values()]
    found = {(*r[:4], *(t.replace(tzinfo=None) for t in r[4:])) for r in jobs.spam_campaigns(spark, base, 1).collect()}
    assert found == campaigns(rows, 1)


def test_block_risk(spark, sf0001, odd_dir):
    for base in (sf0001, odd_dir):
        model, cut = Model(base), jobs.DEFAULT_CUT
        times = {e["seq"]: e["ts"] for e in model.block_events}
        blocks = collections.defaultdict(list)
        for seq, pair in model.blocks:
            blocks[pair].append(times[seq])
        want = {}
        for seq, (_, sender, recipient, _) in model.moderate().items():
            at = model.messages[seq]["ts"]
            if at.replace(tzinfo=dt.timezone.utc) >= cut:
                want[seq] = any(at <= t <= at + 24 * HOUR for t in blocks[recipient, sender])
        rows = jobs.block_risk(spark, base).collect()
        assert {r.seq: r.blocked_after for r in rows} == want and len(rows) == len(want)
        assert all(0 <= r.risk <= 1 for r in rows)


def test_block_risk_ranks_later_blocks_high(spark, sf0001):
    rows = jobs.block_risk(spark, sf0001.replace("sf0.001", "sf0.1")).collect()
    order = sorted(rows, key=lambda r: r.risk)
    seen = wins = 0
    for r in order:
        seen += not r.blocked_after
        wins += seen if r.blocked_after else 0
    hits = sum(r.blocked_after for r in rows)
    assert wins / hits / (len(rows) - hits) > 0.75
