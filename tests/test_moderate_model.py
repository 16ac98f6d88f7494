"""Spark jobs against the plain-Python model on the smallest tables and the odd tables."""

import pytest

from hushwire import jobs
from tests.model import Model

DIRS = ["sf0001", "odd_dir"]


@pytest.fixture(scope="module", params=DIRS)
def case(request, spark):
    base = request.getfixturevalue(request.param)
    return base, Model(base)


def test_moderate_matches_model(spark, case):
    base, model = case
    got = {r.seq: (r.key, r.sender, r.recipient, r.text) for r in jobs.moderate(spark, base).collect()}
    want = model.moderate(as_of=True)
    assert set(got) == set(want)
    diff = [s for s in want if got[s] != want[s]]
    assert not diff, [(s, got[s], want[s]) for s in diff[:3]]


def test_snapshot_matches_model(spark, case):
    base, model = case
    got = {r.seq: (r.key, r.sender, r.recipient, r.text) for r in jobs.moderate_snapshot(spark, base).collect()}
    want = model.moderate(as_of=False)
    assert got == want


def test_audit_matches_model(spark, case):
    base, model = case
    rows = jobs.message_audit(spark, base).collect()
    got = {r.seq: (r.status, r.masked, r.sender, r.recipient) for r in rows}
    assert len(rows) == len(got)
    assert got == model.audit()


def test_decode_and_reasons(spark, case):
    base, model = case
    rej = {(r.feed, r.seq): r.reason for r in jobs.reject_malformed(spark, base).collect()}
    want = {("chat_messages", s): why for s, why in model.msg_reason.items() if why is not None}
    got_msgs = {k: v for k, v in rej.items() if k[0] == "chat_messages"}
    assert got_msgs == want
    dec = {r.seq: (r.sender, r.recipient, r.text) for r in jobs.decode_messages(spark, base).collect()}
    assert dec == {s: (m["sender"], m["recipient"], m["text"]) for s, m in model.messages.items()}


def test_rule_tables(spark, case):
    base, model = case
    edges = {(r.blocker, r.blocked): r.since for r in jobs.block_edges(spark, base).collect()}
    assert edges == model.edges
    terms = {r.word: r.since for r in jobs.dictionary(spark, base).collect()}
    assert terms == model.terms


def test_term_hits_total(spark, case):
    base, model = case
    hits = {r.word: (r.messages, r.replacements) for r in jobs.term_hits(spark, base).collect()}
    assert set(hits) == set(model.terms)
    audit = jobs.message_audit(spark, base)
    masked = audit.filter("status = 'delivered' and masked").count()
    # every masked delivery has at least one replacing step
    assert sum(m for m, _ in hits.values()) >= masked
