"""Reports and rule jobs against brute-force Python over the same small tables."""

import collections
import datetime as dt

import pytest

from hushwire import jobs
from hushwire.operators import rules
from hushwire.plans import analytics
from tests.model import Model, is_word, read

DIRS = ["sf0001", "odd_dir"]
HOUR = 3_600_000_000


@pytest.fixture(scope="module", params=DIRS)
def case(request, spark):
    base = request.getfixturevalue(request.param)
    return base, Model(base)


def us(ts):
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) if ts.tzinfo is None \
        else int(ts.timestamp() * 1_000_000)


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_duplicate_report_and_offsets(spark, case):
    base, _ = case
    for feed in ("chat_messages", "block_events", "word_events"):
        raw = read(base, feed)
        recs = {(r["partition_no"], r["log_offset"]): r["seq"] for r in raw}
        got = [r for r in rows(jobs.duplicate_report(spark, base)) if r["feed"] == feed][0]
        assert got["records"] == len(raw)
        assert got["distinct_records"] == len(recs)
        assert got["events"] == len(set(recs.values()))
        offs = {r["partition_no"]: r for r in rows(jobs.partition_offsets(spark, base)) if r["feed"] == feed}
        for p in {k[0] for k in recs}:
            mine = [k[1] for k in recs if k[0] == p]
            assert offs[p]["records"] == len(mine)
            assert offs[p]["max_offset"] == max(mine) and offs[p]["next_offset"] == max(mine) + 1
            assert offs[p]["rows"] == sum(1 for r in raw if r["partition_no"] == p)


def test_late_arrivals(spark, case):
    base, _ = case
    got = {(r["feed"], r["partition_no"], r["log_offset"]): r["lag_us"] for r in rows(jobs.late_arrivals(spark, base))}
    want = {}
    for feed in ("chat_messages", "block_events", "word_events"):
        recs = {}
        for r in read(base, feed):
            recs[(r["partition_no"], r["log_offset"])] = r
        by_part = collections.defaultdict(list)
        for (p, o), r in recs.items():
            by_part[p].append((o, r))
        for p, lst in by_part.items():
            lst.sort(key=lambda x: x[0])
            mseq, mts = None, None
            for o, r in lst:
                if mseq is not None and mseq > r["seq"]:
                    want[(feed, p, o)] = mts - us(r["ts"])
                mseq = r["seq"] if mseq is None else max(mseq, r["seq"])
                mts = us(r["ts"]) if mts is None else max(mts, us(r["ts"]))
    assert got == want


def test_rule_views(spark, case):
    base, m = case
    lists = {r["blocker"]: r["blocked"] for r in rows(jobs.block_lists(spark, base))}
    want = collections.defaultdict(set)
    for (a, b) in m.edges:
        want[a].add(b)
    assert lists == {a: sorted(bs, key=lambda x: x.encode()) for a, bs in want.items()}
    order = {r["word"]: r["rank"] for r in rows(jobs.dictionary_order(spark, base))}
    ranked = sorted(m.terms, key=lambda w: w.encode())
    assert order == {w: i + 1 for i, w in enumerate(ranked)}
    growth = {r["since"]: (r["new_terms"], r["terms_in_force"]) for r in rows(jobs.dictionary_growth(spark, base))}
    for s, (new, total) in growth.items():
        assert new == sum(1 for v in m.terms.values() if v == s)
        assert total == sum(1 for v in m.terms.values() if v <= s)
    asof = {r["seq"]: (r["terms_in_force"], r["version"]) for r in rows(jobs.dictionary_asof(spark, base))}
    for seq in m.messages:
        ins = [v for v in m.terms.values() if v <= seq]
        assert asof[seq] == (len(ins), max(ins) if ins else None)


def test_block_store_changelog(spark, case):
    base, m = case
    got = {r["seq"]: r for r in rows(jobs.block_store_changelog(spark, base))}
    assert set(got) == {s for s, _ in m.blocks}
    for seq, (a, b) in m.blocks:
        members = sorted({y for (x, y), s in m.edges.items() if x == a and s <= seq}, key=lambda x: x.encode())
        r = got[seq]
        assert r["list_value"] == ",".join(members) and r["list_size"] == len(members)
        assert r["is_new"] == (m.edges[(a, b)] == seq)


def test_long_block_lists_are_dealt_to_several_copies(spark, monkeypatch):
    monkeypatch.setattr(rules, "LIST_PART", 3)
    blocks = spark.createDataFrame([(i, None, "a", f"u{i % 20:02}") for i in range(50)] + [(50, None, "b", "a")],
                                   "seq long, ts timestamp, blocker string, blocked string")
    got = rules.block_store_changelog(blocks, rules.block_edges(blocks)).collect()
    assert {r.seq: r.list_value for r in got} == {50: "a"} | {
        i: ",".join(f"u{j:02}" for j in range(min(i + 1, 20))) for i in range(50)} and len(got) == 51


def test_top_lists_and_mutual(spark, case):
    base, m = case
    nonself = {k: s for k, s in m.edges.items() if k[0] != k[1]}
    blocked = collections.Counter(b for (_, b) in nonself)
    ranked = sorted(blocked.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:100]
    got = [(r["rank"], r["blocked"], r["blockers"]) for r in rows(jobs.top_blocked_users(spark, base))]
    assert sorted(got) == [(i + 1, b, n) for i, (b, n) in enumerate(ranked)]
    mutual = {(a, b): max(s, nonself[(b, a)]) for (a, b), s in nonself.items()
              if (b, a) in nonself and a.encode() < b.encode()}
    got_m = {(r["user_a"], r["user_b"]): r["since"] for r in rows(jobs.mutual_blocks(spark, base))}
    assert got_m == mutual


def test_room_top_senders(spark, case):
    base, m = case
    delivered = m.moderate(as_of=True)
    cnt = collections.Counter((k, s) for k, s, _, _ in delivered.values() if k is not None and s is not None)
    per_room = collections.defaultdict(list)
    for (k, s), n in cnt.items():
        per_room[k].append((s, n))
    want = set()
    for k, lst in per_room.items():
        lst.sort(key=lambda x: (-x[1], x[0].encode()))
        for i, (s, n) in enumerate(lst[:5]):
            want.add((k, i + 1, s, n))
    got = {(r["key"], r["rank"], r["sender"], r["messages"]) for r in rows(jobs.room_top_senders(spark, base))}
    assert got == want


def _accepted_with_sender(m):
    return [x for x in m.messages.values() if x["sender"] is not None]


def test_sessions_and_bursts(spark, case):
    base, m = case
    by_sender = collections.defaultdict(list)
    for x in _accepted_with_sender(m):
        by_sender[x["sender"]].append((us(x["ts"]), x["seq"], x["recipient"]))
    want_sessions = set()
    want_bursts = {}
    for s, lst in by_sender.items():
        lst.sort()
        cur = None
        for t, seq, rcp in lst:
            if cur is None or t - cur[1] >= 30 * 60 * 1_000_000:
                if cur:
                    want_sessions.add((s, cur[0], cur[1], cur[2], len(cur[3])))
                cur = [t, t, 0, set()]
            cur[1], cur[2] = t, cur[2] + 1
            if rcp is not None:
                cur[3].add(rcp)
        want_sessions.add((s, cur[0], cur[1], cur[2], len(cur[3])))
        times = [t for t, _, _ in lst]
        for t, seq, _ in lst:
            n = sum(1 for u in times if t - 60_000_000 <= u <= t)
            if n > 20:
                want_bursts[seq] = n
    got = {(r["sender"], us(r["session_start"]), us(r["session_end"]), r["messages"], r["recipients"])
           for r in rows(jobs.sender_sessions(spark, base))}
    assert got == want_sessions
    got_b = {r["seq"]: r["in_window"] for r in rows(jobs.message_bursts(spark, base, limit=20))}
    assert got_b == want_bursts
    low = {r["seq"] for r in rows(jobs.message_bursts(spark, base, limit=1))}
    assert low == {seq for x in by_sender.values() for t, seq, _ in x
                   if sum(1 for u, _, _ in x if t - 60_000_000 <= u <= t) > 1}


def test_components(spark, case):
    base, m = case
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in m.edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
    for a, b in m.edges:
        if a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[ra] = rb
    groups = collections.defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    want = {}
    for g in groups.values():
        low = min(g, key=lambda x: x.encode())
        for v in g:
            want[v] = (low, len(g))
    got = {r["user"]: (r["component"], r["size"]) for r in rows(jobs.block_graph_components(spark, base))}
    assert got == want


def test_edges_are_not_multiplied_to_count_hits(spark):
    messages = spark.createDataFrame([(i, "a", "b") for i in range(9)] + [(9, "a", None)], "seq long, recipient string, sender string")
    edges = spark.createDataFrame([("a", "b", 4), ("b", "a", 0)], "blocker string, blocked string, since long")
    hits = analytics.edge_block_hits(messages, edges)
    assert sorted(map(tuple, hits.collect())) == [("a", "b", 4, 5, 8), ("b", "a", 0, 0, None)]
    assert "Generate" not in hits._jdf.queryExecution().optimizedPlan().toString()


def test_edge_hits_contact_and_variants(spark, case):
    base, m = case
    hits = {r["blocker"] + "\x00" + r["blocked"]: (r["stopped"], r["last_stopped_seq"])
            for r in rows(jobs.edge_block_hits(spark, base))}
    for (a, b), s in m.edges.items():
        st = [x["seq"] for x in m.messages.values() if x["recipient"] == a and x["sender"] == b and x["seq"] >= s]
        assert hits[a + "\x00" + b] == (len(st), max(st) if st else None)
    contact = {r["block_seq"]: (r["messages"], r["last_message_seq"]) for r in rows(jobs.blocks_after_contact(spark, base))}
    ts_of = {e["seq"]: us(e["ts"]) for e in m.block_events}
    want = {}
    for seq, (a, b) in m.blocks:
        t = ts_of[seq]
        ms = [x["seq"] for x in m.messages.values()
              if x["sender"] == b and x["recipient"] == a and t - HOUR <= us(x["ts"]) <= t]
        if ms:
            want[seq] = (len(ms), max(ms))
    assert contact == want

    def norm(x):
        return x.strip("".join(chr(c) for c in range(0x21))).lower()
    occ = collections.Counter()
    for x in m.messages.values():
        for v in (x["sender"], x["recipient"]):
            if v is not None:
                occ[v] += 1
    for _, (a, b) in m.blocks:
        occ[a] += 1
        occ[b] += 1
    by_norm = collections.defaultdict(set)
    for v in occ:
        by_norm[norm(v)].add(v)
    want_v = {n: (sorted(vs, key=lambda x: x.encode()), sum(occ[v] for v in vs))
              for n, vs in by_norm.items() if len(vs) >= 2}
    got_v = {r["norm_id"]: (r["variants"], r["occurrences"]) for r in rows(jobs.id_variants(spark, base))}
    assert got_v == want_v


def test_stats(spark, case):
    base, m = case
    audit = m.audit()
    ts = {e["seq"]: e["ts"] for e in m.msg_events}
    key = {e["seq"]: e["key"] for e in m.msg_events}
    days = collections.defaultdict(lambda: [0, 0, 0, 0, 0, set()])
    rooms = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    for seq, (status, masked, sender, _) in audit.items():
        d = dt.datetime.fromtimestamp(us(ts[seq]) / 1e6, dt.timezone.utc).date()
        for acc in (days[d], rooms[key[seq]]):
            acc[0] += 1
            acc[{"delivered": 1, "blocked": 2, "malformed": 3}[status]] += 1
            acc[4] += 1 if masked else 0
        if status != "malformed" and sender is not None:
            days[d][5].add(sender)
    got = {r["day"]: (r["messages"], r["delivered"], r["blocked"], r["malformed"], r["masked"], r["senders"])
           for r in rows(jobs.daily_moderation_stats(spark, base))}
    assert got == {d: (*v[:5], len(v[5])) for d, v in days.items()}
    got_r = {r["key"]: (r["messages"], r["delivered"], r["blocked"], r["malformed"], r["masked"])
             for r in rows(jobs.room_moderation_stats(spark, base))}
    assert got_r == {k: tuple(v) for k, v in rooms.items()}


def test_term_hits_exact(spark, case):
    base, m = case
    from tests.model import mask_one
    want = {w: [0, 0] for w in m.terms}
    for seq, x in m.messages.items():
        status, _ = m.verdict(x)
        if status != "delivered" or x["text"] is None:
            continue
        text = x["text"]
        for w in sorted((w for w, s in m.terms.items() if s <= seq), key=lambda w: w.encode()):
            text, n = mask_one(text, w)
            if n:
                want[w][0] += 1
                want[w][1] += n
    got = {r["word"]: [r["messages"], r["replacements"]] for r in rows(jobs.term_hits(spark, base))}
    assert got == want


def test_top_tokens_exact(spark, case):
    base, m = case
    cnt = collections.Counter()
    for _, _, _, text in m.moderate().values():
        if text is None:
            continue
        tok = []
        for ch in text + " ":
            if is_word(ch):
                tok.append(ch)
            elif tok:
                cnt["".join(tok).lower()] += 1
                tok = []
    total = sum(cnt.values())
    got = {r["token"]: r["count"] for r in rows(jobs.approx_top_tokens(spark, base))}
    assert got == {t: n for t, n in cnt.items() if n >= 0.001 * total}


def test_length_quantiles_rank_bounds(spark, case):
    base, m = case
    ts = {e["seq"]: e["ts"] for e in m.msg_events}
    lens = collections.defaultdict(list)
    for seq, (_, _, _, text) in m.moderate().items():
        if text is not None:
            d = dt.datetime.fromtimestamp(us(ts[seq]) / 1e6, dt.timezone.utc).date()
            lens[d].append(len(text))
    got = {r["day"]: r for r in rows(jobs.message_length_quantiles(spark, base))}
    assert set(got) == set(lens)
    for d, xs in lens.items():
        xs.sort()
        n = len(xs)
        assert got[d]["max_len"] == xs[-1]
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[d][col]
            # the answer's rank range must overlap the target rank widened by 1% of n
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert v in xs
            assert lo <= p * n + 0.01 * n + 1 and hi >= p * n - 0.01 * n - 1


def test_approx_daily_senders(spark, case):
    base, m = case
    ts = {e["seq"]: e["ts"] for e in m.msg_events}
    key = {e["seq"]: e["key"] for e in m.msg_events}
    want = collections.defaultdict(set)
    for seq, x in m.messages.items():
        if x.get("sender") is None:
            continue
        d = dt.datetime.fromtimestamp(us(ts[seq]) / 1e6, dt.timezone.utc).date()
        want[(d, "room", key[seq])].add(x["sender"])
        want[(d, "all", None)].add(x["sender"])
    got = {(r["day"], r["scope"], r["key"]): r["senders"] for r in rows(jobs.approx_daily_senders(spark, base))}
    assert set(got) == set(want)
    for k, s in want.items():
        assert abs(got[k] - len(s)) <= max(1, 0.05 * len(s))


def _day(ts):
    return dt.datetime.fromtimestamp(us(ts) / 1e6, dt.timezone.utc).date()


def test_room_term_hits_and_repeat_offenders(spark, case):
    base, m = case
    from tests.model import mask_one
    rooms = collections.defaultdict(lambda: [0, 0])
    senders = {}
    for seq, x in m.messages.items():
        status, _ = m.verdict(x)
        if status != "delivered":
            continue
        hit = {}
        text = x["text"]
        if text is not None:
            for w in sorted((w for w, s in m.terms.items() if s <= seq), key=lambda w: w.encode()):
                text, n = mask_one(text, w)
                if n:
                    hit[w] = n
        for w, n in hit.items():
            rooms[(x["key"], w)][0] += 1
            rooms[(x["key"], w)][1] += n
        if x["sender"] is not None:
            s = senders.setdefault(x["sender"], [0, 0, 0, set()])
            s[0] += 1
            s[1] += 1 if hit else 0
            s[2] += sum(hit.values())
            s[3].update(hit)
    got = {(r["key"], r["word"]): [r["messages"], r["replacements"]] for r in rows(jobs.room_term_hits(spark, base))}
    assert got == dict(rooms)
    offenders = {s: v for s, v in senders.items() if v[1] > 0}
    want = {s: (1 + sum(1 for o in offenders.values() if o[1] > v[1]), v[0], v[1], v[2], len(v[3]))
            for s, v in offenders.items()}
    got = {r["sender"]: (r["rank"], r["messages"], r["masked_messages"], r["replacements"], r["distinct_terms"])
           for r in rows(jobs.repeat_offenders(spark, base))}
    assert got == want


def test_block_churn_daily(spark, case):
    base, m = case
    day = {e["seq"]: _day(e["ts"]) for e in m.block_events}
    acc = collections.defaultdict(lambda: [0, 0, 0, 0])
    for seq, _ in m.blocks:
        acc[day[seq]][0] += 1
    per = collections.Counter(b for (a, b) in m.edges if a != b)
    top = {u for u, _ in sorted(per.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:100]}
    for (a, b), since in m.edges.items():
        acc[day[since]][1] += 1
        acc[day[since]][3] += 1 if b in top else 0
        if a < b and (b, a) in m.edges:
            acc[day[max(since, m.edges[(b, a)])]][2] += 1
    got = {r["day"]: (r["block_events"], r["new_edges"], r["new_mutual"], r["new_edges_to_top"], r["top_share"])
           for r in rows(jobs.block_churn_daily(spark, base))}
    want = {d: (*v, v[3] / v[1] if v[1] else None) for d, v in acc.items()}
    assert got.keys() == want.keys()
    for d in want:
        assert got[d][:4] == want[d][:4]
        assert (got[d][4] is None) == (want[d][4] is None)
        assert got[d][4] is None or abs(got[d][4] - want[d][4]) < 1e-12


def test_contact_block_ratio(spark, case):
    base, m = case
    first = {}
    for seq, x in m.messages.items():
        if x["sender"] is not None:
            k = (x["sender"], x["recipient"])
            first[k] = min(first.get(k, seq), seq)
    want = collections.defaultdict(lambda: [0, 0])
    for (s, r), seq in first.items():
        want[s][0] += 1
        since = m.edges.get((r, s))
        want[s][1] += 1 if since is not None and since > seq else 0
    got = {r["sender"]: (r["recipients"], r["blocked_after"], r["block_ratio"])
           for r in rows(jobs.contact_block_ratio(spark, base))}
    assert got == {s: (n, b, b / n) for s, (n, b) in want.items()}
