"""Text files of a folder, with all the oddities of their lines, against plain Python and the prepared table."""

import os
from collections import Counter, defaultdict

import pytest

from hushwire import jobs
from hushwire.operators import records
from hushwire.sources import console, sinks
from hushwire.streaming import text_import
from tests.model import decode, normalize

FIELDS = {"messages": (["from", "to", "text"], ["to"]), "blocked_users": (["blockingUser", "blockedUser"],) * 2}


def usable(topic, value):
    if topic == "censored_words":
        return bool(normalize(value))
    return topic in FIELDS and decode(value, *FIELDS[topic])[0] is None


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_files_are_imported_once(spark, request, folder, scratch):
    rows = console.read_console_lines(spark, request.getfixturevalue(folder)).orderBy("line_id").collect()
    files = defaultdict(list)
    for r in rows:
        files[r.file].append(r.line)
    files["notes-1.txt"] = ["a:b", "\r", ":", "no colon"]
    os.makedirs(f"{scratch}/in")
    for part in (0, 1, 2):  # the last run finds no new file
        for name in sorted(files)[part::2] if part < 2 else []:
            with open(f"{scratch}/in/{name}", "w", encoding="utf-8", newline="") as f:
                f.writelines(line + "\n" for line in files[name])
        got = jobs.import_text_files(spark, f"{scratch}/in", f"{scratch}/state").collect()
    want = set()
    for name, lines in files.items():
        topic = name.split("-")[0]
        clean = [line.removeprefix("\ufeff").removesuffix("\r") for line in lines]
        values = [c.split(":", 1)[1] for c in clean if ":" in c]
        want.add((name, topic, len(lines), len(values), len(lines) - len(values), sum(not usable(topic, v) for v in values)))
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    table = Counter((r.key, r.value) for r in console.load_keyed_lines(spark.createDataFrame(rows)).filter("topic = 'messages'").collect())
    assert Counter((r.key, r.value) for r in text_import.loaded(spark, f"{scratch}/state", "chat_messages").collect()) == table
    assert text_import.rejected(spark, f"{scratch}/state").count() == sum(r.rejected for r in got)


def test_tables_appear_together_or_not_at_all(spark, scratch):
    good = spark.range(3)
    bad = good.selectExpr("raise_error('made up') as x")
    with pytest.raises(Exception, match="made up"):
        sinks.write_together({"a": good, "b": bad}, f"{scratch}/out")
    assert os.listdir(scratch) == []
    sinks.write_together({"a": good, "b": good}, f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out/b").count() == 3
    with pytest.raises(FileExistsError):
        sinks.write_together({"a": good}, f"{scratch}/out")


def test_block_records_and_kept_deliveries(spark, odd_dir):
    """Written block records decode to the same edges; only delivered rows of the audit stay."""
    import json
    blocks = {r.seq: (r.blocker, r.blocked) for r in jobs.decode_blocks(spark, odd_dir).collect()}
    written = {r.seq: json.loads(r.value) for r in jobs.encode_blocks(spark, odd_dir).collect()}
    assert {s: list(v.items()) for s, v in written.items()} == {
        s: [("blockingUser", a), ("blockedUser", b)] for s, (a, b) in blocks.items()}
    assert written and records.BLOCK_FIELDS == ["blockingUser", "blockedUser"]
    audit = {r.seq: (r.ts, r.key, r.sender, r.recipient, r.masked) for r in jobs.message_audit(spark, odd_dir).collect() if r.status == "delivered"}
    assert {r.seq: (r.ts, r.key, r.sender, r.recipient, r.masked) for r in jobs.keep_delivered(spark, odd_dir).collect()} == audit
