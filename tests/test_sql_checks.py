"""Jobs compared with their SQL statements run on DuckDB over the same Parquet tables."""

import datetime as dt
import os

import duckdb
import pytest

from hushwire import jobs
from hushwire.sources import console, feeds

CASES = [
    ("dedupe_events", jobs.dedupe_events, feeds.DEDUPE_EVENTS_SQL),
    ("duplicate_report", jobs.duplicate_report, feeds.DUPLICATE_REPORT_SQL),
    ("partition_offsets", jobs.partition_offsets, feeds.PARTITION_OFFSETS_SQL),
    ("late_arrivals", jobs.late_arrivals, feeds.LATE_ARRIVALS_SQL),
    ("load_keyed_lines", jobs.load_keyed_lines, console.LOAD_KEYED_LINES_SQL),
    ("reject_console_lines", jobs.reject_console_lines, console.REJECT_CONSOLE_LINES_SQL),
]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def duck(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("chat_messages", "block_events", "word_events", "console_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(x) for x in r) for r in cur.fetchall()]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["sf0001", "odd_dir"])
def test_job_equals_sql(spark, request, where, name, job, sql):
    base = request.getfixturevalue(where)
    cols, want = duck(base, sql)
    df = job(spark, base)
    assert df.columns == cols
    got = [tuple(norm(x) for x in r) for r in df.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
