"""The watermark replay against a plain Python walk over the stored topics, slot by slot."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from marquee.functions.time import event_time
from marquee.plans import streams

SLOT = dt.timedelta(minutes=10)
HOUR = dt.timedelta(hours=1)
EPOCH = dt.datetime(1970, 1, 1)


def _rows(spark, path):
    df = spark.read.parquet(path).select(
        "msg_partition", "msg_offset", "arrived", event_time("timestamp").alias("t")
    )
    return [(r.msg_partition, r.msg_offset, r.arrived, r.t) for r in df.collect()]


def _slot(ts):
    return (ts - EPOCH) // SLOT


def _watermarks(inputs):
    """W(k) per slot k, smallest over inputs that have rows before k of their latest event time minus an hour."""
    per_input = []
    for rows in inputs:
        latest = defaultdict(lambda: None)
        for _, _, arrived, t in rows:
            if t is not None:
                s = _slot(arrived)
                latest[s] = t if latest[s] is None else max(latest[s], t)
        per_input.append(latest)

    def w(k):
        seen = []
        for latest in per_input:
            times = [t for s, t in latest.items() if t is not None and s < k]
            if times:
                seen.append(max(times) - HOUR)
        return min(seen) if seen else None

    return w


def _hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def test_hourly_registrations_and_late_rows(spark, sf001):
    rows = _rows(spark, f"{sf001}/registrations.parquet")
    w = _watermarks([rows])
    counted, late = Counter(), set()
    for part, off, arrived, t in rows:
        if t is None:
            continue
        mark = w(_slot(arrived) - 1)
        if mark is not None and _hour(t) + HOUR <= mark:
            late.add((part, off))
        else:
            counted[_hour(t)] += 1
    regs = spark.read.parquet(f"{sf001}/registrations.parquet").withColumn("event_time", event_time("timestamp"))
    got = {r.window_start: r.registrations for r in streams.streamed_registration_counts(regs).collect()}
    assert got == dict(counted)
    got_late = {(r.msg_partition, r.msg_offset) for r in streams.late_registrations(regs).collect()}
    assert got_late == late


def test_net_sessions_two_watermarks(spark, sf001):
    ins = _rows(spark, f"{sf001}/sign_ins.parquet")
    outs = _rows(spark, f"{sf001}/sign_outs.parquet")
    w = _watermarks([ins, outs])
    net = Counter()
    for rows, delta in ((ins, 1), (outs, -1)):
        for _, _, arrived, t in rows:
            if t is None:
                continue
            mark = w(_slot(arrived) - 1)
            if mark is None or _hour(t) + HOUR > mark:
                net[_hour(t)] += delta
    timed = [spark.read.parquet(f"{sf001}/{n}.parquet").withColumn("event_time", event_time("timestamp"))
             for n in ("sign_ins", "sign_outs")]
    got = {r.window_start: r.net_sessions for r in streams.streamed_net_sessions(*timed).collect()}
    assert got == dict(net)


def test_replay_matches_duckdb(spark, sf001, duck):
    from tests.compare import assert_same

    assert_same(streams.late_registrations_query(spark, sf001), duck, streams.LATE_REGISTRATIONS_SQL)
    assert_same(streams.net_sessions_hourly_query(spark, sf001), duck, streams.NET_SESSIONS_HOURLY_SQL)


def test_replay_matches_duckdb_on_odd_tables(spark, odd_dir):
    from tests.compare import assert_same
    from tests.conftest import duck_over

    con = duck_over(odd_dir)
    assert_same(streams.late_registrations_query(spark, odd_dir), con, streams.LATE_REGISTRATIONS_SQL)
    assert_same(streams.net_sessions_hourly_query(spark, odd_dir), con, streams.NET_SESSIONS_HOURLY_SQL)
