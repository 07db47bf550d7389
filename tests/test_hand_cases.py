"""Hand-built cases for windows and sessions, with odd rows (bad times, ties, missing sign-outs)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marquee.functions.time import event_time
from marquee.plans import funnel, registrations, sessions


def _events(spark, rows, extra="user_id long"):
    # Sign-in/out rows made up for the test: (user_id, event time text, msg_key).
    df = spark.createDataFrame(rows, f"{extra}, timestamp string, msg_key string")
    return df.withColumn("event_time", event_time("timestamp")).withColumn(
        "arrived", F.lit(dt.datetime(2024, 1, 2))
    ).withColumn("msg_partition", F.lit(0)).withColumn("msg_offset", F.monotonically_increasing_id())


def test_sliding_counts_one_row_four_times(spark):
    regs = _events(spark, [(1, "2024-01-01T10:05:00", "a"), (2, None, "b"), (3, "garbage", "c")])
    got = sorted((r.window_start.strftime("%H:%M"), r.registrations) for r in
                 registrations.registration_counts(regs, slide="15 minutes").collect())
    assert got == [("09:15", 1), ("09:30", 1), ("09:45", 1), ("10:00", 1)]


def test_net_and_concurrent_sessions(spark):
    ins = _events(spark, [(1, "2024-01-01T10:10:00", "i1"), (2, "2024-01-01T10:50:00", "i2"), (3, "2024-01-01T12:00:00", "i3")])
    outs = _events(spark, [(1, "2024-01-01T10:30:00", "o1"), (2, "2024-01-01T11:20:00", "o2"), (3, "2024-01-01T12:00:00", "o3"),
                           (4, "2024-01-01T12:30:00", "o4")])
    net = {r.window_start.hour: r.net_sessions for r in sessions.net_sessions(ins, outs).collect()}
    assert net == {10: 1, 11: -1, 12: -1}
    open_at_end = {r.window_start.hour: r.open_sessions for r in sessions.concurrent_sessions(ins, outs).collect()}
    # User 2 is in at 11:00; user 3 signs in and out at the same instant, so is out at 13:00.
    assert open_at_end == {10: 1, 11: 0, 12: 0}


def test_session_pairs_and_ties(spark):
    ins = _events(spark, [(1, "2024-01-01T10:00:00", "a"), (1, "2024-01-01T10:00:00", "a"), (1, "2024-01-01T23:50:00", "b"),
                          (2, "2024-01-01T09:00:00", "c"), (2, "2024-01-01T09:30:00", "d")])
    outs = _events(spark, [(1, "2024-01-01T10:00:00", "x"), (1, "2024-01-02T00:20:00", "y"), (2, "2024-01-01T10:00:00", "z"),
                           (3, "2024-01-01T10:00:00", "w")])
    got = sorted((r.user_id, r.signed_in.strftime("%d %H:%M"), r.signed_out.strftime("%d %H:%M"), r.duration_seconds)
                 for r in sessions.session_durations(ins, outs).collect())
    assert got == [(1, "01 10:00", "01 10:00", 0.0), (1, "01 23:50", "02 00:20", 1800.0), (2, "01 09:30", "01 10:00", 1800.0)]


def test_view_attribution_window(spark):
    def rows(data):
        # Views and cart rows made up for the test: (user, item, time).
        return spark.createDataFrame(data, "user_id long, item_id string, timestamp string").withColumn(
            "event_time", event_time("timestamp")
        ).withColumn("msg_partition", F.lit(0)).withColumn("msg_offset", F.monotonically_increasing_id())

    views = rows([(1, "a", "2024-01-01T09:40:00"), (1, "b", "2024-01-01T09:00:00"), (2, "a", "2024-01-01T10:10:00")])
    carts = rows([(1, "a", "2024-01-01T10:10:00"), (1, "a", "2024-01-01T10:11:00"), (1, "b", "2024-01-01T10:00:00"),
                  (2, "a", "2024-01-01T10:10:00"), (2, None, "2024-01-01T10:10:00")])
    got = [(r.window_start.hour, r.cart_rows, r.attributed) for r in funnel.view_to_cart_attribution_hourly(views, carts).collect()]
    assert got == [(10, 4, 2)]
