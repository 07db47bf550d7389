"""Registration, session, funnel, user and audit jobs against DuckDB restatements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.plans import audits, funnel, registrations


def test_sliding_totals_four_times_rows(spark, sf001):
    counts = registrations.registrations_sliding_backfill_query(spark, sf001)
    timed = registrations._registrations(spark, sf001).where("event_time is not null").count()
    assert counts.groupBy().sum("registrations").first()[0] == 4 * timed


def test_lag_quantiles_rank_error(spark, sf001, duck):
    got = audits.event_lag_quantiles_query(spark, sf001).collect()
    lags = {}
    for name in ("registrations", "sign_ins", "sign_outs", "item_views", "cart_adds", "checkouts"):
        for day, lag in duck.execute(
            f"""SELECT CAST(arrived AT TIME ZONE 'UTC' AS DATE), (epoch_us(arrived AT TIME ZONE 'UTC') - epoch_us(t)) / 1e6
                FROM (SELECT *, {audits.event_time_sql('"timestamp"')} AS t FROM {name}) x WHERE t IS NOT NULL"""
        ).fetchall():
            lags.setdefault((name, day), []).append(lag)
    assert len(got) == len(lags)
    for r in got:
        values = lags[(r.table_name, r.day)]
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            share = sum(x <= v for x in values) / len(values)
            assert q - 0.01 <= share or share >= q, (r, q, share)
            assert sum(x < v for x in values) / len(values) <= q + 0.01


def test_user_history_across_hours_and_ties(spark):
    # Registrations made up for the test: one user changing language across hours, repeats and a tie.
    rows = [
        (1, "2024-01-01T10:00:00", "eng", 0), (1, "2024-01-01T10:30:00", "eng", 1), (1, "2024-01-01T12:00:00", "geo", 2),
        (1, "2024-01-01T12:00:00", "geo", 3), (1, "2024-01-01T15:00:00", "eng", 4), (1, "2024-01-01T15:10:00", None, 5),
        (2, "2024-01-01T09:00:00", None, 6), (2, "bad", "eng", 7),
    ]
    df = spark.createDataFrame(rows, "user_id long, timestamp string, preferred_language string, msg_offset long")
    df = (df.withColumn("event_time", registrations.event_time("timestamp")).withColumn("arrived", F.col("event_time"))
          .withColumn("msg_partition", F.lit(0)).withColumn("age", F.lit(30)).withColumn("masked_email", F.lit("a")))
    got = {(r.user_id, r.preferred_language, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.registrations)
           for r in registrations.user_dimension_history(df).collect()}
    assert got == {(1, None, 15, None, 1), (1, "eng", 10, 12, 2), (1, "eng", 15, 15, 1), (1, "geo", 12, 15, 2),
                   (2, None, 9, None, 1)}
