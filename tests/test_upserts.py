"""Upserts: merging batches into the user dimension and the current catalog equals building from all rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.functions.time import event_time
from marquee.plans import registrations
from marquee.sources.sinks import merge_into
from tests.compare import rows_of_spark


def test_user_dimension_upsert_in_two_batches(spark, sf001):
    regs = spark.read.parquet(f"{sf001}/registrations.parquet").withColumn("event_time", event_time("timestamp"))
    cut = regs.select(F.percentile_approx(F.unix_seconds("arrived"), 0.5)).first()[0]
    first = regs.where(F.unix_seconds("arrived") < cut)
    second = regs.where(F.unix_seconds("arrived") >= cut)
    retried = first.limit(5).withColumn("arrived", F.col("arrived") + F.expr("INTERVAL 60 DAYS"))
    second, landed = second.unionByName(retried), regs.unionByName(retried)
    merged = registrations.upsert_user_dimension(registrations.user_dimension(first), second, landed)
    full = registrations.user_dimension(landed)
    assert rows_of_spark(merged, full.columns) == rows_of_spark(full, full.columns)


def test_merge_into_replaces_and_inserts(spark):
    current = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    updates = spark.createDataFrame([("b", 20), ("c", 30), (None, 33)], "k string, v int")
    got = sorted(merge_into(current, updates, ["k"]).collect(), key=lambda r: (r.k is None, r.k or ""))
    assert [(r.k, r.v) for r in got] == [("a", 1), ("b", 20), ("c", 30), (None, 33)]
