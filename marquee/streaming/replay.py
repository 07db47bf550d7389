"""Replaying a micro-batch stream's late-data decisions on a batch table.

A stream that reads the topic in micro-batches of fixed arrival-time slots and
watermarks event time by ``delay`` drops a row of slot ``s`` from a window
that ends at or before ``W(s-1)``, where ``W(k)`` is the smallest, over inputs
that had rows in slots before ``k``, of that input's latest event time there,
minus ``delay``.  (Spark filters late rows against the previous batch's
watermark.)  Every window that keeps a counted row is emitted once the input
ends.

Those decisions depend only on per-slot maxima, so they can be recomputed in
batch: the per-slot table has one row per non-empty slot (bounded by the time
span, not the data), its running maxima give each slot's threshold, and the
threshold table is broadcast back to the rows.  This lets a backfill reproduce
exactly what the live job appended, and lists the rows it dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.time import arrival_slot

DEFAULT_SLOT_MINUTES = 10
DEFAULT_DELAY_SECONDS = 3600


def slot_thresholds(
    inputs: Sequence[DataFrame],
    time: str = "event_time",
    arrived: str = "arrived",
    slot_minutes: int = DEFAULT_SLOT_MINUTES,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
) -> DataFrame:
    """``(slot, threshold)``: the late-data watermark a row arriving in ``slot`` is marked by.

    ``threshold`` is NULL while no input has rows two slots back.
    """
    parts = [
        df.where(F.col(time).isNotNull()).select(
            arrival_slot(arrived, slot_minutes).alias("slot"), F.lit(i).alias("input"), F.col(time).alias("t")
        )
        for i, df in enumerate(inputs)
    ]
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    per_slot = unioned.groupBy("slot").agg(
        *[F.max(F.when(F.col("input") == i, F.col("t"))).alias(f"m{i}") for i in range(len(inputs))]
    )
    before_previous = Window.orderBy("slot").rangeBetween(Window.unboundedPreceding, -2)
    seen = [F.max(f"m{i}").over(before_previous) for i in range(len(inputs))]
    lowest = seen[0] if len(seen) == 1 else F.least(*seen)
    return per_slot.select(
        "slot", (F.unix_micros(lowest) - delay_seconds * 1_000_000).alias("threshold_us")
    ).select("slot", F.timestamp_micros("threshold_us").alias("threshold"))


def mark_late_rows(
    df: DataFrame,
    thresholds: DataFrame,
    window_end: str = "window_end",
    arrived: str = "arrived",
    slot_minutes: int = DEFAULT_SLOT_MINUTES,
) -> DataFrame:
    """Add ``watermark`` (the row's slot threshold) and ``counted`` (its window ends after it)."""
    with_slot = df.withColumn("slot", arrival_slot(arrived, slot_minutes))
    joined = with_slot.join(F.broadcast(thresholds), "slot", "left")
    return joined.withColumn("watermark", F.col("threshold")).withColumn(
        "counted", F.col("threshold").isNull() | (F.col(window_end) > F.col("threshold"))
    ).drop("threshold", "slot")
