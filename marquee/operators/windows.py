"""Windowed aggregates over event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.time import window_bounds


def windowed_count(df: DataFrame, time: str, size: str, slide: str | None = None, name: str = "count") -> DataFrame:
    """Rows per epoch-aligned window (a row lies in ``size / slide`` windows when sliding)."""
    window = F.window(time, size, slide) if slide else F.window(time, size)
    return (
        df.where(F.col(time).isNotNull())
        .groupBy(window.alias("window"))
        .agg(F.count(F.lit(1)).alias(name))
        .select(*window_bounds("window"), name)
    )


def windowed_sum(df: DataFrame, time: str, size: str, keys: list[str], value: str, name: str) -> DataFrame:
    """Sum of ``value`` per key and epoch-aligned window; NULL when every value is NULL."""
    return (
        df.where(F.col(time).isNotNull())
        .groupBy(*keys, F.window(time, size).alias("window"))
        .agg(F.sum(value).alias(name))
        .select(*keys, *window_bounds("window"), name)
    )


def signed_union(opens: DataFrame, closes: DataFrame, time: str = "event_time") -> DataFrame:
    """Opening events as +1 and closing events as -1 in one table of ``(time, delta)``."""
    return opens.select(F.col(time).alias(time), F.lit(1).alias("delta")).unionByName(
        closes.select(F.col(time).alias(time), F.lit(-1).alias("delta"))
    )
