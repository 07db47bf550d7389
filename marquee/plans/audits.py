"""Data-quality jobs over the event topics: time audits, retries and delivery lag."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.time import event_time, is_zoned, seconds_between, utc_date, window_bounds
from marquee.operators.dedup import first_per_key
from marquee.plans.duckdb_sql import event_time_sql
from marquee.session import use_utc
from marquee.sources.tables import EVENT_TABLE_NAMES, read_table


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return {n: read_table(spark, data_dir, n) for n in EVENT_TABLE_NAMES}


def _timed(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [
            df.select(F.lit(name).alias("table_name"), "timestamp", "arrived", event_time("timestamp").alias("event_time"))
            for name, df in tables.items()
        ],
    )


def timestamp_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per event table: rows, unparseable, zoned, future-dated (over a minute ahead of arrival) and over-an-hour-late rows."""
    rows = _timed(tables)
    parsed = F.col("event_time").isNotNull()
    return rows.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~parsed, 1)).alias("no_event_time"),
        F.count(F.when(parsed & is_zoned("timestamp"), 1)).alias("zoned"),
        F.count(F.when(parsed & (F.col("event_time") > F.col("arrived") + F.expr("INTERVAL 1 MINUTE")), 1)).alias("future_dated"),
        F.count(F.when(parsed & (F.col("arrived") > F.col("event_time") + F.expr("INTERVAL 1 HOUR")), 1)).alias("late_over_hour"),
        F.min("event_time").alias("earliest"),
        F.max("event_time").alias("latest"),
    )


def timestamp_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return timestamp_audit(_tables(spark, data_dir))


def dedup_cart_adds(carts: DataFrame) -> DataFrame:
    """One cart row per ``msg_key``: the earliest arrival, then the smallest (partition, offset)."""
    return first_per_key(carts, ["msg_key"], order=[F.col("arrived"), F.col("msg_partition"), F.col("msg_offset")])


def dedup_cart_adds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return dedup_cart_adds(read_table(spark, data_dir, "cart_adds"))


def event_lag_quantiles(tables: dict[str, DataFrame], accuracy: int = 10_000) -> DataFrame:
    """Approximate delivery-lag percentiles (arrival minus event time, seconds) per table and arrival day."""
    lags = _timed(tables).where(F.col("event_time").isNotNull()).select(
        "table_name", utc_date("arrived").alias("day"), seconds_between("arrived", "event_time").alias("lag")
    )
    return (
        lags.groupBy("table_name", "day")
        .agg(F.count(F.lit(1)).alias("rows"), F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy).alias("q"))
        .select("table_name", "day", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


def event_lag_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_lag_quantiles(_tables(spark, data_dir))


# ---------------------------------------------------------------- DuckDB restatements

TIMESTAMP_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{n}' AS table_name, count(*) AS rows, count(*) FILTER (WHERE t IS NULL) AS no_event_time,
       count(*) FILTER (WHERE t IS NOT NULL AND regexp_matches("timestamp", '(Z|[+-]\\d{{2}}:\\d{{2}})$')) AS zoned,
       count(*) FILTER (WHERE t > (arrived AT TIME ZONE 'UTC') + INTERVAL 1 MINUTE) AS future_dated,
       count(*) FILTER (WHERE (arrived AT TIME ZONE 'UTC') > t + INTERVAL 1 HOUR) AS late_over_hour,
       min(t) AS earliest, max(t) AS latest
FROM (SELECT *, {event_time_sql('"timestamp"')} AS t FROM {n}) x"""
    for n in EVENT_TABLE_NAMES
)

DEDUP_CART_ADDS_SQL = """
SELECT msg_key, msg_partition, msg_offset, arrived, "timestamp", event_name, item_id, user_id, cart_id
FROM cart_adds QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY arrived, msg_partition, msg_offset) = 1
"""


def topic_volume(wire: DataFrame) -> DataFrame:
    """Each topic's messages per hour beside its usual number at that hour of day: ``topic, window_start, window_end, messages, usual, ratio``.

    An hour in which any topic sends has a row for every topic, with 0 for a silent one.  ``usual`` is the median over all
    days, silent hours among them.  A message captured twice counts once.
    """
    once = wire.dropDuplicates(["topic", "partition", "offset"])
    hourly = once.groupBy("topic", F.window("timestamp", "1 hour").alias("window")).agg(F.count("*").alias("messages"))
    # One row per hour, then one for each topic; topics are as few as the producers' configuration lists.
    topics = hourly.agg(F.collect_set("topic").alias("topics"))
    grid = hourly.select("window").distinct().join(F.broadcast(topics)).select("window", F.explode("topics").alias("topic"))
    filled = grid.join(hourly, ["topic", "window"], "left").select("topic", *window_bounds("window"), F.coalesce("messages", F.lit(0)).alias("messages"))
    hour_of_day = F.pmod(F.floor(F.unix_seconds("window_start") / 3600), F.lit(24)).alias("hour")
    usual = filled.groupBy("topic", hour_of_day).agg(F.median("messages").alias("usual"))
    return filled.select("*", hour_of_day).join(usual, ["topic", "hour"]).select(
        "topic", "window_start", "window_end", "messages", "usual", F.when(F.col("usual") > 0, F.col("messages") / F.col("usual")).alias("ratio")
    )


def topic_volume_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return topic_volume(read_table(spark, data_dir, "wire_messages"))


TOPIC_VOLUME_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS h FROM wire_messages),
c AS (SELECT t.topic, w.h, count(m.topic) AS n FROM (SELECT DISTINCT topic FROM m) t CROSS JOIN (SELECT DISTINCT h FROM m) w
      LEFT JOIN m ON m.topic = t.topic AND m.h = w.h GROUP BY ALL)
SELECT topic, h AS window_start, h + INTERVAL 1 HOUR AS window_end, n AS messages,
       median(n) OVER (PARTITION BY topic, hour(h)) AS usual, n / nullif(median(n) OVER (PARTITION BY topic, hour(h)), 0) AS ratio
FROM c
"""
