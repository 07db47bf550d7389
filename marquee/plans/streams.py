"""What the live registration and session streams emit, recomputed from the stored topics.

The live jobs (``marquee.streaming.jobs``) read each topic in 10-minute
micro-batches of arrival time, watermark event time by one hour and append
closed windows.  These functions apply the same late-data rule to the whole
stored history with ``marquee.streaming.replay`` so the metrics tables can be
rebuilt, audited or compared with a backfill that counts every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.time import event_time, window_bounds
from marquee.plans.duckdb_sql import event_time_sql
from marquee.session import use_utc
from marquee.sources.tables import read_table
from marquee.streaming.replay import mark_late_rows, slot_thresholds


def _timed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name).withColumn("event_time", event_time("timestamp"))


def _generated(as_of=None):
    return F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()


def _windows(df: DataFrame, size: str, slide: str | None) -> DataFrame:
    window = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    return df.where(F.col("event_time").isNotNull()).select("*", window.alias("window")).select(
        "*", *window_bounds("window")
    )


def streamed_registration_counts(
    registrations: DataFrame, size: str = "1 hour", slide: str | None = None, as_of=None
) -> DataFrame:
    """Windows the registration stream appends, with the rows its watermark kept.

    Dropping is decided per row and window, so with sliding windows a late row
    may still count in the windows that are open.
    """
    thresholds = slot_thresholds([registrations])
    marked = mark_late_rows(_windows(registrations, size, slide), thresholds).where("counted")
    return (
        marked.groupBy("window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("registrations"))
        .select(
            "window_start", "window_end", F.lit("sliding" if slide else "tumbling").alias("window_type"),
            "registrations", _generated(as_of).alias("generated_at"),
        )
    )


def registrations_hourly_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return streamed_registration_counts(_timed(spark, data_dir, "registrations"))


def registrations_sliding_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return streamed_registration_counts(_timed(spark, data_dir, "registrations"), slide="15 minutes")


def late_registrations(registrations: DataFrame) -> DataFrame:
    """Rows the hourly registration stream drops, with the watermark that dropped them."""
    thresholds = slot_thresholds([registrations])
    marked = mark_late_rows(_windows(registrations, "1 hour", None), thresholds).where(~F.col("counted"))
    return marked.select("msg_partition", "msg_offset", "event_time", "arrived", "window_start", "watermark")


def late_registrations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_registrations(_timed(spark, data_dir, "registrations"))


def streamed_net_sessions(sign_ins: DataFrame, sign_outs: DataFrame) -> DataFrame:
    """Windows the net-session stream appends: the slower input's watermark governs both."""
    thresholds = slot_thresholds([sign_ins, sign_outs])
    rows = sign_ins.select("event_time", "arrived", F.lit(1).alias("delta")).unionByName(
        sign_outs.select("event_time", "arrived", F.lit(-1).alias("delta"))
    )
    marked = mark_late_rows(_windows(rows, "1 hour", None), thresholds).where("counted")
    return marked.groupBy("window_start", "window_end").agg(F.sum("delta").cast("long").alias("net_sessions"))


def net_sessions_hourly_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return streamed_net_sessions(_timed(spark, data_dir, "sign_ins"), _timed(spark, data_dir, "sign_outs"))


# ---------------------------------------------------------------- DuckDB restatements


def _slot_sql(col: str) -> str:
    return f"CAST(floor(epoch_us({col}) / 600000000) AS BIGINT)"


def _timed_sql(table: str, delta: int) -> str:
    return (
        f"SELECT msg_partition, msg_offset, (arrived AT TIME ZONE 'UTC') AS arr, {delta} AS delta, "
        f"{_slot_sql('arrived')} AS slot, {event_time_sql(chr(34) + 'timestamp' + chr(34))} AS t FROM {table}"
    )


LATE_REGISTRATIONS_SQL = f"""
WITH r AS ({_timed_sql('registrations', 1)}),
s AS (SELECT slot, max(t) AS m FROM r WHERE t IS NOT NULL GROUP BY slot),
w AS (SELECT slot, max(m) OVER (ORDER BY slot RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - INTERVAL 1 HOUR AS wm
      FROM s)
SELECT r.msg_partition, r.msg_offset, r.t AS event_time, r.arr AS arrived, date_trunc('hour', r.t) AS window_start,
       w.wm AS watermark
FROM r JOIN w ON r.slot = w.slot
WHERE r.t IS NOT NULL AND w.wm IS NOT NULL AND date_trunc('hour', r.t) + INTERVAL 1 HOUR <= w.wm
"""

NET_SESSIONS_HOURLY_SQL = f"""
WITH r AS ({_timed_sql('sign_ins', 1)} UNION ALL {_timed_sql('sign_outs', -1)}),
s AS (SELECT slot, max(t) FILTER (WHERE delta = 1) AS m_in, max(t) FILTER (WHERE delta = -1) AS m_out
      FROM r WHERE t IS NOT NULL GROUP BY slot),
c AS (SELECT slot,
             max(m_in) OVER (ORDER BY slot RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS w_in,
             max(m_out) OVER (ORDER BY slot RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS w_out
      FROM s),
w AS (SELECT slot, CASE WHEN w_in IS NULL THEN w_out WHEN w_out IS NULL THEN w_in
                        WHEN w_in < w_out THEN w_in ELSE w_out END - INTERVAL 1 HOUR AS wm FROM c)
SELECT date_trunc('hour', r.t) AS window_start, date_trunc('hour', r.t) + INTERVAL 1 HOUR AS window_end,
       CAST(sum(r.delta) AS BIGINT) AS net_sessions
FROM r JOIN w ON r.slot = w.slot
WHERE r.t IS NOT NULL AND (w.wm IS NULL OR date_trunc('hour', r.t) + INTERVAL 1 HOUR > w.wm)
GROUP BY ALL
"""
