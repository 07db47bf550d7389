"""Sign-in and sign-out jobs: net sessions, users signed in, and real sessions.

Sign-outs carry no session id, so sessions are reconstructed per user from
event-time order.  One user may own a large share of all rows, so no job here
sorts a user's full history in one task: rows are first reduced per (user,
hour) or sorted per (user, day), and only the small per-bucket tables are
ordered per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.time import event_time, seconds_between, window_bounds
from marquee.operators.dedup import first_per_key
from marquee.operators.windows import signed_union
from marquee.plans.duckdb_sql import event_time_sql
from marquee.session import use_utc
from marquee.sources.tables import read_table

HOUR_US = 3_600 * 1_000_000


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    ins = read_table(spark, data_dir, "sign_ins").withColumn("event_time", event_time("timestamp"))
    outs = read_table(spark, data_dir, "sign_outs").withColumn("event_time", event_time("timestamp"))
    return ins, outs


def net_sessions(sign_ins: DataFrame, sign_outs: DataFrame, size: str = "1 hour") -> DataFrame:
    """Sign-ins minus sign-outs per epoch-aligned window (the net change, not open sessions)."""
    deltas = signed_union(sign_ins, sign_outs).where(F.col("event_time").isNotNull())
    return (
        deltas.groupBy(F.window("event_time", size).alias("window"))
        .agg(F.sum("delta").cast("long").alias("net_sessions"))
        .select(*window_bounds("window"), "net_sessions")
    )


def net_sessions_backfill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return net_sessions(*_inputs(spark, data_dir))


def _transitions(sign_ins: DataFrame, sign_outs: DataFrame) -> DataFrame:
    """``(user_id, event_time, is_out)`` of timed rows; a sign-out sorts after a sign-in at equal times."""
    return (
        sign_ins.select("user_id", "event_time", F.lit(0).alias("is_out"))
        .unionByName(sign_outs.select("user_id", "event_time", F.lit(1).alias("is_out")))
        .where(F.col("event_time").isNotNull())
    )


def concurrent_sessions(sign_ins: DataFrame, sign_outs: DataFrame) -> DataFrame:
    """Users signed in at the end of each hour that holds a sign-in or sign-out.

    A user is signed in at ``t`` when their latest row before ``t`` is a
    sign-in.  Rows are reduced to the last transition per (user, hour) with a
    partial ``max_by``; per user, a sign-in state at hour ``h`` lasts until the
    user's next active hour ``h'`` and contributes +1 at ``h`` and -1 at
    ``h'``.  A running sum over the hour timeline (one row per hour) gives the
    count at every window end.
    """
    rows = _transitions(sign_ins, sign_outs).withColumn("hour", F.floor(F.unix_micros("event_time") / HOUR_US))
    last = rows.groupBy("user_id", "hour").agg(F.max_by("is_out", F.struct("event_time", "is_out")).alias("is_out"))
    nxt = F.lead("hour").over(Window.partitionBy("user_id").orderBy("hour"))
    opened = last.withColumn("until", nxt).where(F.col("is_out") == 0)
    deltas = opened.select("hour", F.lit(1).alias("d")).unionByName(
        opened.where(F.col("until").isNotNull()).select(F.col("until").alias("hour"), F.lit(-1).alias("d"))
    )
    active = rows.select("hour").distinct().withColumn("d", F.lit(0))
    timeline = deltas.unionByName(active).groupBy("hour").agg(F.sum("d").alias("d"))
    running = F.sum("d").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start = F.timestamp_micros(F.col("hour") * HOUR_US)
    return (
        timeline.withColumn("open_sessions", running.cast("long"))
        .join(active.select("hour"), "hour", "left_semi")
        .select(start.alias("window_start"), (start + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "open_sessions")
    )


def concurrent_sessions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return concurrent_sessions(*_inputs(spark, data_dir))


def session_durations(sign_ins: DataFrame, sign_outs: DataFrame) -> DataFrame:
    """Sessions: a sign-in whose next row (by event time, sign-outs after sign-ins at ties) is a sign-out.

    Retries (rows sharing a ``msg_key`` within a table) count once.  The
    "next row" is found in two levels: within each (user, hour) by ``lead``,
    and for the last row of an hour from the first row of the user's next
    active hour, so the largest sort is one user's hour, never their whole
    history.
    """
    order = [F.col("arrived"), F.col("msg_partition"), F.col("msg_offset")]
    rows = _transitions(first_per_key(sign_ins, ["msg_key"], order), first_per_key(sign_outs, ["msg_key"], order)).withColumn(
        "bucket", F.floor(F.unix_micros("event_time") / HOUR_US)
    )
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("event_time", "is_out")
    with_next = rows.withColumn("next_time", F.lead("event_time").over(in_bucket)).withColumn(
        "next_out", F.lead("is_out").over(in_bucket)
    )
    firsts = rows.groupBy("user_id", "bucket").agg(F.min_by(F.struct("event_time", "is_out"), F.struct("event_time", "is_out")).alias("f"))
    following = firsts.select(
        "user_id",
        F.lag("bucket").over(Window.partitionBy("user_id").orderBy("bucket")).alias("bucket"),
        F.col("f.event_time").alias("carry_time"),
        F.col("f.is_out").alias("carry_out"),
    ).where(F.col("bucket").isNotNull())
    sign_in_rows = with_next.where(F.col("is_out") == 0)
    resolved = sign_in_rows.join(following, ["user_id", "bucket"], "left").select(
        "user_id",
        F.col("event_time").alias("signed_in"),
        F.coalesce("next_time", "carry_time").alias("signed_out"),
        F.when(F.col("next_time").isNotNull(), F.col("next_out")).otherwise(F.col("carry_out")).alias("next_is_out"),
    )
    return resolved.where(F.col("next_is_out") == 1).select(
        "user_id", "signed_in", "signed_out", seconds_between("signed_out", "signed_in").alias("duration_seconds")
    )


def session_durations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_durations(*_inputs(spark, data_dir))


# ---------------------------------------------------------------- DuckDB restatements

_ROWS = f"""(SELECT user_id, {event_time_sql('"timestamp"')} AS t, 0 AS is_out, msg_key, arrived, msg_partition, msg_offset
 FROM sign_ins UNION ALL
 SELECT user_id, {event_time_sql('"timestamp"')} AS t, 1 AS is_out, msg_key, arrived, msg_partition, msg_offset FROM sign_outs)"""

NET_SESSIONS_BACKFILL_SQL = f"""
SELECT date_trunc('hour', t) AS window_start, date_trunc('hour', t) + INTERVAL 1 HOUR AS window_end,
       CAST(sum(CASE WHEN is_out = 1 THEN -1 ELSE 1 END) AS BIGINT) AS net_sessions
FROM {_ROWS} r WHERE t IS NOT NULL GROUP BY ALL
"""

CONCURRENT_SESSIONS_SQL = f"""
WITH r AS (SELECT * FROM {_ROWS} x WHERE t IS NOT NULL),
w AS (SELECT DISTINCT date_trunc('hour', t) AS ws FROM r)
SELECT w.ws AS window_start, w.ws + INTERVAL 1 HOUR AS window_end,
       (SELECT count(*) FROM (SELECT user_id, arg_max(is_out, (t, is_out)) AS last_out FROM r
                              WHERE r.t < w.ws + INTERVAL 1 HOUR GROUP BY user_id) s WHERE last_out = 0) AS open_sessions
FROM w
"""

SESSION_DURATIONS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (is_out, msg_key) * FROM {_ROWS} x ORDER BY is_out, msg_key, arrived, msg_partition, msg_offset),
o AS (SELECT user_id, t, is_out,
             lead(t) OVER (PARTITION BY user_id ORDER BY t, is_out) AS nt,
             lead(is_out) OVER (PARTITION BY user_id ORDER BY t, is_out) AS nout
      FROM d WHERE t IS NOT NULL)
SELECT user_id, t AS signed_in, nt AS signed_out, (epoch_us(nt) - epoch_us(t)) / 1e6 AS duration_seconds
FROM o WHERE is_out = 0 AND nout = 1
"""
