"""Registration jobs: windowed counts, language and age splits, repeats and the user dimension.

Event time is the parsed UTC timestamp; rows without one fall in no window.
Batch backfills count every row however late it arrived; the streaming forms
of the hourly and sliding counts live in ``marquee.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.time import event_time, utc_date, window_bounds
from marquee.operators.windows import windowed_count
from marquee.plans.duckdb_sql import event_time_sql
from marquee.session import use_utc
from marquee.sources.sinks import merge_into
from marquee.sources.tables import read_table

AGE_BANDS = (("18-24", 18, 24), ("25-34", 25, 34), ("35-44", 35, 44), ("45-54", 45, 54), ("55-64", 55, 64), ("65-95", 65, 95))


def _registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "registrations").withColumn("event_time", event_time("timestamp"))


def _generated(as_of=None):
    return F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()


def registration_counts(
    registrations: DataFrame, size: str = "1 hour", slide: str | None = None, as_of=None
) -> DataFrame:
    """Registrations (rows, not distinct users) per epoch-aligned window, tagged tumbling or sliding.

    ``registrations`` needs an ``event_time`` column.  Columns:
    ``window_start, window_end, window_type, registrations, generated_at``.
    """
    counted = windowed_count(registrations, "event_time", size, slide, "registrations")
    return counted.select(
        "window_start",
        "window_end",
        F.lit("sliding" if slide else "tumbling").alias("window_type"),
        "registrations",
        _generated(as_of).alias("generated_at"),
    )


def registrations_hourly_backfill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return registration_counts(_registrations(spark, data_dir))


def registrations_sliding_backfill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return registration_counts(_registrations(spark, data_dir), slide="15 minutes")


def registrations_by_language_hourly(registrations: DataFrame) -> DataFrame:
    """Hourly registrations and distinct registering users per preferred language, kept exactly as stored."""
    return (
        registrations.where(F.col("event_time").isNotNull())
        .groupBy(F.window("event_time", "1 hour").alias("window"), "preferred_language")
        .agg(F.count(F.lit(1)).alias("registrations"), F.countDistinct("user_id").alias("users"))
        .select(*window_bounds("window"), "preferred_language", "registrations", "users")
    )


def registrations_by_language_hourly_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return registrations_by_language_hourly(_registrations(spark, data_dir))


def age_band(age: str = "age"):
    """Age band label, ``invalid`` for a NULL age or one outside 18-95."""
    expr = F.lit("invalid")
    for label, lo, hi in reversed(AGE_BANDS):
        expr = F.when(F.col(age).between(lo, hi), label).otherwise(expr)
    return expr


def registrations_age_bands_daily(registrations: DataFrame) -> DataFrame:
    """Daily registrations and distinct users by age band."""
    return (
        registrations.where(F.col("event_time").isNotNull())
        .groupBy(utc_date("event_time").alias("day"), age_band().alias("age_band"))
        .agg(F.count(F.lit(1)).alias("registrations"), F.countDistinct("user_id").alias("users"))
    )


def registrations_age_bands_daily_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return registrations_age_bands_daily(_registrations(spark, data_dir))


def repeat_registrations(registrations: DataFrame) -> DataFrame:
    """Users with two or more registrations (distinct message keys), with their rows, times and ages."""
    return (
        registrations.groupBy("user_id")
        .agg(
            F.countDistinct("msg_key").alias("registrations"),
            F.count(F.lit(1)).alias("rows"),
            F.min("event_time").alias("first_registered"),
            F.max("event_time").alias("last_registered"),
            F.countDistinct("age").alias("ages"),
        )
        .where(F.col("registrations") >= 2)
    )


def repeat_registrations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_registrations(_registrations(spark, data_dir))


def user_dimension(registrations: DataFrame) -> DataFrame:
    """One row per user with the details of their latest registration.

    Latest is by event time, then arrival, then (partition, offset); the choice
    is a ``max_by`` partial aggregate, so a user with very many registrations
    is reduced before the shuffle.
    """
    timed = registrations.where(F.col("event_time").isNotNull())
    order = F.struct("event_time", "arrived", "msg_partition", "msg_offset")
    details = F.struct("age", "masked_email", "preferred_language")
    return timed.groupBy("user_id").agg(
        F.max_by(details, order).alias("d"),
        F.min("event_time").alias("first_registered"),
        F.max("event_time").alias("last_registered"),
        F.countDistinct("msg_key").alias("registrations"),
    ).select(
        "user_id", "d.age", "d.masked_email", "d.preferred_language", "first_registered", "last_registered", "registrations"
    )


def user_dimension_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_dimension(_registrations(spark, data_dir))


def user_dimension_history(registrations: DataFrame) -> DataFrame:
    """Type-2 history of each user's registration details.

    A user's timed registrations, ordered by event time, arrival and
    (partition, offset), are cut into runs of equal ``(age, masked_email,
    preferred_language)`` (NULL equal to NULL); each run is valid from its
    first registration until the next run's first.

    No step orders a user's whole history in one task: rows are sorted within
    (user, hour) buckets; the row before a bucket's first row comes from the
    last row of the user's previous active bucket, and run numbers are a
    two-level prefix sum of change flags (per bucket, then over the user's
    buckets).  Only the runs themselves, the output, are ordered per user.
    """
    order_cols = ["event_time", "arrived", "msg_partition", "msg_offset"]
    order = F.struct(*order_cols)
    details = F.struct("age", "masked_email", "preferred_language")
    rows = registrations.where(F.col("event_time").isNotNull()).select(
        "user_id", *order_cols, details.alias("d"), F.floor(F.unix_micros("event_time") / 3_600_000_000).alias("bucket")
    )
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy(*order_cols)
    per_bucket = rows.groupBy("user_id", "bucket").agg(F.max_by("d", order).alias("last_d"))
    over_buckets = Window.partitionBy("user_id").orderBy("bucket")
    carried = per_bucket.select(
        "user_id", "bucket", F.lag("last_d").over(over_buckets).alias("carry_d"),
        F.lag("bucket").over(over_buckets).alias("prev_bucket"),
    )
    flagged = (
        rows.withColumn("prev_d", F.lag("d").over(in_bucket))
        .withColumn("pos", F.row_number().over(in_bucket))
        .join(carried, ["user_id", "bucket"])
        .withColumn("prev", F.when(F.col("pos") == 1, F.col("carry_d")).otherwise(F.col("prev_d")))
        .withColumn(
            "new_run",
            ((F.col("pos") == 1) & F.col("prev_bucket").isNull() | ~F.col("d").eqNullSafe(F.col("prev"))).cast("long"),
        )
    )
    flags_per_bucket = flagged.groupBy("user_id", "bucket").agg(F.sum("new_run").alias("flags"))
    before = F.sum("flags").over(over_buckets.rowsBetween(Window.unboundedPreceding, -1))
    bucket_offsets = flags_per_bucket.select("user_id", "bucket", F.coalesce(before, F.lit(0)).alias("runs_before"))
    numbered = flagged.join(bucket_offsets, ["user_id", "bucket"]).withColumn(
        "run", F.col("runs_before") + F.sum("new_run").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    grouped = numbered.groupBy("user_id", "run").agg(
        F.min_by("d", order).alias("d"), F.min("event_time").alias("valid_from"), F.count(F.lit(1)).alias("registrations")
    )
    return grouped.select(
        "user_id", "d.age", "d.masked_email", "d.preferred_language", "valid_from",
        F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("run")).alias("valid_to"),
        "registrations",
    )


def user_dimension_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_dimension_history(_registrations(spark, data_dir))


def upsert_user_dimension(current: DataFrame, batch: DataFrame, landed: DataFrame) -> DataFrame:
    """Merge a batch of registrations into the user dimension on ``user_id``.

    The batch's users are recomputed from ``landed``, all registrations landed
    so far with the batch's among them, so a message retried in a later batch
    counts once and the result equals a full rebuild.
    """
    users = batch.select(F.col("user_id").alias("batch_user")).distinct()
    own = landed.join(users, landed.user_id.eqNullSafe(users.batch_user), "left_semi")
    return merge_into(current, user_dimension(own), ["user_id"])


# ---------------------------------------------------------------- DuckDB restatements

_REG = f"(SELECT *, {event_time_sql('\"timestamp\"')} AS t FROM registrations)"

REGISTRATIONS_HOURLY_BACKFILL_SQL = f"""
SELECT date_trunc('hour', t) AS window_start, date_trunc('hour', t) + INTERVAL 1 HOUR AS window_end,
       'tumbling' AS window_type, count(*) AS registrations
FROM {_REG} r WHERE t IS NOT NULL GROUP BY ALL
"""

REGISTRATIONS_SLIDING_BACKFILL_SQL = f"""
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, 'sliding' AS window_type, count(*) AS registrations
FROM (SELECT time_bucket(INTERVAL 15 MINUTE, t) - k * INTERVAL 15 MINUTE AS ws FROM {_REG} r, range(4) s(k)
      WHERE t IS NOT NULL) x GROUP BY ALL
"""

REGISTRATIONS_BY_LANGUAGE_HOURLY_SQL = f"""
SELECT date_trunc('hour', t) AS window_start, date_trunc('hour', t) + INTERVAL 1 HOUR AS window_end,
       preferred_language, count(*) AS registrations, count(DISTINCT user_id) AS users
FROM {_REG} r WHERE t IS NOT NULL GROUP BY ALL
"""

REGISTRATIONS_AGE_BANDS_DAILY_SQL = f"""
SELECT CAST(t AS DATE) AS day,
       CASE WHEN age BETWEEN 18 AND 24 THEN '18-24' WHEN age BETWEEN 25 AND 34 THEN '25-34'
            WHEN age BETWEEN 35 AND 44 THEN '35-44' WHEN age BETWEEN 45 AND 54 THEN '45-54'
            WHEN age BETWEEN 55 AND 64 THEN '55-64' WHEN age BETWEEN 65 AND 95 THEN '65-95' ELSE 'invalid' END AS age_band,
       count(*) AS registrations, count(DISTINCT user_id) AS users
FROM {_REG} r WHERE t IS NOT NULL GROUP BY ALL
"""

REPEAT_REGISTRATIONS_SQL = f"""
SELECT user_id, count(DISTINCT msg_key) AS registrations, count(*) AS rows, min(t) AS first_registered,
       max(t) AS last_registered, count(DISTINCT age) AS ages
FROM {_REG} r GROUP BY user_id HAVING count(DISTINCT msg_key) >= 2
"""

USER_DIMENSION_SQL = f"""
SELECT user_id, arg_max(age, (t, arrived, msg_partition, msg_offset)) AS age,
       arg_max(masked_email, (t, arrived, msg_partition, msg_offset)) AS masked_email,
       arg_max(preferred_language, (t, arrived, msg_partition, msg_offset)) AS preferred_language,
       min(t) AS first_registered, max(t) AS last_registered, count(DISTINCT msg_key) AS registrations
FROM {_REG} r WHERE t IS NOT NULL GROUP BY user_id
"""

USER_DIMENSION_HISTORY_SQL = f"""
WITH r AS (SELECT * FROM {_REG} x WHERE t IS NOT NULL),
f AS (SELECT *, CASE WHEN row_number() OVER w = 1
                       OR (lag(age) OVER w IS DISTINCT FROM age)
                       OR (lag(masked_email) OVER w IS DISTINCT FROM masked_email)
                       OR (lag(preferred_language) OVER w IS DISTINCT FROM preferred_language) THEN 1 ELSE 0 END AS new_run
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY t, arrived, msg_partition, msg_offset)),
g AS (SELECT *, sum(new_run) OVER (PARTITION BY user_id ORDER BY t, arrived, msg_partition, msg_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM f),
h AS (SELECT user_id, run, arg_min(age, (t, arrived, msg_partition, msg_offset)) AS age,
             arg_min(masked_email, (t, arrived, msg_partition, msg_offset)) AS masked_email,
             arg_min(preferred_language, (t, arrived, msg_partition, msg_offset)) AS preferred_language,
             min(t) AS valid_from, count(*) AS registrations
      FROM g GROUP BY user_id, run)
SELECT user_id, age, masked_email, preferred_language, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY run) AS valid_to, registrations
FROM h
"""
