"""What shoppers do over time: visits, return after registration, and revenue by customer profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.time import utc_date
from marquee.operators.catalog_topic import item_prices
from marquee.operators.sales import priced_pairs, sum_money
from marquee.plans.duckdb_sql import SALES_PAIRS_SQL, event_time_sql
from marquee.plans.registrations import age_band, user_dimension
from marquee.session import use_utc
from marquee.sources.tables import read_event_table, read_table

ACTIVITY = ("sign_ins", "item_views", "cart_adds", "checkouts")
#: Seconds without an event after which a visit is over.
IDLE = 1800


def activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(user_id, event_time, source)`` of every event with a time, from the tables of ``ACTIVITY``."""
    use_utc(spark)
    rows = None
    for name in ACTIVITY:
        own = read_event_table(spark, data_dir, name).where("event_time is not null").select("user_id", "event_time", F.lit(name).alias("source"))
        rows = own if rows is None else rows.unionByName(own)
    return rows


def shop_visits(events: DataFrame) -> DataFrame:
    """One row per visit: a user's events, each at most ``IDLE`` seconds after the one before.

    Events within one clock-aligned stretch of ``IDLE`` seconds always belong together.  So every stretch is first
    reduced to its ends and counts, and only those, a bounded number for any time span, are put in order per user.
    """
    stretch = F.floor(F.unix_micros("event_time") / (IDLE * 1_000_000)).alias("stretch")
    names = {"sign_ins": "sign_ins", "item_views": "views", "cart_adds": "cart_rows", "checkouts": "checkouts"}
    counts = [F.count(F.when(F.col("source") == source, 1)).alias(name) for source, name in names.items()]
    held = events.groupBy("user_id", stretch).agg(F.min("event_time").alias("started"), F.max("event_time").alias("ended"), *counts)
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    idle = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(in_order))
    visits = held.withColumn("opens", F.coalesce(idle > IDLE * 1_000_000, F.lit(True)).cast("int")).withColumn("visit", F.sum("opens").over(in_order))
    return visits.groupBy("user_id", "visit").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), *[F.sum(name).alias(name) for name in names.values()]
    ).drop("visit")


def shop_visits_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_visits(activity(spark, data_dir))


def registration_retention(registrations: DataFrame, events: DataFrame) -> DataFrame:
    """How many of each day's new users are active so many days later: ``registration_day, days_since, new_users, active_users, retention``.

    Users are new on the day of their first registration.  Days before it and users without one do not count.
    """
    joined = registrations.where("event_time is not null").groupBy("user_id").agg(utc_date(F.min("event_time")).alias("registration_day"))
    cohorts = joined.groupBy("registration_day").agg(F.count("*").alias("new_users"))
    days = events.select("user_id", utc_date("event_time").alias("active_day")).distinct()
    since = F.date_diff("active_day", "registration_day").alias("days_since")
    active = days.join(joined, "user_id").where("active_day >= registration_day").groupBy("registration_day", since).agg(F.count("*").alias("active_users"))
    return active.join(cohorts, "registration_day").select(
        "registration_day", "days_since", "new_users", "active_users", (F.col("active_users") / F.col("new_users")).alias("retention")
    )


def registration_retention_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return registration_retention(read_event_table(spark, data_dir, "registrations"), activity(spark, data_dir))


def segment_revenue(registrations: DataFrame, carts: DataFrame, checkouts: DataFrame, messages: DataFrame) -> DataFrame:
    """Buyers, purchases and revenue per checkout day and the buyer's age band and preferred language, at current list prices.

    Buyers who never registered have neither age band nor language.
    """
    pairs = priced_pairs(carts, checkouts, item_prices(messages), [utc_date("checkout_time").alias("day"), F.col("user_id")])
    bought = pairs.groupBy("day", "user_id").agg(F.sum("pairs").alias("purchases"), sum_money("revenue").alias("revenue"))
    profiles = user_dimension(registrations).select("user_id", age_band().alias("age_band"), "preferred_language")
    return bought.join(profiles, "user_id", "left").groupBy("day", "age_band", "preferred_language").agg(
        F.count("*").alias("buyers"), F.sum("purchases").alias("purchases"), sum_money("revenue").alias("revenue")
    )


def segment_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    tables = [read_table(spark, data_dir, name) for name in ("cart_adds", "checkouts", "catalog_messages")]
    return segment_revenue(read_event_table(spark, data_dir, "registrations"), *tables)


_EVENTS = "(" + " UNION ALL ".join(f"SELECT user_id, {event_time_sql('\"timestamp\"')} AS t, '{name}' AS source FROM {name}" for name in ACTIVITY) + ")"

SHOP_VISITS_SQL = f"""
WITH e AS (SELECT * FROM {_EVENTS} u WHERE t IS NOT NULL),
o AS (SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL {IDLE} SECOND THEN 0 ELSE 1 END AS opens FROM e WINDOW w AS (PARTITION BY user_id ORDER BY t)),
v AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS visit FROM o)
SELECT user_id, min(t) AS started, max(t) AS ended, count(*) FILTER (source = 'sign_ins') AS sign_ins, count(*) FILTER (source = 'item_views') AS views,
       count(*) FILTER (source = 'cart_adds') AS cart_rows, count(*) FILTER (source = 'checkouts') AS checkouts
FROM v GROUP BY user_id, visit
"""

_FIRST_DAY = f"(SELECT user_id, CAST(min({event_time_sql('\"timestamp\"')}) AS DATE) AS registration_day FROM registrations GROUP BY user_id)"

REGISTRATION_RETENTION_SQL = f"""
WITH r AS (SELECT * FROM {_FIRST_DAY} x WHERE registration_day IS NOT NULL)
SELECT registration_day, CAST(CAST(t AS DATE) - registration_day AS INTEGER) AS days_since, any_value(n) AS new_users,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / any_value(n) AS retention
FROM {_EVENTS} e JOIN r USING (user_id) JOIN (SELECT registration_day, count(*) AS n FROM r GROUP BY ALL) c USING (registration_day)
WHERE CAST(t AS DATE) >= registration_day GROUP BY ALL
"""

SEGMENT_REVENUE_SQL = f"""
WITH p AS (SELECT user_id, arg_max(struct_pack(age, preferred_language), (t, arrived, msg_partition, msg_offset)) AS p
           FROM (SELECT *, {event_time_sql('"timestamp"')} AS t FROM registrations) r WHERE t IS NOT NULL GROUP BY user_id)
SELECT CAST(s.t AS DATE) AS day,
       CASE WHEN p.user_id IS NULL THEN NULL WHEN p.p.age BETWEEN 18 AND 24 THEN '18-24' WHEN p.p.age BETWEEN 25 AND 34 THEN '25-34'
            WHEN p.p.age BETWEEN 35 AND 44 THEN '35-44' WHEN p.p.age BETWEEN 45 AND 54 THEN '45-54' WHEN p.p.age BETWEEN 55 AND 64 THEN '55-64'
            WHEN p.p.age BETWEEN 65 AND 95 THEN '65-95' ELSE 'invalid' END AS age_band,
       p.p.preferred_language AS preferred_language, count(DISTINCT s.user_id) AS buyers, count(*) AS purchases, sum(s.amount) AS revenue
FROM ({SALES_PAIRS_SQL}) s LEFT JOIN p USING (user_id) WHERE s.t IS NOT NULL GROUP BY ALL
"""
