"""The shop's hourly dashboard and the way of new users to their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.time import event_time, seconds_between, utc_date
from marquee.operators.catalog_topic import item_prices
from marquee.operators.sales import priced_pairs, sum_money
from marquee.plans.duckdb_sql import event_time_sql
from marquee.plans.landing import decoded_all_topics
from marquee.schemas import EVENT_LAYOUTS
from marquee.session import use_utc
from marquee.sources.tables import read_event_table, read_table

#: Steps of a new user after registration: the table that shows each, and the column that counts who reached it.
STEPS = {"sign_ins": "signed_in", "item_views": "viewed", "cart_adds": "added", "checkouts": "bought"}


def shop_metrics(wire: DataFrame, catalog_messages: DataFrame) -> DataFrame:
    """One row per hour with any event: ``window_start, registrations, net_sessions, views, cart_rows, checkouts, users, revenue``.

    ``wire`` holds the framed messages of all six topics.  They are counted per hour and user first, so that distinct
    users need no second pass and a busy user shrinks before the shuffle.  Revenue counts each pair of a cart row and
    a checkout at the current list price, in the hour of the checkout; it is NULL where nothing sold has a price.
    """
    records = decoded_all_topics(wire.where(F.col("topic").isin(*EVENT_LAYOUTS))).where("_avro_ok")
    hour = lambda moment: F.window(moment, "1 hour")["start"].alias("window_start")
    of = lambda topic: F.count(F.when(F.col("topic") == topic, 1))
    counts = {
        "registrations": of("user_registration"), "net_sessions": of("sign_in") - of("sign_out"),
        "views": of("item_view"), "cart_rows": of("add_to_cart"), "checkouts": of("check_out"),
    }
    timed = records.select("topic", "user_id", event_time("timestamp").alias("event_time")).where("event_time is not null")
    per_user = timed.select("topic", "user_id", hour("event_time")).groupBy("window_start", "user_id").agg(*[c.alias(name) for name, c in counts.items()])
    hours = per_user.groupBy("window_start").agg(*[F.sum(name).alias(name) for name in counts], F.count("user_id").alias("users"))

    carts, checkouts = (records.where(F.col("topic") == topic) for topic in ("add_to_cart", "check_out"))
    sales = priced_pairs(carts, checkouts, item_prices(catalog_messages), [hour("checkout_time")])
    return hours.join(sales.groupBy("window_start").agg(sum_money("revenue").alias("revenue")), "window_start", "left")


def shop_metrics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return shop_metrics(read_table(spark, data_dir, "wire_messages"), read_table(spark, data_dir, "catalog_messages"))


def next_times(reached: DataFrame, events: DataFrame) -> DataFrame:
    """``(user_id, at)``: each user's first event that is not before their ``at`` in ``reached``; users without one drop out.

    Only the hour of ``at`` itself is searched event by event.  Of every other hour its first event will do, so a very
    busy user's events never meet in one task.
    """
    hour = lambda moment: F.floor(F.unix_seconds(moment) / 3600).alias("hour")
    timed = events.where("event_time is not null").select("user_id", "event_time", hour(F.col("event_time")))
    since = reached.select("user_id", "at", hour(F.col("at")))
    same = timed.join(since, ["user_id", "hour"]).where("event_time >= at").select("user_id", "event_time")
    firsts = timed.groupBy("user_id", "hour").agg(F.min("event_time").alias("event_time"))
    later = firsts.join(since.withColumnRenamed("hour", "since"), "user_id").where("hour > since").select("user_id", "event_time")
    return same.unionByName(later).groupBy("user_id").agg(F.min("event_time").alias("at"))


def onboarding_funnel(registrations: DataFrame, steps: dict[str, DataFrame]) -> DataFrame:
    """How many of each day's new users get to each step, and the median hours from registration to the first checkout.

    Users are new at their first registration.  ``steps`` names the tables with an ``event_time`` that show each step,
    in order; a step counts only after all before it.
    """
    start = registrations.where("event_time is not null").groupBy("user_id").agg(F.min("event_time").alias("at"))
    users, reached = start.withColumnRenamed("at", "start"), start
    for name, events in steps.items():
        reached = next_times(reached, events)
        users = users.join(reached.withColumnRenamed("at", name), "user_id", "left")
    last = list(steps)[-1]
    return users.groupBy(utc_date("start").alias("day")).agg(
        F.count("*").alias("registered"), *[F.count(name).alias(name) for name in steps],
        F.median(seconds_between(last, "start") / 3600).alias("median_hours"),
    )


def onboarding_funnel_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    steps = {step: read_event_table(spark, data_dir, table) for table, step in STEPS.items()}
    return onboarding_funnel(read_event_table(spark, data_dir, "registrations"), steps)


def _step_sql(name: str, before: str, table: str) -> str:
    moment = event_time_sql('e."timestamp"')
    return f"{name} AS (SELECT b.user_id, min({moment}) AS t FROM {before} b JOIN {table} e ON e.user_id = b.user_id AND {moment} >= b.t GROUP BY ALL)"


_NAMES = ["started", *STEPS.values()]

ONBOARDING_FUNNEL_SQL = f"""
WITH started AS (SELECT user_id, min({event_time_sql('"timestamp"')}) AS t FROM registrations GROUP BY user_id HAVING t IS NOT NULL),
{", ".join(_step_sql(name, before, table) for before, (table, name) in zip(_NAMES, STEPS.items()))}
SELECT CAST(s.t AS DATE) AS day, count(*) AS registered, {", ".join(f"count({n}.t) AS {n}" for n in STEPS.values())},
       median((epoch_us(bought.t) - epoch_us(s.t)) / 3600000000) AS median_hours
FROM started s {" ".join(f"LEFT JOIN {n} ON {n}.user_id = s.user_id" for n in STEPS.values())} GROUP BY ALL
"""
