"""Shopping funnel jobs: views, cart additions and checkouts per item, cart and hour.

Item and cart ids are compared as exact text.  Event time is the parsed UTC
timestamp; rows without one are left out of time-bucketed results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.time import event_time, seconds_between, utc_date, window_bounds
from marquee.operators.sketches import heavy_hitters
from marquee.plans.duckdb_sql import event_time_sql
from marquee.session import use_utc
from marquee.sources.tables import read_table

ATTRIBUTION_MINUTES = 30


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, data_dir, n).withColumn("event_time", event_time("timestamp")) for n in names]


def item_views_hourly(views: DataFrame) -> DataFrame:
    """Views and distinct viewers per item (NULL its own group) and hour."""
    return (
        views.where(F.col("event_time").isNotNull())
        .groupBy("item_id", F.window("event_time", "1 hour").alias("window"))
        .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("user_id").alias("viewers"))
        .select("item_id", *window_bounds("window"), "views", "viewers")
    )


def item_views_hourly_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_views_hourly(*_read(spark, data_dir, "item_views"))


def _checked_out_carts(checkouts: DataFrame) -> DataFrame:
    return checkouts.where(F.col("cart_id").isNotNull()).select("cart_id").distinct()


def item_funnel_daily(views: DataFrame, carts: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Per item and UTC day: views, cart rows, and cart rows whose cart was checked out.

    Cart rows are reduced to ``(cart_id, item_id, day)`` counts before the
    semi-join with checked-out carts, so each cart row counts once however
    many checkouts its cart has.
    """
    v = (
        views.where(F.col("event_time").isNotNull() & F.col("item_id").isNotNull())
        .groupBy("item_id", utc_date("event_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("views"))
    )
    c = (
        carts.where(F.col("event_time").isNotNull() & F.col("item_id").isNotNull())
        .groupBy("cart_id", "item_id", utc_date("event_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    bought = c.join(_checked_out_carts(checkouts), "cart_id", "left_semi")
    c_all = c.groupBy("item_id", "day").agg(F.sum("n").alias("cart_rows"))
    c_bought = bought.groupBy("item_id", "day").agg(F.sum("n").alias("purchased_rows"))
    return (
        v.join(c_all, ["item_id", "day"], "full")
        .join(c_bought, ["item_id", "day"], "left")
        .select(
            "item_id",
            "day",
            *[F.coalesce(F.col(x), F.lit(0)).cast("long").alias(x) for x in ("views", "cart_rows", "purchased_rows")],
        )
    )


def item_funnel_daily_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_funnel_daily(*_read(spark, data_dir, "item_views", "cart_adds", "checkouts"))


def _cart_spans(carts: DataFrame) -> DataFrame:
    return carts.groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("item_id").alias("items"),
        F.min("event_time").alias("first_added"),
        F.max("event_time").alias("last_added"),
    )


def cart_conversion_hourly(carts: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Per hour in which carts open (earliest timed row): carts opened, checked out, and the share."""
    opened = (
        carts.where(F.col("cart_id").isNotNull())
        .groupBy("cart_id")
        .agg(F.min("event_time").alias("opened"))
        .where(F.col("opened").isNotNull())
    )
    flagged = opened.join(_checked_out_carts(checkouts).withColumn("done", F.lit(1)), "cart_id", "left")
    return (
        flagged.groupBy(F.window("opened", "1 hour").alias("window"))
        .agg(F.count(F.lit(1)).alias("carts"), F.count("done").alias("checked_out"))
        .select(*window_bounds("window"), "carts", "checked_out", (F.col("checked_out") / F.col("carts")).alias("conversion"))
    )


def cart_conversion_hourly_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return cart_conversion_hourly(*_read(spark, data_dir, "cart_adds", "checkouts"))


def abandoned_carts(carts: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Carts never checked out, with their rows, distinct items and first and last addition times.

    Cart rows are reduced to one row per cart before the anti-join, so a cart
    with very many rows is collapsed map-side instead of skewing the join.
    """
    spans = _cart_spans(carts.where(F.col("cart_id").isNotNull()))
    return spans.join(_checked_out_carts(checkouts), "cart_id", "left_anti").select(
        "cart_id", "rows", "items", "first_added", "last_added"
    )


def abandoned_carts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return abandoned_carts(*_read(spark, data_dir, "cart_adds", "checkouts"))


def orphan_checkouts(carts: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Checkout rows whose cart id never occurs among cart additions."""
    known = carts.where(F.col("cart_id").isNotNull()).select("cart_id").distinct()
    return checkouts.join(known, "cart_id", "left_anti").select(
        "msg_partition", "msg_offset", "cart_id", "user_id", "payment_method", "event_time"
    )


def orphan_checkouts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_checkouts(*_read(spark, data_dir, "cart_adds", "checkouts"))


def checkout_delay_hourly(carts: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Per checkout hour: checkouts with a cart start, and their mean and largest delay in seconds."""
    starts = carts.groupBy("cart_id").agg(F.min("event_time").alias("start")).where(F.col("start").isNotNull())
    timed = checkouts.where(F.col("event_time").isNotNull()).select("cart_id", "event_time")
    delays = timed.join(starts, "cart_id").withColumn("delay", seconds_between("event_time", "start"))
    return (
        delays.groupBy(F.window("event_time", "1 hour").alias("window"))
        .agg(
            F.count(F.lit(1)).alias("checkouts"),
            F.avg("delay").alias("avg_delay_seconds"),
            F.max("delay").alias("max_delay_seconds"),
        )
        .select(*window_bounds("window"), "checkouts", "avg_delay_seconds", "max_delay_seconds")
    )


def checkout_delay_hourly_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkout_delay_hourly(*_read(spark, data_dir, "cart_adds", "checkouts"))


def view_to_cart_attribution_hourly(views: DataFrame, carts: DataFrame, minutes: int = ATTRIBUTION_MINUTES) -> DataFrame:
    """Per cart hour: cart rows, and those preceded by a view of the same item by the same user.

    A view attributes a cart row when its time is in ``[cart time - minutes,
    cart time]``.  The range join is keyed on ``(user_id, item_id, bucket)``
    with buckets of ``minutes``: a cart row looks in its own bucket and the
    one before, so a busy user or item is split by time instead of forming one
    giant join group, and the semi-join counts each cart row once.
    """
    span_us = minutes * 60 * 1_000_000
    bucket = F.floor(F.unix_micros("event_time") / span_us)
    cart_rows = carts.where(F.col("event_time").isNotNull() & F.col("item_id").isNotNull()).select(
        "msg_partition", "msg_offset", "user_id", "item_id", F.col("event_time").alias("cart_time")
    )
    seen = (
        views.where(F.col("event_time").isNotNull() & F.col("item_id").isNotNull())
        .select("user_id", "item_id", F.col("event_time").alias("view_time"), bucket.alias("bucket"))
        .distinct()
    )
    probes = cart_rows.withColumn(
        "bucket",
        F.explode(F.array(F.floor(F.unix_micros("cart_time") / span_us), F.floor(F.unix_micros("cart_time") / span_us) - 1)),
    )
    cond = [
        probes.user_id == seen.user_id, probes.item_id == seen.item_id, probes.bucket == seen.bucket,
        seen.view_time <= probes.cart_time, F.unix_micros(seen.view_time) >= F.unix_micros(probes.cart_time) - span_us,
    ]
    attributed = (
        probes.join(seen, cond, "left_semi")
        .select("msg_partition", "msg_offset", "cart_time")
        .distinct()
        .groupBy(F.window("cart_time", "1 hour").alias("window"))
        .agg(F.count(F.lit(1)).alias("attributed"))
    )
    totals = cart_rows.groupBy(F.window("cart_time", "1 hour").alias("window")).agg(F.count(F.lit(1)).alias("cart_rows"))
    return totals.join(attributed, "window", "left").select(
        *window_bounds("window"), "cart_rows", F.coalesce("attributed", F.lit(0)).cast("long").alias("attributed")
    )


def view_to_cart_attribution_hourly_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return view_to_cart_attribution_hourly(*_read(spark, data_dir, "item_views", "cart_adds"))


# ---------------------------------------------------------------- DuckDB restatements


def _timed(table: str) -> str:
    return f"(SELECT *, {event_time_sql('\"timestamp\"')} AS t FROM {table})"


ITEM_VIEWS_HOURLY_SQL = f"""
SELECT item_id, date_trunc('hour', t) AS window_start, date_trunc('hour', t) + INTERVAL 1 HOUR AS window_end,
       count(*) AS views, count(DISTINCT user_id) AS viewers
FROM {_timed('item_views')} v WHERE t IS NOT NULL GROUP BY ALL
"""

ITEM_FUNNEL_DAILY_SQL = f"""
WITH v AS (SELECT item_id, CAST(t AS DATE) AS day, count(*) AS views FROM {_timed('item_views')} x
           WHERE t IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL),
c AS (SELECT item_id, CAST(t AS DATE) AS day, count(*) AS cart_rows,
             count(*) FILTER (WHERE cart_id IN (SELECT cart_id FROM checkouts)) AS purchased_rows
      FROM {_timed('cart_adds')} x WHERE t IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL)
SELECT coalesce(v.item_id, c.item_id) AS item_id, coalesce(v.day, c.day) AS day, coalesce(views, 0) AS views,
       coalesce(cart_rows, 0) AS cart_rows, coalesce(purchased_rows, 0) AS purchased_rows
FROM v FULL JOIN c ON v.item_id = c.item_id AND v.day = c.day
"""

CART_CONVERSION_HOURLY_SQL = f"""
SELECT date_trunc('hour', opened) AS window_start, date_trunc('hour', opened) + INTERVAL 1 HOUR AS window_end,
       count(*) AS carts, count(*) FILTER (WHERE done) AS checked_out,
       count(*) FILTER (WHERE done) / count(*) AS conversion
FROM (SELECT cart_id, min(t) AS opened, cart_id IN (SELECT cart_id FROM checkouts) AS done
      FROM {_timed('cart_adds')} x GROUP BY cart_id) o
WHERE opened IS NOT NULL GROUP BY ALL
"""

ABANDONED_CARTS_SQL = f"""
SELECT cart_id, count(*) AS rows, count(DISTINCT item_id) AS items, min(t) AS first_added, max(t) AS last_added
FROM {_timed('cart_adds')} x
WHERE cart_id NOT IN (SELECT cart_id FROM checkouts WHERE cart_id IS NOT NULL)
GROUP BY cart_id
"""

ORPHAN_CHECKOUTS_SQL = f"""
SELECT msg_partition, msg_offset, cart_id, user_id, payment_method, t AS event_time
FROM {_timed('checkouts')} x WHERE cart_id NOT IN (SELECT cart_id FROM cart_adds WHERE cart_id IS NOT NULL)
"""

CHECKOUT_DELAY_HOURLY_SQL = f"""
SELECT date_trunc('hour', c.t) AS window_start, date_trunc('hour', c.t) + INTERVAL 1 HOUR AS window_end,
       count(*) AS checkouts, avg((epoch_us(c.t) - epoch_us(s.start)) / 1e6) AS avg_delay_seconds,
       max((epoch_us(c.t) - epoch_us(s.start)) / 1e6) AS max_delay_seconds
FROM {_timed('checkouts')} c
JOIN (SELECT cart_id, min(t) AS start FROM {_timed('cart_adds')} a GROUP BY cart_id) s ON s.cart_id = c.cart_id
WHERE c.t IS NOT NULL AND s.start IS NOT NULL GROUP BY ALL
"""

VIEW_TO_CART_ATTRIBUTION_HOURLY_SQL = f"""
SELECT date_trunc('hour', a.t) AS window_start, date_trunc('hour', a.t) + INTERVAL 1 HOUR AS window_end,
       count(*) AS cart_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM {_timed('item_views')} v
                                      WHERE v.user_id = a.user_id AND v.item_id = a.item_id AND v.t IS NOT NULL
                                        AND v.t <= a.t AND v.t >= a.t - INTERVAL 30 MINUTE)) AS attributed
FROM {_timed('cart_adds')} a WHERE a.t IS NOT NULL AND a.item_id IS NOT NULL GROUP BY ALL
"""


def heavy_hitter_items(carts: DataFrame) -> DataFrame:
    """Items that dominate cart additions, found in one pass with a bounded summary per task."""
    return heavy_hitters(carts, "item_id").select(F.col("item").alias("item_id"), "estimated_rows")


def heavy_hitter_items_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return heavy_hitter_items(read_table(spark, data_dir, "cart_adds"))
