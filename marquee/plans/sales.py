"""Revenue jobs: cart additions matched to checkouts and priced from the catalog topic.

Shared rules: a sale is each pair of a cart row and a checkout row with the same
``cart_id`` (exact text, duplicates multiplying); it counts when its item has a
valid catalog message; its amount is the item's latest list price read as
dollars (NULL when unreadable); its time is the checkout's UTC event time, and a
pair whose checkout has none falls in no window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.money import MONEY_SUM, price_amount
from marquee.functions.time import event_time, seconds_between, utc_date, window_bounds
from marquee.operators.catalog_topic import item_prices, valid_catalog_messages
from marquee.operators.dedup import first_per_key
from marquee.operators.sales import priced_pairs, sold_pairs, sum_money
from marquee.plans.duckdb_sql import (
    LATEST_PRICES_SQL, SALES_PAIRS_SQL, VALID_CATALOG_MESSAGES_SQL, amount_sql, event_time_sql,
)
from marquee.session import use_utc
from marquee.sources.sinks import merge_into
from marquee.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    use_utc(spark)
    return (
        read_table(spark, data_dir, "cart_adds"),
        read_table(spark, data_dir, "checkouts"),
        read_table(spark, data_dir, "catalog_messages"),
    )


# ---------------------------------------------------------------- per item and window


def item_sales(
    carts: DataFrame, checkouts: DataFrame, messages: DataFrame, size: str = "1 hour", slide: str | None = None
) -> DataFrame:
    """Revenue per item and epoch-aligned checkout window at the current list price.

    Columns: ``item_id, window_start, window_end, total_sales`` (decimal(28,2),
    NULL when the item has no readable price).
    """
    window = F.window("checkout_time", size, slide) if slide else F.window("checkout_time", size)
    priced = priced_pairs(carts, checkouts, item_prices(messages), [window.alias("window")])
    return priced.select("item_id", *window_bounds("window"), F.col("revenue").alias("total_sales"))


def item_sales_hourly_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly revenue per item, the movie sales metrics table."""
    return item_sales(*_inputs(spark, data_dir))


def item_sales_daily_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per item."""
    return item_sales(*_inputs(spark, data_dir), size="1 day")


def item_sales_sliding_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per item over one-hour windows starting every 15 minutes."""
    return item_sales(*_inputs(spark, data_dir), size="1 hour", slide="15 minutes")


def item_purchase_amounts(sales: DataFrame, as_of=None) -> DataFrame:
    """Hourly item sums with the window replaced by a generation time.

    These are the rows of the aggregated sales table: one per item and hour it
    sold in, not lifetime totals.  ``as_of`` fixes ``generated_at``; by default
    it is the run's time.
    """
    generated = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    return sales.select("item_id", F.col("total_sales").alias("purchase_amount"), generated.alias("generated_at"))


def item_purchase_amounts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_purchase_amounts(item_sales_hourly_query(spark, data_dir))


def item_sales_deduplicated_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly item revenue after dropping producer retries (rows sharing a ``msg_key``).

    Of a key's rows the first to arrive is kept (then the smallest partition
    and offset), so the result is deterministic even if retries differ.
    """
    carts, checkouts, messages = _inputs(spark, data_dir)
    order = [F.col("arrived"), F.col("msg_partition"), F.col("msg_offset")]
    timed = checkouts.withColumn("checkout_time", event_time("timestamp"))
    return item_sales(
        first_per_key(carts, ["msg_key"], order, keep=["cart_id", "item_id"]),
        first_per_key(timed, ["msg_key"], order, keep=["cart_id", "checkout_time"]),
        messages,
    )


def item_sales_bounded_gap(
    carts: DataFrame, checkouts: DataFrame, messages: DataFrame, max_gap_seconds: int = 3600
) -> DataFrame:
    """Hourly item revenue where a checkout matches only cart rows added at most ``max_gap`` before it.

    Both rows need event times and ``cart_time <= checkout_time <= cart_time +
    max_gap``.  The join key is ``(cart_id, gap bucket)``: a cart row is offered
    to the bucket of its own time and the next one, a checkout sits in exactly
    one, so a hot cart is split across buckets and each pair is found once.
    """
    gap_us = max_gap_seconds * 1_000_000
    cart_side = (
        carts.select("cart_id", "item_id", event_time("timestamp").alias("cart_time"))
        .where(F.col("cart_time").isNotNull() & F.col("item_id").isNotNull() & F.col("cart_id").isNotNull())
        .groupBy("cart_id", "item_id", "cart_time")
        .agg(F.count(F.lit(1)).alias("cart_rows"))
        .withColumn("bucket", F.explode(F.array(
            F.floor(F.unix_micros("cart_time") / gap_us), F.floor(F.unix_micros("cart_time") / gap_us) + 1
        )))
    )
    checkout_side = (
        checkouts.select("cart_id", event_time("timestamp").alias("checkout_time"))
        .where(F.col("checkout_time").isNotNull() & F.col("cart_id").isNotNull())
        .groupBy("cart_id", "checkout_time")
        .agg(F.count(F.lit(1)).alias("checkout_rows"))
        .withColumn("bucket", F.floor(F.unix_micros("checkout_time") / gap_us))
    )
    in_gap = (F.col("checkout_time") >= F.col("cart_time")) & (
        F.unix_micros("checkout_time") <= F.unix_micros("cart_time") + gap_us
    )
    pairs = (
        cart_side.join(checkout_side, ["cart_id", "bucket"])
        .where(in_gap)
        .groupBy("item_id", F.window("checkout_time", "1 hour").alias("window"))
        .agg(F.sum(F.col("cart_rows") * F.col("checkout_rows")).alias("pairs"))
    )
    return pairs.join(item_prices(messages).select("item_id", "amount"), "item_id").select(
        "item_id", *window_bounds("window"), (F.col("amount") * F.col("pairs")).cast(MONEY_SUM).alias("total_sales")
    )


def item_sales_bounded_gap_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_sales_bounded_gap(*_inputs(spark, data_dir))


def price_intervals(messages: DataFrame) -> DataFrame:
    """Per item, the list price in force over ``[valid_from, valid_to)``.

    At each publish time the price in force is that of the item's valid
    message with the highest offset published at or before it; a running
    ``max`` of ``(offset, price)`` over the item's messages in time order gives
    it, so the rule holds even if offsets and times disagree.  Each item has
    as many intervals as publish times.
    """
    valid = valid_catalog_messages(messages).select(
        "item_id", "offset", F.col("timestamp").alias("t"), F.col("ListPrice").alias("list_price")
    )
    in_time = Window.partitionBy("item_id").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    best = valid.withColumn("best", F.max(F.struct("offset", "list_price")).over(in_time))
    points = best.groupBy("item_id", "t").agg(F.max("best").alias("best"))
    return points.select(
        "item_id",
        F.col("t").alias("valid_from"),
        F.lead("t").over(Window.partitionBy("item_id").orderBy("t")).alias("valid_to"),
        F.col("best.list_price").alias("list_price"),
    )


def item_sales_point_in_time(carts: DataFrame, checkouts: DataFrame, messages: DataFrame) -> DataFrame:
    """Hourly item revenue at the list price in force at each checkout.

    Sale pairs keep their exact checkout time and are matched to the one price
    interval of their item containing it, so no pair is multiplied by the
    item's publish count; pairs before the item's first publish drop out.
    They are summed once, by item and hour, when they are priced, and price
    texts are read before that, once per interval.
    """
    pairs = sold_pairs(carts, checkouts, [F.col("checkout_time")], counted=False)
    intervals = price_intervals(messages).withColumn("amount", price_amount("list_price"))
    inside = (
        (pairs.item_id == intervals.item_id)
        & (intervals.valid_from <= pairs.checkout_time)
        & (intervals.valid_to.isNull() | (pairs.checkout_time < intervals.valid_to))
    )
    priced = pairs.join(intervals, inside).select(pairs.item_id, "checkout_time", "pairs", "amount")
    return (
        priced.groupBy("item_id", F.window("checkout_time", "1 hour").alias("window"))
        .agg(sum_money(F.col("amount") * F.col("pairs")).alias("total_sales"))
        .select("item_id", *window_bounds("window"), "total_sales")
    )


def item_sales_point_in_time_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_sales_point_in_time(*_inputs(spark, data_dir))


# ---------------------------------------------------------------- shop-wide splits


def payment_method_revenue_hourly(carts: DataFrame, checkouts: DataFrame, messages: DataFrame) -> DataFrame:
    """Hourly revenue and sale pairs per checkout payment method (exact text, NULL its own group)."""
    priced = priced_pairs(
        carts, checkouts, item_prices(messages), [F.window("checkout_time", "1 hour").alias("window"), F.col("payment_method")]
    )
    return (
        priced.groupBy("window", "payment_method")
        .agg(sum_money("revenue").alias("revenue"), F.sum("pairs").alias("purchases"))
        .select(*window_bounds("window"), "payment_method", "revenue", "purchases")
    )


def payment_method_revenue_hourly_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_method_revenue_hourly(*_inputs(spark, data_dir))


def revenue_hourly_total(carts: DataFrame, checkouts: DataFrame, messages: DataFrame) -> DataFrame:
    """Shop-wide hourly revenue with counts of sold pairs and of unpriced pairs."""
    priced = priced_pairs(carts, checkouts, item_prices(messages), [F.window("checkout_time", "1 hour").alias("window")])
    return (
        priced.groupBy("window")
        .agg(
            sum_money("revenue").alias("revenue"),
            F.sum("pairs").alias("purchases"),
            F.coalesce(F.sum(F.when(F.col("amount").isNull(), F.col("pairs"))), F.lit(0)).cast("long").alias("unpriced"),
        )
        .select(*window_bounds("window"), "revenue", "purchases", "unpriced")
    )


def revenue_hourly_total_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_hourly_total(*_inputs(spark, data_dir))


def user_revenue_daily(carts: DataFrame, checkouts: DataFrame, messages: DataFrame) -> DataFrame:
    """Revenue and sale pairs per checkout user and UTC day."""
    priced = priced_pairs(
        carts, checkouts, item_prices(messages), [F.col("user_id"), utc_date("checkout_time").alias("day")]
    )
    return priced.groupBy("user_id", "day").agg(sum_money("revenue").alias("revenue"), F.sum("pairs").alias("purchases"))


def user_revenue_daily_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_revenue_daily(*_inputs(spark, data_dir))


def top_items_daily(carts: DataFrame, checkouts: DataFrame, messages: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` items of each UTC day by revenue, ties broken by item_id.

    The rank filter lets Spark insert a per-partition group limit below the
    shuffle, so each day ships at most ``top`` rows per partition.
    """
    priced = priced_pairs(carts, checkouts, item_prices(messages), [utc_date("checkout_time").alias("day")])
    per_item = (
        priced.where(F.col("amount").isNotNull())
        .groupBy("day", "item_id")
        .agg(sum_money("revenue").alias("revenue"))
    )
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("revenue").desc(), F.col("item_id").asc()))
    return (
        per_item.withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .select("day", F.col("rank").cast("int").alias("rank"), "item_id", "revenue")
    )


def top_items_daily_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_items_daily(*_inputs(spark, data_dir))


def sales_by_genre_daily(carts: DataFrame, checkouts: DataFrame, messages: DataFrame) -> DataFrame:
    """Daily revenue per genre; a sale counts in full for every genre of its item.

    Genres are the item's latest Genre text split at ','; an item without one
    forms a NULL genre.  Genres are attached after the pairs are reduced to
    ``(item, day)``, so the split never multiplies raw rows.
    """
    prices = item_prices(messages)
    genres = (
        valid_catalog_messages(messages)
        .groupBy("item_id")
        .agg(F.max_by("Genre", "offset").alias("genres"))
        .select("item_id", F.explode_outer(F.split("genres", ",")).alias("genre"))
    )
    priced = priced_pairs(carts, checkouts, prices, [utc_date("checkout_time").alias("day")])
    return (
        priced.join(genres, "item_id")
        .groupBy("day", "genre")
        .agg(sum_money("revenue").alias("revenue"), F.sum("pairs").alias("purchases"))
    )


def sales_by_genre_daily_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_genre_daily(*_inputs(spark, data_dir))


# ---------------------------------------------------------------- per cart


def cart_sizes(carts: DataFrame, checkouts: DataFrame, messages: DataFrame) -> DataFrame:
    """Size and list-price value of every cart that was checked out.

    Each cart row counts once however many checkouts match; rows are reduced to
    ``(cart_id, item_id)`` before the price join.
    """
    per_item = (
        carts.where(F.col("cart_id").isNotNull())
        .groupBy("cart_id", "item_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(item_prices(messages).select("item_id", "amount"), "item_id", "left")
    )
    per_cart = per_item.groupBy("cart_id").agg(
        F.sum("n").alias("rows"),
        F.count("item_id").alias("items"),
        F.coalesce(F.sum(F.when(F.col("amount").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("priced_rows"),
        sum_money(F.col("amount") * F.col("n")).alias("cart_value"),
    )
    checkout_counts = checkouts.where(F.col("cart_id").isNotNull()).groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("checkouts")
    )
    return per_cart.join(checkout_counts, "cart_id").select(
        "cart_id", "rows", "items", "priced_rows", "cart_value", "checkouts"
    )


def cart_sizes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return cart_sizes(*_inputs(spark, data_dir))


def cart_value_quantiles(
    carts: DataFrame, checkouts: DataFrame, messages: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of checked-out cart value per day.

    A cart's value sums its priced rows (each once); its day is the UTC date
    of its earliest checkout event time.  ``percentile_approx`` keeps a
    bounded sketch per day, with rank error about ``1 / accuracy``.
    """
    values = cart_sizes(carts, checkouts, messages).where(F.col("cart_value").isNotNull()).select("cart_id", "cart_value")
    first_checkout = (
        checkouts.select("cart_id", event_time("timestamp").alias("t"))
        .where(F.col("t").isNotNull())
        .groupBy("cart_id")
        .agg(F.min("t").alias("t"))
    )
    return (
        values.join(first_checkout, "cart_id")
        .groupBy(utc_date("t").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("carts"),
            F.percentile_approx(F.col("cart_value").cast("double"), [0.5, 0.9], accuracy).alias("q"),
        )
        .select("day", "carts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def cart_value_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return cart_value_quantiles(*_inputs(spark, data_dir))


# ---------------------------------------------------------------- late-data correction


def late_rows(df: DataFrame, delay_seconds: int = 3600) -> DataFrame:
    """Rows a one-hour event-time watermark can drop: no event time, or arrived over ``delay`` after it."""
    t = event_time("timestamp")
    return df.where(t.isNull() | (F.unix_micros("arrived") > F.unix_micros(t) + delay_seconds * 1_000_000))


def on_time_rows(df: DataFrame, delay_seconds: int = 3600) -> DataFrame:
    t = event_time("timestamp")
    return df.where(t.isNotNull() & (F.unix_micros("arrived") <= F.unix_micros(t) + delay_seconds * 1_000_000))


def windows_touched_by_late_rows(carts: DataFrame, checkouts: DataFrame) -> DataFrame:
    """``(item_id, window_start)`` of every hourly sale window a late cart or checkout row contributes to."""
    hour = [F.window("checkout_time", "1 hour").alias("window")]
    via_late_carts = sold_pairs(late_rows(carts), checkouts, hour)
    via_late_checkouts = sold_pairs(carts, late_rows(checkouts), hour)
    return (
        via_late_carts.unionByName(via_late_checkouts)
        .select("item_id", F.col("window.start").alias("window_start"))
        .distinct()
    )


def merge_late_windows(table: DataFrame, carts: DataFrame, checkouts: DataFrame, messages: DataFrame) -> DataFrame:
    """Correct a streamed hourly sales table with the windows its watermark got wrong.

    Only windows touched by late rows are recomputed from the full inputs;
    they replace their rows in ``table`` or are inserted, keyed on
    ``(item_id, window_start)``, and untouched windows stay as streamed.
    """
    touched = windows_touched_by_late_rows(carts, checkouts)
    corrected = item_sales(carts, checkouts, messages).join(touched, ["item_id", "window_start"], "left_semi")
    return merge_into(table, corrected, ["item_id", "window_start"])


def late_sales_rows(carts: DataFrame, checkouts: DataFrame, delay_seconds: int = 3600) -> DataFrame:
    """Cart and checkout rows a one-hour watermark can drop, the input of the late-window merge.

    ``reason`` is ``no_event_time`` for an unparseable timestamp and ``late``
    for a row that arrived more than ``delay`` after its event time.
    """
    parts = []
    for name, df in (("cart_adds", carts), ("checkouts", checkouts)):
        t = event_time("timestamp")
        parts.append(
            late_rows(df, delay_seconds).select(
                F.lit(name).alias("table_name"), "msg_partition", "msg_offset", "cart_id", t.alias("event_time"),
                "arrived", F.when(t.isNull(), "no_event_time").otherwise("late").alias("reason"),
                seconds_between("arrived", t).alias("lateness_seconds"),
            )
        )
    return parts[0].unionByName(parts[1])


def late_sales_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    carts, checkouts, _ = _inputs(spark, data_dir)
    return late_sales_rows(carts, checkouts)


def item_sales_late_merge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly sales table after merging late-data corrections into what the stream appended.

    The streamed table is rebuilt from the rows the one-hour watermark keeps
    (those arriving within an hour of their event time).
    """
    carts, checkouts, messages = _inputs(spark, data_dir)
    streamed = item_sales(on_time_rows(carts), on_time_rows(checkouts), messages)
    return merge_late_windows(streamed, carts, checkouts, messages)


# ---------------------------------------------------------------- DuckDB restatements

ITEM_SALES_HOURLY_SQL = f"""
SELECT item_id, date_trunc('hour', t) AS window_start, date_trunc('hour', t) + INTERVAL 1 HOUR AS window_end,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_sales
FROM ({SALES_PAIRS_SQL}) s WHERE t IS NOT NULL
GROUP BY ALL
"""

ITEM_SALES_DAILY_SQL = f"""
SELECT item_id, date_trunc('day', t) AS window_start, date_trunc('day', t) + INTERVAL 1 DAY AS window_end,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_sales
FROM ({SALES_PAIRS_SQL}) s WHERE t IS NOT NULL
GROUP BY ALL
"""

ITEM_SALES_SLIDING_SQL = f"""
SELECT item_id, ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, CAST(sum(amount) AS DECIMAL(28,2)) AS total_sales
FROM (SELECT item_id, amount, time_bucket(INTERVAL 15 MINUTE, t) - k * INTERVAL 15 MINUTE AS ws
      FROM ({SALES_PAIRS_SQL}) s, range(4) r(k) WHERE t IS NOT NULL) x
GROUP BY ALL
"""

ITEM_SALES_DEDUPLICATED_SQL = ITEM_SALES_HOURLY_SQL.replace(
    "FROM cart_adds a",
    "FROM (SELECT * FROM cart_adds QUALIFY row_number() OVER "
    "(PARTITION BY msg_key ORDER BY arrived, msg_partition, msg_offset) = 1) a",
).replace(
    "JOIN checkouts c",
    "JOIN (SELECT * FROM checkouts QUALIFY row_number() OVER "
    "(PARTITION BY msg_key ORDER BY arrived, msg_partition, msg_offset) = 1) c",
)

ITEM_SALES_BOUNDED_GAP_SQL = f"""
SELECT item_id, date_trunc('hour', t) AS window_start, date_trunc('hour', t) + INTERVAL 1 HOUR AS window_end,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_sales
FROM ({SALES_PAIRS_SQL}) s
WHERE t IS NOT NULL AND cart_t IS NOT NULL AND t >= cart_t AND t <= cart_t + INTERVAL 1 HOUR
GROUP BY ALL
"""

PAYMENT_METHOD_REVENUE_HOURLY_SQL = f"""
SELECT date_trunc('hour', t) AS window_start, date_trunc('hour', t) + INTERVAL 1 HOUR AS window_end, payment_method,
       CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, count(*) AS purchases
FROM ({SALES_PAIRS_SQL}) s WHERE t IS NOT NULL
GROUP BY ALL
"""

REVENUE_HOURLY_TOTAL_SQL = f"""
SELECT date_trunc('hour', t) AS window_start, date_trunc('hour', t) + INTERVAL 1 HOUR AS window_end,
       CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, count(*) AS purchases,
       count(*) FILTER (WHERE amount IS NULL) AS unpriced
FROM ({SALES_PAIRS_SQL}) s WHERE t IS NOT NULL
GROUP BY ALL
"""

USER_REVENUE_DAILY_SQL = f"""
SELECT user_id, CAST(t AS DATE) AS day, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, count(*) AS purchases
FROM ({SALES_PAIRS_SQL}) s WHERE t IS NOT NULL
GROUP BY ALL
"""

TOP_ITEMS_DAILY_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, item_id, revenue FROM (
  SELECT day, item_id, revenue, row_number() OVER (PARTITION BY day ORDER BY revenue DESC, item_id ASC) AS rank
  FROM (SELECT CAST(t AS DATE) AS day, item_id, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
        FROM ({SALES_PAIRS_SQL}) s WHERE t IS NOT NULL AND amount IS NOT NULL GROUP BY ALL) d
) r WHERE rank <= 10
"""

SALES_BY_GENRE_DAILY_SQL = f"""
SELECT CAST(t AS DATE) AS day, g.genre, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, count(*) AS purchases
FROM ({SALES_PAIRS_SQL}) s,
     LATERAL (SELECT unnest(CASE WHEN s.genre IS NULL THEN [NULL::VARCHAR] ELSE string_split(s.genre, ',') END) AS genre) g
WHERE t IS NOT NULL
GROUP BY ALL
"""

ITEM_SALES_POINT_IN_TIME_SQL = f"""
SELECT item_id, date_trunc('hour', t) AS window_start, date_trunc('hour', t) + INTERVAL 1 HOUR AS window_end,
       CAST(sum({amount_sql('list_price')}) AS DECIMAL(28,2)) AS total_sales
FROM (
  SELECT a.item_id, ct.t, v.list_price
  FROM cart_adds a
  JOIN (SELECT *, {event_time_sql('"timestamp"')} AS t FROM checkouts) ct ON a.cart_id = ct.cart_id
  JOIN ({VALID_CATALOG_MESSAGES_SQL}) v ON v.item_id = a.item_id AND v.msg_time <= ct.t
  WHERE ct.t IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.msg_partition, a.msg_offset, ct.msg_partition, ct.msg_offset
                             ORDER BY v."offset" DESC) = 1
) x
GROUP BY ALL
"""

CART_SIZES_SQL = f"""
SELECT a.cart_id, count(*) AS rows, count(DISTINCT a.item_id) AS items,
       count(p.amount) AS priced_rows, CAST(sum(p.amount) AS DECIMAL(28,2)) AS cart_value,
       max(c.n) AS checkouts
FROM cart_adds a
JOIN (SELECT cart_id, count(*) AS n FROM checkouts GROUP BY cart_id) c ON c.cart_id = a.cart_id
LEFT JOIN ({LATEST_PRICES_SQL}) p ON p.item_id = a.item_id
GROUP BY a.cart_id
"""

LATE_SALES_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, msg_partition, msg_offset, cart_id, t AS event_time,
       (arrived AT TIME ZONE 'UTC') AS arrived, CASE WHEN t IS NULL THEN 'no_event_time' ELSE 'late' END AS reason,
       (epoch_us(arrived) - epoch_us(t)) / 1e6 AS lateness_seconds
FROM (SELECT *, {event_time_sql('"timestamp"')} AS t FROM {name}) x
WHERE t IS NULL OR (arrived AT TIME ZONE 'UTC') > t + INTERVAL 1 HOUR"""
    for name in ("cart_adds", "checkouts")
)
