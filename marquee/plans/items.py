"""How items sell: together in one cart, and under each list price they had."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.money import display_price, price_amount
from marquee.operators.catalog_topic import valid_catalog_messages
from marquee.plans.duckdb_sql import VALID_CATALOG_MESSAGES_SQL, amount_sql, event_time_sql
from marquee.session import use_utc
from marquee.sources.tables import read_event_table, read_table

#: Items of one basket that a task pairs with as many others; larger baskets are cut into parts.
BASKET_PART = 200


def bought_together(carts: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Every two items that share a checked-out cart: ``item_a, item_b, baskets, baskets_a, baskets_b, lift``.

    ``lift`` is how much more often they meet than if carts were filled by chance.  A cart's items are dealt to parts of
    about ``BASKET_PART``, and each two parts are paired by themselves, so that one huge cart fills many tasks.  Both sides
    of a pair come from the same dealt rows, which are shuffled once; carts with a single item have no pairs and stay behind.
    """
    sold = checkouts.select("cart_id").distinct()
    items = carts.where("item_id is not null").select("cart_id", "item_id").distinct().join(sold, "cart_id")
    in_cart = Window.partitionBy("cart_id").orderBy("item_id")
    whole_cart = in_cart.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sized = items.select("cart_id", "item_id", F.count("*").over(whole_cart).alias("size"), F.row_number().over(in_cart).alias("position"))

    parts = F.ceil(F.col("size") / BASKET_PART).cast("int")
    part = F.pmod(F.xxhash64("item_id"), parts).cast("int")
    dealt = (
        sized.where("size > 1")
        .select("cart_id", "item_id", part.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .select("cart_id", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), "item_id", "part")
    )
    left, right = (dealt.withColumnsRenamed({"item_id": f"item_{x}", "part": f"part_{x}"}) for x in "ab")
    pairs = (
        left.join(right, ["cart_id", "p", "q"])
        .where("item_a < item_b and least(part_a, part_b) = p and greatest(part_a, part_b) = q")
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("baskets"))
    )

    single = items.groupBy("item_id").agg(F.count("*").alias("n"))
    total = sized.where("position = 1").agg(F.count("*").alias("total"))
    return (
        pairs.join(single.toDF("item_a", "baskets_a"), "item_a").join(single.toDF("item_b", "baskets_b"), "item_b").join(F.broadcast(total))
        .select("item_a", "item_b", "baskets", "baskets_a", "baskets_b", (F.col("baskets") * F.col("total") / (F.col("baskets_a") * F.col("baskets_b"))).alias("lift"))
    )


def bought_together_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return bought_together(read_table(spark, data_dir, "cart_adds"), read_table(spark, data_dir, "checkouts"))


def price_periods(messages: DataFrame) -> DataFrame:
    """When each item had which price: ``item_id, first_offset, list_price, valid_from, valid_to``, the last period open.

    A price in front of which another currency code stands is read from its first dollar sign on.
    """
    amount = price_amount(display_price("ListPrice"))
    rows = valid_catalog_messages(messages).select("item_id", "offset", "timestamp", amount.alias("list_price"))
    in_order = Window.partitionBy("item_id").orderBy("offset")
    opens = (F.row_number().over(in_order) == 1) | ~F.lag("list_price").over(in_order).eqNullSafe(F.col("list_price"))
    starts = rows.withColumn("opens", opens).where("opens")
    return starts.select(
        "item_id", F.col("offset").alias("first_offset"), "list_price", F.col("timestamp").alias("valid_from"), F.lead("timestamp").over(in_order).alias("valid_to")
    )


def demand_by_price(messages: DataFrame, views: DataFrame, carts: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Views, cart rows and later checked-out cart rows of every item in each of its price periods.

    Each event looks its moment up in the short list of its item's periods, so events are joined on the item alone and
    never multiplied by periods.  ``views`` and ``carts`` have an ``event_time``.
    """
    sold = checkouts.select("cart_id").distinct().withColumn("sold", F.lit(1))
    one = lambda *flags: [F.lit(flag).alias(name) for flag, name in zip(flags, ("view", "cart_row"))]
    events = views.select("item_id", "event_time", *one(1, 0), F.lit(0).alias("purchased")).unionByName(
        carts.join(sold, "cart_id", "left").select("item_id", "event_time", *one(0, 1), F.coalesce("sold", F.lit(0)).alias("purchased"))
    ).where("item_id is not null and event_time is not null")
    periods = price_periods(messages)
    lists = periods.groupBy("item_id").agg(F.collect_list(F.struct("first_offset", "valid_from", "valid_to")).alias("periods"))
    inside = F.filter("periods", lambda p: (p["valid_from"] <= F.col("event_time")) & (p["valid_to"].isNull() | (F.col("event_time") < p["valid_to"])))
    found = events.join(lists, "item_id").select("item_id", F.explode(F.transform(inside, lambda p: p["first_offset"])).alias("first_offset"), "view", "cart_row", "purchased")
    sums = {"view": "views", "cart_row": "cart_rows", "purchased": "purchased_rows"}
    counted = found.groupBy("item_id", "first_offset").agg(*[F.sum(c).alias(name) for c, name in sums.items()])
    return periods.join(counted, ["item_id", "first_offset"], "left").select(
        "item_id", "first_offset", "list_price", "valid_from", "valid_to", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in sums.values()]
    )


def demand_by_price_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    views, carts = (read_event_table(spark, data_dir, name) for name in ("item_views", "cart_adds"))
    return demand_by_price(read_table(spark, data_dir, "catalog_messages"), views, carts, read_table(spark, data_dir, "checkouts"))


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT cart_id, item_id FROM cart_adds WHERE item_id IS NOT NULL AND cart_id IN (SELECT cart_id FROM checkouts)),
s AS (SELECT item_id, count(*) AS n FROM b GROUP BY ALL),
p AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS baskets FROM b x JOIN b y ON x.cart_id = y.cart_id AND x.item_id < y.item_id GROUP BY ALL)
SELECT item_a, item_b, baskets, a.n AS baskets_a, c.n AS baskets_b, baskets * (SELECT count(DISTINCT cart_id) FROM b) / (a.n * c.n) AS lift
FROM p JOIN s a ON a.item_id = item_a JOIN s c ON c.item_id = item_b
"""

DEMAND_BY_PRICE_SQL = f"""
WITH m AS (SELECT item_id, "offset", msg_time, {amount_sql("regexp_replace(list_price, '^[^$]+[$]', '$')")} AS price FROM ({VALID_CATALOG_MESSAGES_SQL}) v),
o AS (SELECT *, row_number() OVER w = 1 OR lag(price) OVER w IS DISTINCT FROM price AS opens FROM m WINDOW w AS (PARTITION BY item_id ORDER BY "offset")),
r AS (SELECT item_id, "offset" AS first_offset, price AS list_price, msg_time AS valid_from, lead(msg_time) OVER (PARTITION BY item_id ORDER BY "offset") AS valid_to
      FROM o WHERE opens),
e AS (SELECT item_id, {event_time_sql('"timestamp"')} AS t, 1 AS view, 0 AS cart_row, 0 AS purchased FROM item_views UNION ALL
      SELECT item_id, {event_time_sql('"timestamp"')}, 0, 1, CASE WHEN cart_id IN (SELECT cart_id FROM checkouts) THEN 1 ELSE 0 END FROM cart_adds)
SELECT r.item_id, first_offset, list_price, valid_from, valid_to, coalesce(sum(view), 0)::BIGINT AS views, coalesce(sum(cart_row), 0)::BIGINT AS cart_rows,
       coalesce(sum(purchased), 0)::BIGINT AS purchased_rows
FROM r LEFT JOIN e ON e.item_id = r.item_id AND t >= valid_from AND (valid_to IS NULL OR t < valid_to) GROUP BY ALL
"""
