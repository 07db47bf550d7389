"""Sales: cart rows matched to checkouts, priced at catalog list price.

A sale is every pair of a cart row and a checkout row with the same
``cart_id``; duplicates on either side multiply, as in an inner join.  Reports
only ever need the number of pairs per (item, checkout attribute), so both
sides are aggregated *before* the join ("eager aggregation"):

* cart rows become ``(cart_id, item_id) -> rows``
* checkouts become ``(cart_id, checkout keys...) -> rows``

and a pair group contributes ``rows_cart * rows_checkout``.  A cart key that
holds a third of all rows shrinks to one row per distinct item on one side and
one per distinct checkout key on the other, and map-side partial aggregation
collapses it before the shuffle, so neither the join nor its output grows with
the hot key's row count.  Prices are joined last, onto the already small
``(item, key)`` counts; AQE turns that join into a broadcast once the price
table's real size is known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.money import MONEY_SUM
from marquee.functions.time import event_time


def cart_item_rows(carts: DataFrame) -> DataFrame:
    """``(cart_id, item_id, rows)`` for cart rows that name an item."""
    return (
        carts.where(F.col("item_id").isNotNull() & F.col("cart_id").isNotNull())
        .groupBy("cart_id", "item_id")
        .agg(F.count(F.lit(1)).alias("cart_rows"))
    )


def checkout_rows(checkouts: DataFrame, keys: Sequence[Column], counted: bool = True) -> DataFrame:
    """``(cart_id, keys..., rows)`` for checkouts with a parsed event time.

    ``keys`` may refer to ``checkout_time``, the checkout's UTC event time.  A
    key that expands rows (a sliding window) multiplies them here, before the
    join.  Without ``counted`` every checkout stays a row of its own.
    Checkouts that come with a ``checkout_time`` keep it.
    """
    if "checkout_time" not in checkouts.columns:
        checkouts = checkouts.withColumn("checkout_time", event_time("timestamp"))
    timed = checkouts.where(F.col("checkout_time").isNotNull() & F.col("cart_id").isNotNull())
    keyed = timed.select("cart_id", *keys)
    if not counted:
        return keyed.withColumn("checkout_rows", F.lit(1))
    names = [c for c in keyed.columns if c != "cart_id"]
    return keyed.groupBy("cart_id", *names).agg(F.count(F.lit(1)).alias("checkout_rows"))


def sold_pairs(carts: DataFrame, checkouts: DataFrame, keys: Sequence[Column], counted: bool = True) -> DataFrame:
    """Number of sale pairs per ``(item_id, keys...)``.

    Keys that hardly two checkouts share, such as the exact time, leave nothing
    to add up, and each count by them is a shuffle for nothing.  Without
    ``counted`` those counts are left out: ``(item_id, keys...)`` may repeat,
    and the caller sums ``pairs`` by coarser keys.
    """
    cart_side = cart_item_rows(carts)
    checkout_side = checkout_rows(checkouts, keys, counted)
    names = [c for c in checkout_side.columns if c not in ("cart_id", "checkout_rows")]
    pairs = cart_side.join(checkout_side, "cart_id").select(
        "item_id", *names, (F.col("cart_rows") * F.col("checkout_rows")).alias("pairs")
    )
    return pairs.groupBy("item_id", *names).agg(F.sum("pairs").alias("pairs")) if counted else pairs


def priced_pairs(carts: DataFrame, checkouts: DataFrame, prices: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Sale pairs per ``(item_id, keys...)`` with the item's ``amount`` and ``revenue``.

    Items the catalog never described drop out; described items without a
    readable price keep a NULL amount and revenue.
    """
    pairs = sold_pairs(carts, checkouts, keys)
    return pairs.join(prices.select("item_id", "amount"), "item_id").withColumn(
        "revenue", (F.col("amount") * F.col("pairs")).cast(MONEY_SUM)
    )


def sum_money(c: Column | str) -> Column:
    """Sum of money values as ``decimal(28,2)``; NULL when every value is NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(MONEY_SUM)
