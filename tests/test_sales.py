"""Revenue jobs against their DuckDB restatements on the stored tables, plus hand-built cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee.operators.dedup import first_per_key
from marquee.plans import sales
from marquee.plans.duckdb_sql import event_time_sql
from tests.compare import assert_same

CASES = [
    ("item_sales_hourly_query", "ITEM_SALES_HOURLY_SQL"),
    ("item_sales_daily_query", "ITEM_SALES_DAILY_SQL"),
    ("item_sales_sliding_query", "ITEM_SALES_SLIDING_SQL"),
    ("item_sales_deduplicated_query", "ITEM_SALES_DEDUPLICATED_SQL"),
    ("item_sales_bounded_gap_query", "ITEM_SALES_BOUNDED_GAP_SQL"),
    ("payment_method_revenue_hourly_query", "PAYMENT_METHOD_REVENUE_HOURLY_SQL"),
    ("revenue_hourly_total_query", "REVENUE_HOURLY_TOTAL_SQL"),
    ("user_revenue_daily_query", "USER_REVENUE_DAILY_SQL"),
    ("top_items_daily_query", "TOP_ITEMS_DAILY_SQL"),
    ("sales_by_genre_daily_query", "SALES_BY_GENRE_DAILY_SQL"),
    ("cart_sizes_query", "CART_SIZES_SQL"),
    ("item_sales_point_in_time_query", "ITEM_SALES_POINT_IN_TIME_SQL"),
    ("late_sales_rows_query", "LATE_SALES_ROWS_SQL"),
]


@pytest.mark.parametrize("query,sql", CASES)
def test_matches_duckdb(spark, sf001, duck, query, sql):
    assert_same(getattr(sales, query)(spark, sf001), duck, getattr(sales, sql))


def _msg(spark, rows):
    # Catalog messages made up for the test: (offset, publish time, JSON text or None).
    return spark.createDataFrame(
        [(o, t, None if v is None else bytearray(v.encode())) for o, t, v in rows],
        "offset long, timestamp timestamp, value binary",
    )


def test_hand_built_sales(spark):
    t = dt.datetime
    carts = spark.createDataFrame(
        [
            ("c1", "1", "2024-01-01T10:01:00"), ("c2", "2", "2024-01-01T10:58:00"),
            ("c3", "2", "2024-01-01T11:10:00"), ("c4", "3", "2024-01-01T10:20:00"),
            ("c5", "99", "2024-01-01T10:30:00"), ("c6", "1", "2024-01-01T10:40:00"),
            ("c8", None, "2024-01-01T10:40:00"),
        ],
        "cart_id string, item_id string, timestamp string",
    )
    checkouts = spark.createDataFrame(
        [
            ("c1", "2024-01-01T10:02:00", 1, "Card"), ("c2", "2024-01-01 11:00", 2, "Cash"),
            ("c3", "2024-01-01T11:15:00Z", 3, "Card"), ("c4", "2024-01-01T10:21:00", 4, None),
            ("c5", "2024-01-01T10:31:00", 5, "Card"), ("c7", "2024-01-01T10:45:00", 6, "Card"),
            ("c8", "2024-01-01T10:45:00", 7, "Card"), ("c1", "not a time", 1, "Card"),
        ],
        "cart_id string, timestamp string, user_id long, payment_method string",
    )
    messages = _msg(spark, [
        (0, t(2024, 1, 1), '{"item_id":"1","ListPrice":"$1,299.00"}'),
        (1, t(2024, 1, 1), '{"item_id":"2","ListPrice":"$19.99"}'),
        (2, t(2024, 1, 1), '{"item_id":"3"}'),
        (3, t(2024, 1, 1), '{"item_id":99'),
        (4, t(2024, 1, 1), None),
    ])
    got = {(r.item_id, r.window_start.hour): r.total_sales for r in sales.item_sales(carts, checkouts, messages).collect()}
    assert got == {("1", 10): Decimal("1299.00"), ("2", 11): Decimal("39.98"), ("3", 10): None}
    totals = sales.revenue_hourly_total(carts, checkouts, messages).collect()
    by_hour = {r.window_start.hour: (r.revenue, r.purchases, r.unpriced) for r in totals}
    assert by_hour == {10: (Decimal("1299.00"), 2, 1), 11: (Decimal("39.98"), 2, 0)}


def test_late_merge_equals_full_history(spark, sf001, duck):
    assert_same(sales.item_sales_late_merge_query(spark, sf001), duck, sales.ITEM_SALES_HOURLY_SQL)


def test_late_merge_changes_only_touched_windows(spark, sf001):
    carts, checkouts, messages = sales._inputs(spark, sf001)
    streamed = sales.item_sales(sales.on_time_rows(carts), sales.on_time_rows(checkouts), messages)
    touched = sales.windows_touched_by_late_rows(carts, checkouts)
    merged = sales.merge_late_windows(streamed, carts, checkouts, messages)
    untouched_before = streamed.join(touched, ["item_id", "window_start"], "left_anti")
    untouched_after = merged.join(touched, ["item_id", "window_start"], "left_anti")
    assert untouched_before.exceptAll(untouched_after).count() == 0
    assert merged.groupBy("item_id", "window_start").count().where("count > 1").count() == 0


def test_point_in_time_uses_price_then(spark):
    t = dt.datetime
    carts = spark.createDataFrame([("c1", "1", "x"), ("c2", "1", "x")], "cart_id string, item_id string, timestamp string")
    checkouts = spark.createDataFrame(
        [("c1", "2024-01-01T10:30:00", 1, "Card"), ("c2", "2024-01-01T12:30:00", 1, "Card")],
        "cart_id string, timestamp string, user_id long, payment_method string",
    )
    messages = _msg(spark, [
        (0, t(2024, 1, 1, 9), '{"item_id":"1","ListPrice":"$10.00"}'),
        (1, t(2024, 1, 1, 11), '{"item_id":"1","ListPrice":"$12.00"}'),
    ])
    got = {r.window_start.hour: r.total_sales for r in sales.item_sales_point_in_time(carts, checkouts, messages).collect()}
    assert got == {10: Decimal("10.00"), 12: Decimal("12.00")}


def test_retries_that_differ_count_once(spark):
    # Messages made up for the test: the first of a key's rows to arrive counts, whatever its cart or item is.
    t = lambda minute: dt.datetime(2024, 1, 1, 10, minute)
    sent = "msg_key string, arrived timestamp, msg_partition int, msg_offset long"
    carts = spark.createDataFrame(
        [("k1", t(2), 0, 5, "c2", "1"), ("k1", t(1), 0, 4, "c1", "1"), ("k2", t(1), 1, 0, "c1", "1"), ("k3", t(1), 0, 1, "c1", None), ("k3", t(3), 0, 2, "c1", "1")],
        f"{sent}, cart_id string, item_id string",
    )
    order = [F.col("arrived"), F.col("msg_partition"), F.col("msg_offset")]
    kept = first_per_key(carts, ["msg_key"], order, keep=["cart_id", "item_id"])
    assert kept.columns == ["cart_id", "item_id"]
    assert sorted(map(tuple, kept.collect()), key=str) == [("c1", "1"), ("c1", "1"), ("c1", None)]
    assert first_per_key(carts, ["msg_key"], order).columns == carts.columns


def test_point_in_time_adds_up_repeated_rows(spark):
    # Rows made up for the test: a repeated item, checkouts at one and the same time, one without a time, and missing ids.
    carts = spark.createDataFrame([("c1", "1"), ("c1", "1"), ("c1", "2"), ("c1", None), (None, "1")], "cart_id string, item_id string")
    at = "2024-01-01T10:30:00"
    checkouts = spark.createDataFrame([("c1", at), ("c1", at), ("c1", "2024-01-01T08:30:00"), ("c1", "soon"), (None, at)], "cart_id string, timestamp string")
    messages = _msg(spark, [(0, dt.datetime(2024, 1, 1, 9), '{"item_id":"1","ListPrice":"$10.00"}'), (1, dt.datetime(2024, 1, 1, 9), '{"item_id":"2"}')])
    got = {(r.item_id, r.window_start.hour): r.total_sales for r in sales.item_sales_point_in_time(carts, checkouts, messages).collect()}
    assert got == {("1", 10): Decimal("40.00"), ("2", 10): None}


def test_purchase_amounts_are_hourly_sums_without_window(spark, sf001):
    hourly = sales.item_sales_hourly_query(spark, sf001).select("item_id", F.col("total_sales").alias("purchase_amount"))
    amounts = sales.item_purchase_amounts_query(spark, sf001)
    assert amounts.columns == ["item_id", "purchase_amount", "generated_at"]
    assert amounts.drop("generated_at").exceptAll(hourly).count() == 0 and hourly.exceptAll(amounts.drop("generated_at")).count() == 0
    fixed = sales.item_purchase_amounts(sales.item_sales_hourly_query(spark, sf001), as_of="2025-03-20 00:00:00")
    assert {r.generated_at for r in fixed.select("generated_at").distinct().collect()} == {dt.datetime(2025, 3, 20)}


def test_cart_value_quantiles_rank_error(spark, sf001, duck):
    got = sales.cart_value_quantiles_query(spark, sf001).collect()
    values = {}
    sql = f"""
      SELECT CAST(min(t) AS DATE) AS day, any_value(v) FROM (
        SELECT s.cart_id, s.cart_value AS v, c.t FROM ({sales.CART_SIZES_SQL}) s
        JOIN (SELECT cart_id, {event_time_sql('"timestamp"')} AS t FROM checkouts) c ON c.cart_id = s.cart_id
        WHERE s.cart_value IS NOT NULL AND c.t IS NOT NULL) x GROUP BY cart_id"""
    for day, v in duck.execute(sql).fetchall():
        values.setdefault(day, []).append(float(v))
    assert {r.day for r in got} == set(values)
    for r in got:
        vs = values[r.day]
        assert r.carts == len(vs)
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            at_or_below = sum(x <= est for x in vs) / len(vs)
            below = sum(x < est for x in vs) / len(vs)
            assert below <= q + 0.01 and at_or_below >= q - 0.01
