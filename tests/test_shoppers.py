"""Visits, retention, segments and item jobs against DuckDB restatements, and on made-up rows with hot keys."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest

from marquee.functions.catalog_json import parse_catalog_message
from marquee.plans import audits, items, shoppers
from tests.compare import assert_same
from tests.conftest import duck_over

CASES = [
    (shoppers.shop_visits_query, shoppers.SHOP_VISITS_SQL), (shoppers.registration_retention_query, shoppers.REGISTRATION_RETENTION_SQL),
    (shoppers.segment_revenue_query, shoppers.SEGMENT_REVENUE_SQL), (items.bought_together_query, items.BOUGHT_TOGETHER_SQL),
    (items.demand_by_price_query, items.DEMAND_BY_PRICE_SQL), (audits.topic_volume_query, audits.TOPIC_VOLUME_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_duckdb(spark, request, query, sql, folder):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), duck_over(path), sql)


def test_one_busy_user_over_midnight(spark):
    rng, start = random.Random(1), dt.datetime(2025, 3, 3, 22)
    times = sorted(start + dt.timedelta(microseconds=rng.randrange(8 * 3600 * 10**6)) for _ in range(60)) + [start + dt.timedelta(hours=9), start + dt.timedelta(hours=9, minutes=30)]
    visits, last = [], None
    for t in times:
        if last is None or t - last > dt.timedelta(minutes=30):
            visits.append([t, t, 0])
        visits[-1][1], visits[-1][2], last = t, visits[-1][2] + 1, t
    events = spark.createDataFrame([(7, t.replace(tzinfo=dt.timezone.utc), "item_views") for t in times], "user_id long, event_time timestamp, source string")
    found = shoppers.shop_visits(events).selectExpr("unix_micros(started)", "unix_micros(ended)", "views", "sign_ins").collect()
    micros = lambda t: int((t - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
    assert sorted(map(tuple, found)) == [(micros(a), micros(b), n, 0) for a, b, n in visits] and len(visits) > 2


def test_a_huge_cart_is_paired_in_parts(spark, monkeypatch):
    monkeypatch.setattr(items, "BASKET_PART", 7)
    rng = random.Random(4)
    baskets = {"huge": {str(i) for i in range(90)}} | {f"c{i}": set(rng.choices([str(i) for i in range(30)], k=rng.randint(1, 6))) for i in range(80)}
    carts = spark.createDataFrame([(c, i) for c, own in baskets.items() for i in own] * 2 + [("huge", None), ("open", "1")], "cart_id string, item_id string")
    checkouts = spark.createDataFrame([(c,) for c in [*baskets, "huge", "unknown"]], "cart_id string")
    found = {(r.item_a, r.item_b): (r.baskets, r.baskets_a, r.baskets_b, r.lift) for r in items.bought_together(carts, checkouts).collect()}
    pairs, single = Counter(p for own in baskets.values() for p in combinations(sorted(own), 2)), Counter(i for own in baskets.values() for i in own)
    assert found == {(a, b): (n, single[a], single[b], pytest.approx(n * len(baskets) / (single[a] * single[b]))) for (a, b), n in pairs.items()}


def test_item_pairs_of_odd_carts(spark):
    # Rows made up for the test: missing carts and items, an empty item text, repeated rows and checkouts, carts of one item.
    carts = spark.createDataFrame(
        [("a", "1"), ("a", "1"), ("a", ""), ("a", None), ("b", "1"), ("c", None), (None, "1"), (None, "2"), ("d", "1"), ("d", "2")], "cart_id string, item_id string"
    )
    checkouts = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), (None,)], "cart_id string")
    found = items.bought_together(carts, checkouts).collect()
    assert [tuple(r) for r in found] == [("", "1", 1, 1, 2, 1.0)]
    assert items.bought_together(carts, checkouts.where("cart_id = 'b'")).collect() == []


def test_numbers_keep_their_text_whatever_is_nested(spark):
    # Messages made up for the test.
    texts = {
        '{"item_id":"1","ListPrice":20.00}': "20.00", '{"item_id":"1","more":{"ListPrice":20},"ListPrice":"20.00"}': "20.00",
        '{"item_id":"1","more":{"ListPrice":20.0},"ListPrice":20.00}': "20.00", '{"more":[{"a":{"ListPrice":1}}],"ListPrice":1.0,"item_id":"1"}': "1.0",
        '{"item_id":"1","ListPrice":2e1}': "2e1", '{"item_id":"1","ListPrice":null}': None, '{"item_id":"1","ListPrice":true}': "true",
        '{"item_id":"1","ListPrice":7.10,"ListPrice":7.20}': "7.20", '{"item_id":"1","ListPrice":7.10,"ListPrice":"7.1"}': "7.1",
    }
    rows = spark.createDataFrame([(t,) for t in texts], "value string").selectExpr("value", "value as written")
    assert {r.written: r.ListPrice for r in parse_catalog_message(rows, "value", fields=("ListPrice",)).collect()} == texts
