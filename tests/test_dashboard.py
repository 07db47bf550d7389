"""The hourly dashboard, the onboarding funnel and recommendations against restatements and made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from marquee.plans import dashboard, landing, recommendations
from marquee.sources.tables import read_table
from tests.compare import assert_same
from tests.conftest import duck_over

CASES = [
    (dashboard.onboarding_funnel_query, dashboard.ONBOARDING_FUNNEL_SQL),
    (recommendations.similar_movies_query, recommendations.SIMILAR_MOVIES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_duckdb(spark, request, query, sql, folder):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), duck_over(path), sql)


def test_movies_compare_across_blocks(spark, sf001, monkeypatch):
    monkeypatch.setattr(recommendations, "ITEM_BLOCK", 20)
    assert_same(recommendations.similar_movies_query(spark, sf001), duck_over(sf001), recommendations.SIMILAR_MOVIES_SQL)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_dashboard_adds_up_the_landed_rows(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = dashboard.shop_metrics_query(spark, path).collect()
    landed = landing.land_all_topics(read_table(spark, path, "wire_messages")).collect()
    hour = lambda t: t.replace(minute=0, second=0, microsecond=0)
    timed = [r for r in landed if r.timestamp is not None]
    rows, users = Counter((r.topic, hour(r.timestamp)) for r in timed), Counter(h for h, _ in {(hour(r.timestamp), r.user_id) for r in timed})
    assert {r.window_start for r in found} == set(users) and len(found) == len(users)
    prices = {r.item_id: r.amount for r in dashboard.item_prices(read_table(spark, path, "catalog_messages")).collect()}
    carts, revenue = {}, {}
    for r in landed:
        if r.topic == "add_to_cart" and prices.get(r.item_id) is not None:
            carts.setdefault(r.cart_id, []).append(prices[r.item_id])
    for r in timed:
        if r.topic == "check_out" and r.cart_id in carts:
            revenue[hour(r.timestamp)] = revenue.get(hour(r.timestamp), 0) + sum(carts[r.cart_id])
    for r in found:
        n = lambda topic: rows[topic, r.window_start]
        assert (r.registrations, r.net_sessions, r.views) == (n("user_registration"), n("sign_in") - n("sign_out"), n("item_view"))
        assert (r.cart_rows, r.checkouts, r.users, r.revenue) == (n("add_to_cart"), n("check_out"), users[r.window_start], revenue.get(r.window_start))


def test_recommendations_beat_the_most_popular_movies(spark):
    # Users made up for the test: each likes one of six shelves of movies; one purchase of each user is held out.
    rng = random.Random(3)
    carts, held = [], {}
    for user in range(240):
        shelf = rng.sample(range(user % 6 * 12, user % 6 * 12 + 12), 7)
        held[user + 2**40] = str(shelf[0])
        carts += [(user + 2**40, str(i), f"c{user}") for i in shelf[1:]]
    carts += [(7, str(i), "all") for i in range(60)] + [(8, None, "x"), (8, "unknown", "x"), (8, "3", "x")]
    rows = spark.createDataFrame(carts, "user_id long, item_id string, cart_id string")
    checkouts = spark.createDataFrame([(c,) for c in {c for _, _, c in carts} - {"x"}], "cart_id string")
    catalog = spark.createDataFrame([(str(i),) for i in range(72)], "item_id string")
    found = recommendations.movie_recommendations(recommendations.tastes(rows.limit(0), rows, checkouts, catalog), top=6).collect()
    lists, bought = {}, {(u, i) for u, i, c in carts if c != "x"}
    for r in found:
        lists.setdefault(r.user_id, []).append(r.item_id)
    assert set(lists) == {u for u, _, _ in carts} and all(len(own) == 6 for own in lists.values())
    assert not {(r.user_id, r.item_id) for r in found} & bought
    popular = [i for i, _ in Counter(i for _, i, _ in carts).most_common()]
    by_taste = sum(held[u] in lists[u] for u in held)
    by_sales = sum(held[u] in [i for i in popular if (u, i) not in bought][:6] for u in held)
    assert by_taste > 2 * by_sales and by_taste > 0.7 * len(held)


@pytest.mark.parametrize("items_at_once", [100, 10_000])
def test_offers_equal_all_products_and_skip_short_factors(spark, monkeypatch, items_at_once):
    monkeypatch.setattr(recommendations, "ITEMS_AT_ONCE", items_at_once)
    monkeypatch.setattr(recommendations, "USER_BLOCKS", 2)
    monkeypatch.setattr(recommendations, "SCORED_ITEMS", 16)
    rng = np.random.default_rng(4)
    users, items = rng.integers(-9, 10, (40, 4)), rng.integers(-9, 10, (300, 4))
    items[50:] //= 4
    users[0] = 0
    bought = {(u, i) for u in range(40) for i in rng.choice(300, u * 3, replace=False).tolist()} | {(39, i) for i in range(296)}
    frame = lambda x: spark.createDataFrame([(i, r) for i, r in enumerate(x.astype(float).tolist())], "id int, features array<float>")
    found = recommendations.best_offers(frame(users), frame(items), spark.createDataFrame(sorted(bought), "user int, item int"), 5).collect()
    score = users @ items.T
    best = {u: sorted((-int(score[u, i]), i) for i in range(300) if (u, i) not in bought)[:5] for u in range(40)}
    assert sorted((r.user, r.rank, r.item, r.score) for r in found) == [(u, k, i, -s) for u in best for k, (s, i) in enumerate(best[u], 1)]


def test_few_movies_are_multiplied_when_most_are_short(monkeypatch):
    monkeypatch.setattr(recommendations, "SCORED_ITEMS", 16)
    items = np.ones((1_000, 2), np.float32) / np.arange(1, 1_001, dtype=np.float32)[:, None]

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, key):
            Counted.read += isinstance(key, slice)
            return np.asarray(self)[key]

    row, name, _ = recommendations._best_new(np.ones((3, 2), np.float32), items.view(Counted), np.arange(1_000), np.array([0]), 5)
    assert name.tolist() == [1, 2, 3, 4, 5, 0, 1, 2, 3, 4, 0, 1, 2, 3, 4] and Counted.read <= 2
