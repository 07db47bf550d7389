"""Heavy hitters against exact counts, on the stored carts and on a skewed hand-made table."""

from __future__ import annotations

from marquee.operators.sketches import heavy_hitters
from marquee.plans import funnel


def _check(found, exact, total):
    for item, count in exact.items():
        if count >= 0.01 * total:
            assert item in found, item
        if count < 0.005 * total:
            assert item not in found, item
    for item, est in found.items():
        assert abs(est - exact[item]) <= 0.005 * total


def test_heavy_hitters_on_carts(spark, sf001):
    carts = spark.read.parquet(f"{sf001}/cart_adds.parquet").where("item_id is not null")
    exact = {r.item_id: r["count"] for r in carts.groupBy("item_id").count().collect()}
    found = {r.item_id: r.estimated_rows for r in funnel.heavy_hitter_items_query(spark, sf001).collect()}
    _check(found, exact, sum(exact.values()))


def test_heavy_hitters_with_small_summary(spark):
    rows = [("hot",)] * 3000 + [(f"w{i % 40}",) for i in range(2000)] + [(f"cold{i}",) for i in range(5000)]
    df = spark.createDataFrame(rows, "item_id string").repartition(7)
    exact = {}
    for (item,) in rows:
        exact[item] = exact.get(item, 0) + 1
    found = {r.item: r.estimated_rows for r in heavy_hitters(df, "item_id", k=300).collect()}
    _check(found, exact, len(rows))
