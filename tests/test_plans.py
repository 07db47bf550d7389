"""Plan shape: what reaches the scan, what crosses a single partition, where Python runs."""

from __future__ import annotations

import pytest

from marquee.plans import catalog, items, sales
from marquee.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_broadcast(spark):
    """Joins as they are planned for tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def _shuffles(df, key: str) -> list[str]:
    """The shuffles by ``key`` (and maybe more columns) that ran, without those whose rows were taken from another one."""
    df.collect()
    ran = _plan(df).partition("== Initial Plan ==")[0].splitlines()
    return [line for line in ran if f"Exchange hashpartitioning({key}#" in line and "ReusedExchange" not in line]


def test_numbering_moves_only_block_counts_to_one_partition(spark, sf001):
    plan = _plan(catalog.catalog_line_items(read_table(spark, sf001, "catalog_dump"))).splitlines()
    singles = [i for i, line in enumerate(plan) if "Exchange SinglePartition" in line]
    assert singles, "the per-block prefix sum runs over one partition"
    for i in singles:
        assert "Aggregate" in plan[i + 1], plan[i : i + 2]


def test_sales_scan_prunes_and_pushes(spark, sf001):
    df = sales.item_sales_hourly_query(spark, sf001)
    plan = _plan(df)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<item_id:string,cart_id:string>" in plan
    assert "PushedFilters: [IsNotNull(item_id), IsNotNull(cart_id)]" in plan
    assert plan.count("partial_") >= 3


def test_item_pairs_shuffle_carts_once_per_step(spark, sf001, no_broadcast):
    # Distinct items, sold carts, items beside their sold cart, and the items dealt for pairing.
    assert len(_shuffles(items.bought_together_query(spark, sf001), "cart_id")) == 4


def test_retry_removal_reads_only_columns_of_the_result(spark, sf001):
    scans = [line for line in _plan(sales.item_sales_deduplicated_query(spark, sf001)).splitlines() if "FileScan" in line and "msg_key" in line]
    assert len(scans) == 2 and not any(name in line for line in scans for name in ("user_id", "event_name", "payment_method"))


def test_exact_checkout_times_are_not_counted(spark, sf001, no_broadcast):
    plan = _plan(sales.item_sales_point_in_time_query(spark, sf001))
    assert plan.count("Exchange hashpartitioning(cart_id") == 3
    assert plan.count("Exchange hashpartitioning(item_id") == 2
