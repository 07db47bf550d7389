"""Catalog export jobs: DuckDB restatements, a hand-built export, and split-size independence."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from marquee.operators.records import number_records
from marquee.plans import catalog
from tests.compare import assert_same, rows_of_spark

CASES = [
    ("catalog_line_items_query", "CATALOG_LINE_ITEMS_SQL"),
    ("catalog_key_counts_query", "CATALOG_KEY_COUNTS_SQL"),
    ("catalog_attribute_fill_query", "CATALOG_ATTRIBUTE_FILL_SQL"),
    ("catalog_dump_rejects_query", "CATALOG_DUMP_REJECTS_SQL"),
    ("catalog_prices_query", "CATALOG_PRICES_SQL"),
    ("build_catalog_query", "CATALOG_BUILD_SQL"),
]


@pytest.mark.parametrize("query,sql", CASES)
def test_matches_duckdb(spark, sf001, duck, query, sql):
    assert_same(getattr(catalog, query)(spark, sf001), duck, getattr(catalog, sql))


EXPORT = [
    "ITEM 900", "Title=Paper Moons", "Actor=Zed", "Actor=Amy", "ListPrice=129900USD$1,299.00", "",
    "ITEM 901", "Title=E=mc2", "no separator", "Genre=", "ListPrice=19.99",
    "ITEM 902", "ITEM 903", "UnknownKey=x",
]


def _export(spark):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(EXPORT)], "line_no long, value string")


def test_hand_built_export(spark):
    rows = {r.item_id: r for r in catalog.build_catalog(_export(spark)).collect()}
    assert sorted(rows) == ["1", "2", "4"]
    assert (rows["1"].Title, rows["1"].Actor, rows["1"].Genre, rows["1"].ListPrice) == (
        "Paper Moons", "Zed,Amy", None, "$1,299.00"
    )
    assert (rows["2"].Title, rows["2"].Actor, rows["2"].Genre, rows["2"].ListPrice) == ("E=mc2", None, "", "19.99")
    assert all(rows["4"][a] is None for a in ("Title", "Actor", "Genre", "ListPrice"))
    prices = {r.item_id: (r.amount, r.trade_in_amount) for r in catalog.catalog_prices(catalog.build_catalog(_export(spark))).collect()}
    assert str(prices["1"][0]) == "1299.00" and str(prices["2"][0]) == "19.99" and prices["4"] == (None, None)
    rejects = {(r.line_no, r.reason) for r in catalog.catalog_dump_rejects(_export(spark)).collect()}
    assert rejects == {(6, "no_separator"), (9, "no_separator"), (14, "unknown_key")}


@pytest.mark.parametrize("block", [1, 3, 7, 1 << 16])
def test_numbering_ignores_block_size(spark, sf0001, block):
    dump = spark.read.parquet(f"{sf0001}/catalog_dump.parquet")
    base = number_records(dump).select("line_no", "item_id")
    other = number_records(dump.repartition(5), block_lines=block).select("line_no", "item_id")
    assert rows_of_spark(base) == rows_of_spark(other)


def test_numbering_brute_force(spark, sf0001):
    dump = spark.read.parquet(f"{sf0001}/catalog_dump.parquet").toPandas().sort_values("line_no")
    expected, count = {}, 0
    for line_no, value in zip(dump.line_no, dump.value):
        count += value.startswith("ITEM")
        expected[line_no] = count
    got = {r.line_no: r.item_id for r in number_records(spark.createDataFrame(dump), block_lines=5).collect()}
    assert got == expected


def test_publish_messages_round_trip(spark, sf0001):
    messages = catalog.publish_catalog_query(spark, sf0001)
    built = {r.item_id: r.asDict() for r in catalog.build_catalog_query(spark, sf0001).collect()}
    sent = messages.collect()
    assert len(sent) == len(built)
    for m in sent:
        body = json.loads(m.value)
        assert body["item_id"] == m.key
        assert body == {k: v for k, v in built[m.key].items() if v is not None}
    assert messages.where(F.col("key").isNull()).count() == 0
