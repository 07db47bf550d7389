"""Catalog topic jobs against DuckDB restatements and hand-built messages."""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.plans import catalog_topic
from tests.compare import assert_same

CASES = [
    ("catalog_current_query", "CATALOG_CURRENT_SQL"),
    ("catalog_price_history_query", "CATALOG_PRICE_HISTORY_SQL"),
    ("catalog_message_rejects_query", "CATALOG_MESSAGE_REJECTS_SQL"),
    ("unknown_item_references_query", "UNKNOWN_ITEM_REFERENCES_SQL"),
    ("catalog_topic_rows_query", "CATALOG_TOPIC_ROWS_SQL"),
]


@pytest.mark.parametrize("query,sql", CASES)
def test_matches_duckdb(spark, sf001, duck, query, sql):
    assert_same(getattr(catalog_topic, query)(spark, sf001), duck, getattr(catalog_topic, sql))


def _messages(spark, rows):
    # Catalog messages made up for the test: (offset, key, JSON text or None).
    t0 = dt.datetime(2025, 3, 3)
    return spark.createDataFrame(
        [
            (o, None if k is None else bytearray(k.encode()), None if v is None else bytearray(v, "utf-8") if isinstance(v, str) else v,
             t0 + dt.timedelta(hours=o))
            for o, k, v in rows
        ],
        "offset long, key binary, value binary, timestamp timestamp",
    )


def test_rejects_and_history(spark):
    msgs = _messages(spark, [
        (0, "1", '{"item_id":"1","ListPrice":"$1.00"}'),
        (1, "1", '{"item_id":"1","ListPrice":"$1.00"}'),
        (2, "1", '{"item_id":"1"}'),
        (3, "1", '{"item_id":"1"}'),
        (4, "1", '{"item_id":"1","ListPrice":"$1.00"}'),
        (5, "2", None),
        (6, "2", '{"item_id":"2"'),
        (7, "2", '{"item_id":2}'),
        (8, "2", '{"item_id":"3"}'),
        (9, "2", bytearray(b'{"item_id":"\xff"}')),
        (10, "2", "[1]"),
    ])
    reasons = {r.offset: (r.reason, r.item_id) for r in catalog_topic.catalog_message_rejects(msgs).collect()}
    assert reasons == {
        5: ("null_value", None), 6: ("malformed", None), 7: ("no_item_id", None), 8: ("key_mismatch", "3"),
        9: ("malformed", None), 10: ("malformed", None),
    }
    runs = sorted((r.item_id, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.list_price, r.messages)
                  for r in catalog_topic.catalog_price_history(msgs).collect())
    assert runs == [("1", 0, 2, "$1.00", 2), ("1", 2, 4, None, 2), ("1", 4, None, "$1.00", 1), ("3", 8, None, None, 1)]


def test_upsert_keeps_missing_items(spark):
    first = _messages(spark, [(0, "1", '{"item_id":"1","Title":"A"}'), (1, "2", '{"item_id":"2","Title":"B"}')])
    second = _messages(spark, [(2, "1", '{"item_id":"1","Title":"A2"}'), (3, "4", "{broken")])
    current = catalog_topic.upsert_catalog(catalog_topic.catalog_current(first), second)
    assert sorted((r.item_id, r.Title) for r in current.collect()) == [("1", "A2"), ("2", "B")]


def test_history_updated_per_publish_equals_full_history(spark, sf001):
    from pyspark.sql import functions as F

    from tests.compare import rows_of_spark

    messages = spark.read.parquet(f"{sf001}/catalog_messages.parquet")
    cuts = messages.select(F.percentile_approx("offset", [0.3, 0.6], 1000)).first()[0]
    history = catalog_topic.catalog_price_history(messages.where(F.col("offset") <= cuts[0]))
    history = catalog_topic.update_price_history(history, messages.where((F.col("offset") > cuts[0]) & (F.col("offset") <= cuts[1])))
    history = catalog_topic.update_price_history(history, messages.where(F.col("offset") > cuts[1]))
    assert rows_of_spark(history) == rows_of_spark(catalog_topic.catalog_price_history(messages))


def test_snapshot_diff_against_python(spark, sf001):
    import json

    messages = spark.read.parquet(f"{sf001}/catalog_messages.parquet")
    rows = sorted(messages.select("offset", "timestamp", "value").collect(), key=lambda r: r.offset)
    slots = sorted({int(r.timestamp.timestamp() // 600) for r in rows})
    publish_of_slot, publish = {}, 0
    for i, s in enumerate(slots):
        if i == 0 or s - slots[i - 1] > 6:
            publish += 1
        publish_of_slot[s] = publish
    state = {}
    for r in rows:
        try:
            body = json.loads(bytes(r.value).decode("utf-8")) if r.value is not None else None
        except (ValueError, UnicodeDecodeError):
            continue
        if not isinstance(body, dict) or not isinstance(body.get("item_id"), str):
            continue
        price = body.get("ListPrice")
        price = None if price is None else (price if isinstance(price, str) else json.dumps(price))
        state.setdefault(publish_of_slot[int(r.timestamp.timestamp() // 600)], {})[body["item_id"]] = price
    want = set()
    for p in range(2, publish + 1):
        before, now = state.get(p - 1, {}), state.get(p, {})
        for item in now.keys() - before.keys():
            want.add((p, item, "added"))
        for item in before.keys() - now.keys():
            want.add((p, item, "removed"))
        for item in now.keys() & before.keys():
            if now[item] != before[item]:
                want.add((p, item, "repriced"))
    got = {(r.publish, r.item_id, r.change) for r in catalog_topic.catalog_snapshot_diff_query(spark, sf001).collect()}
    assert publish >= 2 and got == want


def test_numbers_keep_their_text(spark):
    bodies = ['{"item_id":"1","ListPrice":20.00,"Title":"5.90"}', '{"ListPrice": 1e3,"item_id":"2"}', '{"item_id":"3","ListPrice":5.90}',
              '{"item_id":"4","Title":"\\"ListPrice\\": 7","ListPrice":7.0}']
    rows = catalog_topic.catalog_current(_messages(spark, [(i, None, b) for i, b in enumerate(bodies)])).collect()
    assert {r.item_id: r.ListPrice for r in rows} == {"1": "20.00", "2": "1e3", "3": "5.90", "4": "7.0"}
    assert {r.Title for r in rows} == {"5.90", None, '"ListPrice": 7'}


def test_history_keeps_a_closed_interval_that_starts_with_the_open_one(spark):
    # Two prices published at the same moment: the first interval is closed where it starts.
    start = dt.datetime(2025, 3, 3)
    rows = [("1", "$1.00", start, start, 1), ("1", "$2.00", start, None, 1)]
    history = spark.createDataFrame(rows, "item_id string, list_price string, valid_from timestamp, valid_to timestamp, messages long")
    got = catalog_topic.update_price_history(history, _messages(spark, [(5, None, '{"item_id":"1","ListPrice":"$2.00"}')]))
    assert sorted((r.list_price, r.messages) for r in got.collect()) == [("$1.00", 1), ("$2.00", 2)]
