"""Catalog topic jobs: the current catalog, price history and quarantines of bad messages.

The topic carries repeated full publishes of the catalog as JSON objects keyed
by item id.  A message is valid when its value is a JSON object whose
``item_id`` field is a string; the payload, not the message key, names the
item.  Offsets order the messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.catalog_json import parse_catalog_message
from marquee.operators.catalog_topic import latest_catalog, valid_catalog_messages
from marquee.plans.duckdb_sql import VALID_CATALOG_MESSAGES_SQL
from marquee.schemas import CATALOG_ATTRIBUTES, CATALOG_TOPIC_FIELDS
from marquee.session import use_utc
from marquee.sources.sinks import merge_into
from marquee.sources.tables import read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "catalog_messages")


def catalog_current(messages: DataFrame) -> DataFrame:
    """One row per item: the fields of its latest valid message and that message's time as ``updated_at``."""
    return latest_catalog(valid_catalog_messages(messages))


def catalog_current_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_current(_messages(spark, data_dir))


def catalog_topic_rows(messages: DataFrame) -> DataFrame:
    """Every valid catalog message as a row, as the catalog loader appends them: offset, publish time, item and fields.

    Repeated publishes stay as separate rows; ``catalog_current`` reduces them.
    """
    valid = valid_catalog_messages(messages)
    return valid.select("offset", F.col("timestamp").alias("published_at"), "item_id", *CATALOG_TOPIC_FIELDS)


def catalog_topic_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_topic_rows(_messages(spark, data_dir))


def whole_catalog_rows(messages: DataFrame) -> DataFrame:
    """``item_id`` and all 74 attributes of every valid catalog message, from a batch or a stream."""
    parsed = parse_catalog_message(messages.select("value").where(F.expr("is_valid_utf8(value)")), fields=CATALOG_ATTRIBUTES)
    return parsed.where(F.col("item_id").isNotNull()).select("item_id", *CATALOG_ATTRIBUTES)


def upsert_catalog(current: DataFrame, publish: DataFrame) -> DataFrame:
    """Merge one publish (a batch of topic messages) into the current catalog table on ``item_id``.

    Items of the publish replace their rows, new items are inserted, items
    missing from the publish keep their last row, and invalid messages change
    nothing.  Used as the body of a streaming ``foreachBatch`` upsert.
    """
    return merge_into(current, catalog_current(publish), ["item_id"])


def _price_runs(valid: DataFrame) -> DataFrame:
    """Cut each item's (offset-ordered) price rows into runs of equal price; rows carry a ``weight``."""
    by_offset = Window.partitionBy("item_id").orderBy("offset")
    changed = ~F.lag("list_price").over(by_offset).eqNullSafe(F.col("list_price"))
    first = F.row_number().over(by_offset) == 1
    runs = valid.withColumn("_new", (first | changed).cast("int")).withColumn(
        "_run", F.sum("_new").over(by_offset.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    grouped = runs.groupBy("item_id", "_run").agg(
        F.min_by("list_price", "offset").alias("list_price"),
        F.min_by("timestamp", "offset").alias("valid_from"),
        F.sum("weight").alias("messages"),
    )
    return grouped.select(
        "item_id",
        "list_price",
        "valid_from",
        F.lead("valid_from").over(Window.partitionBy("item_id").orderBy("_run")).alias("valid_to"),
        F.col("messages").cast("long").alias("messages"),
    )


def update_price_history(history: DataFrame, publish: DataFrame) -> DataFrame:
    """Extend a type-2 price history with one more publish (a batch of topic messages).

    Closed intervals never change.  For items of the publish, the open
    interval is replayed as one weighted row ahead of the new messages, so it
    either continues (same price) or is closed by the first new price.
    """
    new = valid_catalog_messages(publish).select(
        "item_id", "offset", "timestamp", F.col("ListPrice").alias("list_price"), F.lit(1).alias("weight")
    )
    touched = new.select("item_id").distinct()
    still_open = F.col("valid_to").isNull()
    open_rows = history.where(still_open).join(touched, "item_id", "left_semi").select(
        "item_id", F.lit(-1).cast("long").alias("offset"), F.col("valid_from").alias("timestamp"), "list_price",
        F.col("messages").alias("weight"),
    )
    replayed = _price_runs(open_rows.unionByName(new))
    kept = history.where(~still_open).unionByName(history.where(still_open).join(touched, "item_id", "left_anti"))
    return kept.select(*history.columns).unionByName(replayed.select(*history.columns))


def catalog_price_history(messages: DataFrame) -> DataFrame:
    """List-price validity intervals per item, type-2 style.

    Each item's valid messages, in offset order, are cut into maximal runs of
    the same ListPrice text (NULL equal to NULL).  A run is valid from its
    first message's time until the next run's first message.
    """
    valid = valid_catalog_messages(messages).select(
        "item_id", "offset", "timestamp", F.col("ListPrice").alias("list_price"), F.lit(1).alias("weight")
    )
    return _price_runs(valid)


def catalog_price_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_price_history(_messages(spark, data_dir))


def catalog_message_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot update the catalog, each with the first reason that applies.

    ``null_value`` (a tombstone), ``malformed`` (not a UTF-8 JSON object),
    ``no_item_id`` (item_id missing, NULL or not a string) and
    ``key_mismatch`` (the key differs from the payload's item_id).
    """
    parsed = parse_catalog_message(
        messages.select("offset", "key", "value", F.expr("is_valid_utf8(value)").alias("_utf8")), "value",
        fields=(), with_shape=True,
    )
    key_text = F.col("key").cast("string")
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(~F.col("_utf8") | ~F.col("is_object"), "malformed")
        .when(F.col("item_id").isNull(), "no_item_id")
        .when(~key_text.eqNullSafe(F.col("item_id")), "key_mismatch")
    )
    return (
        parsed.select("offset", reason.alias("reason"), key_text.alias("key_text"), "item_id")
        .where(F.col("reason").isNotNull())
        .withColumn("item_id", F.when(F.col("reason") == "key_mismatch", F.col("item_id")))
    )


def catalog_message_rejects_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_message_rejects(_messages(spark, data_dir))


def unknown_item_references(views: DataFrame, carts: DataFrame, messages: DataFrame) -> DataFrame:
    """Item ids of views and cart additions that no valid catalog message describes, with row counts.

    Rows are counted per (table, item_id) first, so a hot item is reduced
    map-side; the anti-join then runs on distinct ids only.
    """
    known = valid_catalog_messages(messages).select("item_id").distinct()
    refs = (
        views.select(F.lit("item_views").alias("table_name"), "item_id")
        .unionByName(carts.select(F.lit("cart_adds").alias("table_name"), "item_id"))
        .groupBy("table_name", "item_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return refs.join(known, "item_id", "left_anti").select("table_name", "item_id", "rows")


def unknown_item_references_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return unknown_item_references(
        read_table(spark, data_dir, "item_views"), read_table(spark, data_dir, "cart_adds"), _messages(spark, data_dir)
    )


def catalog_publishes(messages: DataFrame, slot_minutes: int = 10, gap_slots: int = 6) -> DataFrame:
    """Publishes of the catalog topic: runs of message activity separated by quiet spells.

    Messages are counted per ``slot_minutes`` slot of their time (a table of
    one row per active slot, bounded by the time span); a publish starts at an
    active slot whose previous active slot lies more than ``gap_slots`` slots
    earlier.  Columns: ``publish``, ``first_slot``, ``last_slot``, ``published_at``.
    """
    slot = F.floor(F.unix_micros("timestamp") / (slot_minutes * 60 * 1_000_000)).cast("long")
    active = messages.select(slot.alias("slot"), "timestamp").groupBy("slot").agg(F.min("timestamp").alias("first_time"))
    order = Window.orderBy("slot")
    starts = active.withColumn(
        "_start", (F.lag("slot").over(order).isNull() | (F.col("slot") - F.lag("slot").over(order) > gap_slots)).cast("int")
    ).withColumn("publish", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return starts.groupBy("publish").agg(
        F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot"), F.min("first_time").alias("published_at")
    )


def catalog_snapshot_diff(messages: DataFrame, slot_minutes: int = 10, gap_slots: int = 6) -> DataFrame:
    """Items added, removed and repriced from one catalog publish to the next.

    An item's state in a publish is the ListPrice of its highest-offset valid
    message there.  ``added``: present now, absent from the previous publish;
    ``removed``: present in the previous publish, absent now; ``repriced``:
    present in both with different ListPrice text (NULL equals NULL).  The
    first publish has no predecessor and reports nothing.
    """
    publishes = catalog_publishes(messages, slot_minutes, gap_slots)
    slot = F.floor(F.unix_micros("timestamp") / (slot_minutes * 60 * 1_000_000)).cast("long")
    valid = valid_catalog_messages(messages).withColumn("slot", slot)
    labelled = valid.join(
        F.broadcast(publishes), (valid.slot >= publishes.first_slot) & (valid.slot <= publishes.last_slot)
    )
    state = labelled.groupBy("item_id", "publish").agg(F.max_by("ListPrice", "offset").alias("price"))
    per_item = Window.partitionBy("item_id").orderBy("publish")
    seq = state.select(
        "item_id", "publish", "price",
        F.lag("publish").over(per_item).alias("prev_publish"), F.lag("price").over(per_item).alias("prev_price"),
        F.lead("publish").over(per_item).alias("next_publish"),
    )
    last_publish = publishes.select(F.max("publish")).scalar()
    added = seq.where(
        (F.col("publish") > 1) & (F.col("prev_publish").isNull() | (F.col("prev_publish") < F.col("publish") - 1))
    ).select("item_id", "publish", F.lit("added").alias("change"), F.lit(None).cast("string").alias("old_price"),
             F.col("price").alias("new_price"))
    removed = seq.where(
        (F.col("publish") < last_publish) & (F.col("next_publish").isNull() | (F.col("next_publish") > F.col("publish") + 1))
    ).select("item_id", (F.col("publish") + 1).alias("publish"), F.lit("removed").alias("change"),
             F.col("price").alias("old_price"), F.lit(None).cast("string").alias("new_price"))
    repriced = seq.where(
        (F.col("prev_publish") == F.col("publish") - 1) & ~F.col("price").eqNullSafe(F.col("prev_price"))
    ).select("item_id", "publish", F.lit("repriced").alias("change"), F.col("prev_price").alias("old_price"),
             F.col("price").alias("new_price"))
    changes = added.unionByName(removed).unionByName(repriced)
    return changes.join(F.broadcast(publishes.select("publish", "published_at")), "publish").select(
        "publish", "published_at", "item_id", "change", "old_price", "new_price"
    )


def catalog_snapshot_diff_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_snapshot_diff(_messages(spark, data_dir))


# ---------------------------------------------------------------- DuckDB restatements

_FIELDS_SQL = ",\n       ".join(f"json_extract_string(j, '$.{f}') AS \"{f}\"" for f in CATALOG_TOPIC_FIELDS)

CATALOG_CURRENT_SQL = f"""
SELECT item_id, {", ".join('"' + f + '"' for f in CATALOG_TOPIC_FIELDS)}, updated_at FROM (
  SELECT json_extract_string(j, '$.item_id') AS item_id,
       {_FIELDS_SQL},
       ("timestamp" AT TIME ZONE 'UTC') AS updated_at,
       row_number() OVER (PARTITION BY json_extract_string(j, '$.item_id') ORDER BY "offset" DESC) AS rn
  FROM (SELECT "offset", "timestamp", try(decode(value)) AS j FROM catalog_messages) m
  WHERE j IS NOT NULL AND json_valid(j) AND json_type(j) = 'OBJECT' AND json_type(j, '$.item_id') = 'VARCHAR'
) x WHERE rn = 1
"""

CATALOG_TOPIC_ROWS_SQL = f"""
SELECT "offset", ("timestamp" AT TIME ZONE 'UTC') AS published_at, json_extract_string(j, '$.item_id') AS item_id,
       {_FIELDS_SQL}
FROM (SELECT "offset", "timestamp", try(decode(value)) AS j FROM catalog_messages) m
WHERE j IS NOT NULL AND json_valid(j) AND json_type(j) = 'OBJECT' AND json_type(j, '$.item_id') = 'VARCHAR'
"""

CATALOG_PRICE_HISTORY_SQL = f"""
WITH v AS ({VALID_CATALOG_MESSAGES_SQL}),
f AS (SELECT *, CASE WHEN lag(list_price) OVER w IS NOT DISTINCT FROM list_price
                      AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS new_run
      FROM v WINDOW w AS (PARTITION BY item_id ORDER BY "offset")),
r AS (SELECT *, sum(new_run) OVER (PARTITION BY item_id ORDER BY "offset") AS run FROM f),
g AS (SELECT item_id, run, arg_min(list_price, "offset") AS list_price, min(msg_time) AS valid_from0,
             arg_min(msg_time, "offset") AS valid_from, count(*) AS messages FROM r GROUP BY item_id, run)
SELECT item_id, list_price, valid_from, lead(valid_from) OVER (PARTITION BY item_id ORDER BY run) AS valid_to, messages
FROM g
"""

CATALOG_MESSAGE_REJECTS_SQL = """
SELECT "offset", reason, key_text, CASE WHEN reason = 'key_mismatch' THEN item_id END AS item_id FROM (
  SELECT "offset", try(decode(key)) AS key_text, j,
         CASE WHEN j IS NOT NULL AND json_valid(j) AND json_type(j) = 'OBJECT' AND json_type(j, '$.item_id') = 'VARCHAR'
              THEN json_extract_string(j, '$.item_id') END AS item_id,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN j IS NULL OR NOT json_valid(j) OR json_type(j) <> 'OBJECT' THEN 'malformed'
              WHEN json_type(j, '$.item_id') IS DISTINCT FROM 'VARCHAR' THEN 'no_item_id'
              WHEN try(decode(key)) IS DISTINCT FROM json_extract_string(j, '$.item_id') THEN 'key_mismatch'
         END AS reason
  FROM (SELECT "offset", key, value, try(decode(value)) AS j FROM catalog_messages) m
) x WHERE reason IS NOT NULL
"""

UNKNOWN_ITEM_REFERENCES_SQL = f"""
SELECT table_name, item_id, count(*) AS rows FROM (
  SELECT 'item_views' AS table_name, item_id FROM item_views
  UNION ALL SELECT 'cart_adds', item_id FROM cart_adds
) r WHERE item_id IS NULL OR item_id NOT IN (SELECT item_id FROM ({VALID_CATALOG_MESSAGES_SQL}) v)
GROUP BY ALL
"""
