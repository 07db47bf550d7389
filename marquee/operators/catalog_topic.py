"""Operators over the catalog topic: valid messages, current rows and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.catalog_json import parse_catalog_message
from marquee.functions.money import price_amount
from marquee.schemas import CATALOG_TOPIC_FIELDS


def valid_catalog_messages(messages: DataFrame) -> DataFrame:
    """Catalog messages whose value is a UTF-8 JSON object with a string ``item_id``.

    Columns: ``offset``, ``timestamp``, ``item_id`` and the catalog fields as
    text.  The message key is not used: the payload names the item.
    """
    utf8 = messages.select("offset", "timestamp", "value").where(F.expr("is_valid_utf8(value)"))
    parsed = parse_catalog_message(utf8, "value")
    return parsed.where(F.col("item_id").isNotNull()).drop("value", "_variant")


def latest_catalog(valid: DataFrame) -> DataFrame:
    """One row per item: the fields of its valid message with the highest offset.

    ``max_by`` is a partial aggregate, so each partition ships at most one row
    per item before the shuffle even when an item is published many times.
    """
    payload = F.struct(*[F.col(c) for c in CATALOG_TOPIC_FIELDS], F.col("timestamp").alias("updated_at"))
    return (
        valid.groupBy("item_id")
        .agg(F.max_by(payload, F.col("offset")).alias("m"))
        .select("item_id", *[F.col(f"m.{c}").alias(c) for c in CATALOG_TOPIC_FIELDS], F.col("m.updated_at").alias("updated_at"))
    )


def item_prices(messages: DataFrame) -> DataFrame:
    """Current list price of each item described by the catalog topic.

    ``amount`` is NULL for a price that is not readable as dollars; the item
    still counts as known.  Only the ListPrice field is carried through the
    aggregation.  Columns: ``item_id``, ``list_price``, ``amount``.
    """
    latest = (
        valid_catalog_messages(messages)
        .groupBy("item_id")
        .agg(F.max_by("ListPrice", "offset").alias("list_price"))
    )
    return latest.select("item_id", "list_price", price_amount("list_price").alias("amount"))
