"""Catalog export jobs: from the multi-line ``Key=Value`` text dump to a wide catalog.

The export is one row per text line (``line_no``, ``value``).  A line starting
with ``ITEM`` (case-sensitive) opens a record; records are numbered by header
count in ``line_no`` order, so reordering the export renumbers items.  Other
lines are split at their first ``=``; a line without ``=`` is dropped, and so
is a key that is not one of the 74 catalog attributes.  Repeated keys are
joined with ``,`` in line order, and ``ListPrice`` and ``TradeInValue`` keep
their text from the first ``$`` on.  Every record with at least one ``=`` line
becomes a catalog row, even when none of its keys is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.money import display_price, price_amount
from marquee.operators.records import number_records, split_key_value
from marquee.plans.duckdb_sql import amount_sql
from marquee.schemas import CATALOG_ATTRIBUTES, CATALOG_HEADER_PREFIX, PRICE_ATTRIBUTES
from marquee.session import use_utc
from marquee.sources.sinks import write_snapshot
from marquee.sources.tables import read_table
from marquee.sources.text import read_lines


def _dump(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "catalog_dump")


def numbered_lines(dump: DataFrame) -> DataFrame:
    """Every line with ``is_header``, ``item_id`` (record number), ``key`` and ``attr_value``."""
    return split_key_value(number_records(dump.select("line_no", "value"), CATALOG_HEADER_PREFIX))


def catalog_line_items(dump: DataFrame) -> DataFrame:
    """Attribute lines with their record number, key and value, unchanged (unknown keys kept)."""
    lines = numbered_lines(dump)
    return lines.where(~F.col("is_header") & F.col("key").isNotNull()).select(
        "line_no", "item_id", "key", F.col("attr_value").alias("value")
    )


def catalog_line_items_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_line_items(_dump(spark, data_dir))


def catalog_key_counts(dump: DataFrame) -> DataFrame:
    """Per distinct key: its lines, the records using it, and whether the catalog schema knows it."""
    return (
        catalog_line_items(dump)
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("item_id").alias("items"))
        .withColumn("known", F.col("key").isin(*CATALOG_ATTRIBUTES))
    )


def catalog_key_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_key_counts(_dump(spark, data_dir))


def catalog_attribute_fill(dump: DataFrame) -> DataFrame:
    """Per catalog attribute: rows having it, rows where it is only empty text, rows repeating it.

    All 74 attributes are listed, unused ones with zeros.
    """
    spark = dump.sparkSession
    per_row = (
        catalog_line_items(dump)
        .where(F.col("key").isin(*CATALOG_ATTRIBUTES))
        .groupBy("item_id", "key")
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("value") != "", 1)).alias("filled"))
    )
    per_key = per_row.groupBy("key").agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("filled") == 0, 1)).alias("empty"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("multi"),
    )
    names = spark.createDataFrame([(a,) for a in CATALOG_ATTRIBUTES], "attribute string")
    return names.join(F.broadcast(per_key), names.attribute == per_key.key, "left").select(
        "attribute", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("items", "empty", "multi")]
    )


def catalog_attribute_fill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_attribute_fill(_dump(spark, data_dir))


def catalog_dump_rejects(dump: DataFrame) -> DataFrame:
    """Non-header lines the catalog build drops: no ``=`` at all, or a key the schema does not know."""
    lines = numbered_lines(dump).where(~F.col("is_header"))
    reason = (
        F.when(F.col("key").isNull(), "no_separator")
        .when(~F.col("key").isin(*CATALOG_ATTRIBUTES), "unknown_key")
    )
    return lines.select("line_no", "item_id", reason.alias("reason"), "value").where(F.col("reason").isNotNull())


def catalog_dump_rejects_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_dump_rejects(_dump(spark, data_dir))


def build_catalog(dump: DataFrame, attributes: tuple[str, ...] = CATALOG_ATTRIBUTES) -> DataFrame:
    """The wide catalog: ``item_id`` (text) and the attributes, one row per record with an ``=`` line.

    Text of other keys is dropped first.  Values are joined per (record, key)
    in line order, then each record's keys are gathered into one map and the
    attributes are looked up in it.  A record's map is as large as its own output row, no larger.
    """
    wanted = F.col("key").isin(*attributes)
    lines = numbered_lines(dump).where(~F.col("is_header") & F.col("key").isNotNull()).select(
        "item_id", "line_no", F.when(wanted, F.col("key")).alias("key"), F.when(wanted, F.col("attr_value")).alias("attr_value")
    )
    per_key = lines.groupBy("item_id", "key").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", F.col("attr_value").alias("v")))), lambda x: x["v"]),
            ",",
        ).alias("joined")
    )
    per_record = per_key.groupBy("item_id").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("key").isNotNull(), F.struct("key", "joined")))).alias("attrs")
    )
    cols = []
    for name in attributes:
        joined = F.col("attrs").getItem(name)
        cols.append((display_price(joined) if name in PRICE_ATTRIBUTES else joined).alias(name))
    return per_record.select(F.col("item_id").cast("string").alias("item_id"), *cols)


def build_catalog_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_catalog(_dump(spark, data_dir))


def build_catalog_from_text(spark: SparkSession, path: str) -> DataFrame:
    """The wide catalog straight from the raw text export at ``path`` (lines numbered in parallel)."""
    return build_catalog(read_lines(spark, path))


def refresh_catalog(spark: SparkSession, source: str, snapshot: str, topic: str, table: str, checkpoint: str) -> None:
    """Daily refresh: build the catalog from the text export, publish it once, load the topic into ``table``."""
    from marquee.streaming.jobs import load_catalog_once, publish_catalog_once

    write_snapshot(build_catalog_from_text(spark, source), snapshot)
    publish_catalog_once(spark, snapshot, topic, f"{checkpoint}/publish").awaitTermination()
    load_catalog_once(spark, topic, table, f"{checkpoint}/load").awaitTermination()


def catalog_prices(catalog: DataFrame) -> DataFrame:
    """List and trade-in prices of each catalog row as text and as exact dollar amounts."""
    return catalog.select(
        "item_id",
        F.col("ListPrice").alias("list_price"),
        price_amount("ListPrice").alias("amount"),
        F.col("TradeInValue").alias("trade_in_value"),
        price_amount("TradeInValue").alias("trade_in_amount"),
    )


def catalog_prices_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_prices(build_catalog(_dump(spark, data_dir), PRICE_ATTRIBUTES))


def catalog_messages_of(catalog: DataFrame) -> DataFrame:
    """Catalog rows as keyed JSON messages: key ``item_id``, value an object of the non-NULL fields."""
    return catalog.select(
        F.col("item_id").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in catalog.columns])).alias("value"),
    )


def publish_catalog_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages one publish of the current catalog sends to the catalog topic."""
    return catalog_messages_of(build_catalog(_dump(spark, data_dir)))


# ---------------------------------------------------------------- DuckDB restatements

_NUMBERED_SQL = """
SELECT line_no, value,
       starts_with(value, 'ITEM') AS is_header,
       sum(CASE WHEN starts_with(value, 'ITEM') THEN 1 ELSE 0 END) OVER (ORDER BY line_no) AS item_id,
       CASE WHEN instr(value, '=') > 0 THEN substr(value, 1, instr(value, '=') - 1) END AS key,
       CASE WHEN instr(value, '=') > 0 THEN substr(value, instr(value, '=') + 1) END AS attr_value
FROM catalog_dump
"""

_KNOWN_SQL = ", ".join("'" + a + "'" for a in CATALOG_ATTRIBUTES)

CATALOG_LINE_ITEMS_SQL = f"""
SELECT line_no, CAST(item_id AS BIGINT) AS item_id, key, attr_value AS value
FROM ({_NUMBERED_SQL}) n WHERE NOT is_header AND key IS NOT NULL
"""

CATALOG_KEY_COUNTS_SQL = f"""
SELECT key, count(*) AS lines, count(DISTINCT item_id) AS items, key IN ({_KNOWN_SQL}) AS known
FROM ({CATALOG_LINE_ITEMS_SQL}) l GROUP BY key
"""

CATALOG_ATTRIBUTE_FILL_SQL = f"""
SELECT a.attribute, coalesce(count(r.key), 0) AS items,
       coalesce(count(r.key) FILTER (WHERE r.filled = 0), 0) AS empty,
       coalesce(count(r.key) FILTER (WHERE r.n >= 2), 0) AS multi
FROM (SELECT unnest([{_KNOWN_SQL}]) AS attribute) a
LEFT JOIN (SELECT item_id, key, count(*) AS n, count(*) FILTER (WHERE value <> '') AS filled
           FROM ({CATALOG_LINE_ITEMS_SQL}) l GROUP BY item_id, key) r ON r.key = a.attribute
GROUP BY a.attribute
"""

CATALOG_DUMP_REJECTS_SQL = f"""
SELECT line_no, CAST(item_id AS BIGINT) AS item_id,
       CASE WHEN key IS NULL THEN 'no_separator' ELSE 'unknown_key' END AS reason, value
FROM ({_NUMBERED_SQL}) n
WHERE NOT is_header AND (key IS NULL OR key NOT IN ({_KNOWN_SQL}))
"""


def _display_price_sql(col: str) -> str:
    return f"(CASE WHEN instr({col}, '$') > 0 THEN substr({col}, instr({col}, '$')) ELSE {col} END)"


def _joined_sql(attr: str) -> str:
    return f"string_agg(attr_value, ',' ORDER BY line_no) FILTER (WHERE key = '{attr}')"


def _attribute_sql(attr: str) -> str:
    joined = _joined_sql(attr)
    return _display_price_sql(joined) if attr in PRICE_ATTRIBUTES else joined


CATALOG_BUILD_SQL = f"""
SELECT CAST(item_id AS VARCHAR) AS item_id,
       {", ".join(f'{_attribute_sql(a)} AS "{a}"' for a in CATALOG_ATTRIBUTES)}
FROM ({_NUMBERED_SQL}) n WHERE NOT is_header AND key IS NOT NULL
GROUP BY item_id
"""


CATALOG_PRICES_SQL = f"""
SELECT item_id, list_price, {amount_sql('list_price')} AS amount,
       trade_in_value, {amount_sql('trade_in_value')} AS trade_in_amount
FROM (SELECT CAST(item_id AS VARCHAR) AS item_id,
             {_display_price_sql(_joined_sql('ListPrice'))} AS list_price,
             {_display_price_sql(_joined_sql('TradeInValue'))} AS trade_in_value
      FROM ({_NUMBERED_SQL}) n WHERE NOT is_header AND key IS NOT NULL
      GROUP BY item_id) c
"""
