"""Stored tables after merges and backfills, read back and compared with a full rebuild."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import functions as F

from marquee.plans import catalog_topic, landing, registrations, sales, upkeep
from marquee.sources.tables import read_event_table, read_table
from marquee.sources.versions import VersionedTable


def same(got, want) -> bool:
    want = want.select(*got.columns)
    return got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0 and got.count() > 0


def test_catalog_and_prices_follow_each_publish(spark, sf0001, scratch_dir):
    messages = read_table(spark, sf0001, "catalog_messages")
    catalog, history = (VersionedTable(spark, f"{scratch_dir}/upkeep/{name}") for name in ("catalog", "history"))
    for batch, days in enumerate([(1, 5), (5, 9), (5, 9), (9, 32)]):
        publish = messages.where(F.dayofmonth("timestamp").between(days[0], days[1] - 1))
        version = min(batch, 1) if batch < 3 else 2  # The second publish runs twice, as after a failure.
        upkeep.merge_catalog(catalog, publish, version)
        upkeep.extend_price_history(history, publish, version)
    assert same(catalog.read(), catalog_topic.catalog_current(messages))
    assert same(history.read(), catalog_topic.catalog_price_history(messages))


def test_users_are_merged(spark, sf0001, scratch_dir):
    rows = read_event_table(spark, sf0001, "registrations")
    table = VersionedTable(spark, f"{scratch_dir}/upkeep/users")
    early = F.dayofmonth("arrived") < 9
    upkeep.merge_users(table, rows.where(early), rows.where(early))
    upkeep.merge_users(table, rows.where(~early), rows)
    assert same(table.read(), registrations.user_dimension(rows))


def test_sales_are_corrected_and_windows_backfilled(spark, sf0001, scratch_dir):
    inputs = [read_table(spark, sf0001, name) for name in ("cart_adds", "checkouts", "catalog_messages")]
    table = VersionedTable(spark, f"{scratch_dir}/upkeep/sales")
    whole = sales.item_sales(*inputs)
    table.write(whole.withColumn("total_sales", F.col("total_sales").cast("decimal(28,2)")).join(sales.windows_touched_by_late_rows(*inputs[:2]), ["item_id", "window_start"], "left_anti").select(*whole.columns))
    assert table.read().count() < whole.count()
    upkeep.correct_sales(table, *inputs)
    assert same(table.read(), whole)

    counts = VersionedTable(spark, f"{scratch_dir}/upkeep/registrations")
    rows = read_event_table(spark, sf0001, "registrations")
    upkeep.backfill_registrations(counts, rows)
    upkeep.backfill_registrations(counts, rows.where(F.dayofmonth("event_time") == 7))
    assert same(counts.read().drop("generated_at"), registrations.registration_counts(rows).drop("generated_at"))


def test_published_events_land_again(spark, sf0001, scratch_dir):
    tables = landing.event_tables(spark, sf0001)
    upkeep.publish_events(tables, f"{scratch_dir}/upkeep/topics")
    sent = {topic: spark.read.parquet(f"{scratch_dir}/upkeep/topics/{topic}") for topic in tables}
    lost = spark.read.parquet(f"{scratch_dir}/upkeep/topics/unencodable")
    assert sum(df.count() for df in tables.values()) == sum(df.count() for df in sent.values()) + lost.count() and lost.count() > 0
    wire = reduce(lambda a, b: a.unionByName(b), sent.values()).withColumnsRenamed({"msg_partition": "partition", "msg_offset": "offset"})
    wire = wire.withColumns({"timestamp": F.current_timestamp(), "timestampType": F.lit(0)})
    landed = landing.land_events(wire, "add_to_cart").select("item_id", "user_id", "cart_id")
    assert same(landed, tables["add_to_cart"].where("item_id is not null").select(*landed.columns))
