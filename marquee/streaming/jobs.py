"""The live jobs: Structured Streaming versions of landing, publishing and the event-time metrics.

Sources are Kafka topics when the Kafka connector is on the classpath, or
folders of Parquet files with the same columns (``stream_parquet``).  Sinks
are replay-safe ``foreachBatch`` writers (``marquee.sources.sinks``), and every
query keeps its offsets and state in a checkpoint below the shared
``spark.checkpoint.dir`` so it resumes after a restart or a lost executor.
Metric queries run in append mode: a window is written once, when the
watermark passes its end, and rows later than the watermark are dropped (see
``marquee.plans.streams`` for the same rule applied in batch).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.money import MONEY_SUM, price_amount
from marquee.functions.time import event_time, window_bounds
from marquee.operators.catalog_topic import valid_catalog_messages
from marquee.plans.catalog import catalog_messages_of
from marquee.plans.catalog_topic import whole_catalog_rows
from marquee.plans.landing import MESSAGE_ID, bad_messages, land_events
from marquee.schemas import CATALOG_TOPIC
from marquee.session import checkpoint_root
from marquee.sources.sinks import BatchWriter
from marquee.sources.versions import VersionedTable

DELAY = "1 hour"


# ---------------------------------------------------------------- sources


def stream_parquet(spark: SparkSession, path: str, schema=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream new Parquet files of a folder; the schema is taken from the files present when not given."""
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_topic(spark: SparkSession, topics: str, starting: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to Kafka topics (comma-separated), passing connection and security options through."""
    reader = spark.readStream.format("kafka").option("subscribe", topics).option("startingOffsets", starting)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def checkpoint_for(spark: SparkSession, name: str) -> str:
    """Checkpoint folder of a named query below the cluster's shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}"


# ---------------------------------------------------------------- metric streams


def registration_counts_stream(
    registrations: DataFrame, size: str = "1 hour", slide: str | None = None, delay: str = DELAY, as_of=None
) -> DataFrame:
    """Registrations per event-time window from a stream of registration rows, watermarked by ``delay``."""
    window = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    generated = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    return (
        registrations.withColumn("event_time", event_time("timestamp"))
        .withWatermark("event_time", delay)
        .groupBy(window.alias("window"))
        .agg(F.count(F.lit(1)).alias("registrations"))
        .select(
            *window_bounds("window"), F.lit("sliding" if slide else "tumbling").alias("window_type"),
            "registrations", generated.alias("generated_at"),
        )
    )


def start_late_split(
    registrations: DataFrame, timely_path: str, late_path: str, checkpoint: str, delay_seconds: int = 3600, trigger: dict | None = None
) -> StreamingQuery:
    """Part a stream of registrations into rows that still count in their hour and rows that come too late.

    A watermarked count drops late rows without a trace.  Here the same rule is applied first: a row is late if its
    hour ended ``delay_seconds`` or more before the latest event time known when the batch before began.  Late rows go to
    their own table with that ``watermark``; a count that streams ``timely_path`` then has nothing to drop.  Rows without
    an event time are in neither.  A batch that runs again after a failure decides as before.
    """
    hour = 3600 * 1_000_000

    def latest_until(spark: SparkSession, batch_id: int) -> int | None:
        return spark.read.parquet(f"{checkpoint}/latest_times/{batch_id}").first()[0] if batch_id >= 0 else None

    def part(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        timed = batch.withColumn("event_time", event_time("timestamp")).where("event_time is not null")
        known = [timed.agg(F.unix_micros(F.max("event_time"))).first()[0], latest_until(spark, batch_id - 1)]
        latest = max((t for t in known if t is not None), default=None)
        spark.createDataFrame([(latest,)], "latest long").write.mode("overwrite").parquet(f"{checkpoint}/latest_times/{batch_id}")
        before = latest_until(spark, batch_id - 2)
        watermark = F.lit(None if before is None else before - delay_seconds * 1_000_000).cast("long")
        start = F.floor(F.unix_micros("event_time") / hour) * hour
        late = F.coalesce(start + hour <= watermark, F.lit(False))
        dropped = lambda rows: rows.where(late).withColumns({"window_start": F.timestamp_micros(start), "watermark": F.timestamp_micros(watermark)})
        BatchWriter(timely_path, lambda rows: rows.where(~late).drop("event_time"), {late_path: dropped})(timed, batch_id)

    writer = registrations.writeStream.option("checkpointLocation", checkpoint).foreachBatch(part)
    return (writer.trigger(**trigger) if trigger else writer).start()


def net_sessions_stream(sign_ins: DataFrame, sign_outs: DataFrame, delay: str = DELAY) -> DataFrame:
    """Sign-ins minus sign-outs per hour from two watermarked streams; the slower watermark governs."""
    ins = sign_ins.select(event_time("timestamp").alias("event_time"), F.lit(1).alias("delta")).withWatermark("event_time", delay)
    outs = sign_outs.select(event_time("timestamp").alias("event_time"), F.lit(-1).alias("delta")).withWatermark("event_time", delay)
    return (
        ins.unionByName(outs)
        .groupBy(F.window("event_time", "1 hour").alias("window"))
        .agg(F.sum("delta").cast("long").alias("net_sessions"))
        .select(*window_bounds("window"), "net_sessions")
    )


def item_pairs_stream(carts: DataFrame, checkouts: DataFrame, max_gap: str | None = None, delay: str = DELAY) -> DataFrame:
    """Number of sales per item and checkout hour, from two streams watermarked on event time.

    With ``max_gap``, a checkout matches the cart rows of its cart that are at most that much older, and the join
    forgets rows once the watermark is past that.  Without it, every cart row is kept for ever.
    """
    cart_rows = carts.select("cart_id", "item_id", event_time("timestamp").alias("cart_time")).where("item_id is not null").withWatermark("cart_time", delay)
    checkout_rows = checkouts.select(F.col("cart_id").alias("sold_cart"), event_time("timestamp").alias("checkout_time")).withWatermark("checkout_time", delay)
    in_time = f" and checkout_time >= cart_time and checkout_time <= cart_time + interval {max_gap}" if max_gap else ""
    sold = cart_rows.join(checkout_rows, F.expr("cart_id = sold_cart" + in_time))
    return sold.groupBy("item_id", F.window("checkout_time", "1 hour").alias("window")).agg(F.count("*").alias("pairs")).select(
        "item_id", *window_bounds("window"), "pairs"
    )


def start_prices(catalog_messages: DataFrame, prices: VersionedTable, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a table of current list prices from the catalog topic: ``item_id, list_price, amount, offset``.

    Of an item's messages the one with the highest offset holds, however often and in whatever batch it is published.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = valid_catalog_messages(batch).groupBy("item_id").agg(F.max_by("ListPrice", "offset").alias("list_price"), F.max("offset").alias("offset"))
        new = latest.select("item_id", "list_price", price_amount("list_price").alias("amount"), "offset")
        known = prices.read(before=batch_id)
        if known is not None:
            new = new.join(known.select("item_id", F.col("offset").alias("known")), "item_id", "left").where("known is null or offset > known").drop("known")
        prices.merge(new, ["item_id"], version=batch_id)

    writer = catalog_messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_item_sales(
    pairs: DataFrame, prices: VersionedTable, table_path: str, checkpoint: str, trigger: dict | None = None, aggregated: bool = False
) -> StreamingQuery:
    """Append hourly revenue per item when its window closes, at the price in force then.

    ``pairs`` is the stream of ``item_pairs_stream``.  Its counts meet the price table once, so repeated publishes do
    not multiply revenue.  Items that the catalog never described drop out.  ``aggregated`` writes the rows of the
    aggregated sales table, which have the time they were made instead of their window.
    """

    def priced(batch: DataFrame) -> DataFrame:
        known = prices.read()
        if known is None:
            known = batch.sparkSession.createDataFrame([], "item_id string, amount decimal(18,2)")
        sales = batch.join(known.select("item_id", "amount"), "item_id").withColumn("total_sales", (F.col("amount") * F.col("pairs")).cast(MONEY_SUM))
        if aggregated:
            return sales.select("item_id", F.col("total_sales").alias("purchase_amount"), F.current_timestamp().alias("generated_at"))
        return sales.select("item_id", "window_start", "window_end", "total_sales")

    writer = pairs.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(BatchWriter(table_path, transform=priced))
    return (writer.trigger(**trigger) if trigger else writer).start()


# ---------------------------------------------------------------- starting queries


def start_append(
    df: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None, query_name: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table through the replay-safe batch writer.

    Several streams may append to one table: each is told apart by its checkpoint.
    """
    sink = BatchWriter(table_path, stream=hashlib.sha256(checkpoint.encode()).hexdigest()[:16])
    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(sink)
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def start_landing(
    messages: DataFrame, topic: str, table_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Land one topic's message stream: decodable rows to the table, the rest to the quarantine table.

    Both writes of a micro-batch are keyed by its batch id, so a batch Spark
    replays after a crash (written but not committed) replaces its own output.
    A message captured again in a later batch is not landed again.
    """
    writer = BatchWriter(
        table_path,
        transform=lambda batch: land_events(batch, topic),
        side_outputs={quarantine_path: bad_messages},
        once=(MESSAGE_ID, f"{checkpoint}/landed_offsets"),
    )
    own = messages.where(F.col("topic") == topic)
    query = own.writeStream.option("checkpointLocation", checkpoint).foreachBatch(writer)
    if trigger:
        query = query.trigger(**trigger)
    return query.start()


def write_topic(
    messages: DataFrame,
    topic: str,
    checkpoint: str,
    kafka_options: dict[str, str] | None = None,
    path: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish a stream of ``key``/``value`` messages to a topic: Kafka when options are given, else a Parquet folder."""
    writer = messages.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if kafka_options is not None:
        writer = writer.format("kafka").option("topic", topic)
        for k, v in kafka_options.items():
            writer = writer.option(k, v)
        return writer.start()
    if path is None:
        raise ValueError("a Parquet topic folder is needed when no Kafka options are given")
    return writer.format("parquet").option("path", path).start()


def start_landing_all(
    messages: DataFrame, table_root: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Land all six topics from one subscription: each topic to its own table below ``table_root``.

    Every micro-batch is decoded once for all topics; each topic's rows and
    the undecodable messages are written keyed by the batch id, so a replayed
    batch replaces its own output in every table.  A message captured again in
    a later batch is not landed again.
    """
    from marquee.schemas import EVENT_LAYOUTS, LANDING_TABLES

    def topic_rows(topic: str):
        def rows(batch: DataFrame) -> DataFrame:
            return land_events(batch.where(F.col("topic") == topic), topic)

        return rows

    outputs = {f"{table_root}/{LANDING_TABLES[t]}": topic_rows(t) for t in EVENT_LAYOUTS}
    outputs[quarantine_path] = bad_messages
    writer = BatchWriter(None, side_outputs=outputs, once=(MESSAGE_ID, f"{checkpoint}/landed_offsets"))
    query = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(writer)
    if trigger:
        query = query.trigger(**trigger)
    return query.start()


def publish_catalog_once(
    spark: SparkSession, snapshot_path: str, topic_path: str, checkpoint: str, kafka_options: dict[str, str] | None = None
) -> StreamingQuery:
    """Publish the catalog snapshot's rows as keyed JSON to the catalog topic, then stop.

    The snapshot folder is read as a file stream with ``availableNow``, so the
    checkpoint remembers which snapshot files were published and a rerun
    publishes only files written since.  With ``kafka_options`` the messages go
    to Kafka; otherwise to a Parquet folder standing for the topic.
    """
    messages = catalog_messages_of(stream_parquet(spark, snapshot_path))
    return write_topic(
        messages, CATALOG_TOPIC, checkpoint, kafka_options, path=topic_path, trigger={"availableNow": True}
    )


def load_catalog_once(spark: SparkSession, topic_path: str, table_path: str, checkpoint: str) -> StreamingQuery:
    """Append the catalog topic's new messages to the catalog table with all attributes, then stop."""
    rows = whole_catalog_rows(stream_parquet(spark, topic_path))
    return start_append(rows, table_path, checkpoint, trigger={"availableNow": True})
