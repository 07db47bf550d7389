"""Landing jobs: framed Avro event messages to typed warehouse rows, quarantines and audits.

Every wire message is identified by (topic, partition, offset); the same
message captured twice is landed once.  Bodies are decoded on Arrow batches
(``marquee.operators.avro_batches``), all topics in one pass; the column
expression decoder in ``marquee.functions.avro`` gives the same rows and
serves where Python workers are not wanted.  The value's first 5 bytes are the frame
header and are not checked; the body is decoded with the topic's flat Avro
layout, trailing bytes ignored.  A NULL value, a value under 5 bytes or a body
that runs out of bytes is quarantined instead of landed.  The event time text
becomes a UTC timestamp (NULL when invalid); other fields stay as decoded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.avro import HEADER_BYTES, frame_magic, frame_schema_id
from marquee.operators.avro_batches import decode_frames_arrow, encode_frames_arrow
from marquee.functions.time import event_time
from marquee.schemas import EVENT_LAYOUTS, EVENT_SCHEMA_IDS, EVENT_TABLES, all_event_fields
from marquee.session import use_utc
from marquee.sources.tables import read_table

MESSAGE_ID = ["topic", "partition", "offset"]


def _wire(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "wire_messages")


def unique_messages(wire: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Rows sharing those three are captured copies of one message, equal in every
    column, so a plain ``distinct`` removes them: it hashes whole rows with a
    map-side partial aggregation, where keeping "any row per key" would need a
    sort-based aggregate over the binary payloads.
    """
    return wire.distinct()


def decoded_topic(wire: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic with their decoded fields and ``_avro_ok`` (decodable or not)."""
    return decode_frames_arrow(wire.where(F.col("topic") == topic), "value", {topic: EVENT_LAYOUTS[topic]})


def land_events(wire: DataFrame, topic: str) -> DataFrame:
    """Typed rows of one topic's decodable messages, fields in wire order, ``timestamp`` as UTC time.

    ``wire`` may be a batch or a streaming DataFrame of messages; a batch is
    first reduced to one row per message.
    """
    messages = wire if wire.isStreaming else unique_messages(wire.where(F.col("topic") == topic))
    decoded = decoded_topic(messages, topic).where(F.col("_avro_ok"))
    return decoded.select(
        *[
            (event_time(F.col(name)) if name == "timestamp" else F.col(name)).alias(name)
            for name, _ in EVENT_LAYOUTS[topic]
        ]
    )


def decoded_all_topics(wire: DataFrame) -> DataFrame:
    """Every message with the union of the six layouts' fields decoded by its own topic, in one pass."""
    messages = wire if wire.isStreaming else unique_messages(wire)
    return decode_frames_arrow(messages, "value", EVENT_LAYOUTS, topic="topic")


def land_all_topics(wire: DataFrame) -> DataFrame:
    """Decodable messages of all six topics in one table: ``topic`` then the union of their fields.

    One scan, one deduplicating shuffle and one decode per message serve all
    topics; the per-topic layout is picked per row.
    """
    decoded = decoded_all_topics(wire.where(F.col("topic").isin(*EVENT_LAYOUTS))).where(F.col("_avro_ok"))
    return decoded.select(
        "topic",
        *[(event_time(F.col(n)) if n == "timestamp" else F.col(n)).alias(n) for n, _ in all_event_fields()],
    )


def bad_messages(wire: DataFrame) -> DataFrame:
    """Messages landing cannot decode: ``null_value``, ``short_frame`` or ``undecodable``.

    Columns: topic, partition, offset, reason, schema_id (NULL under 5 bytes),
    value_length (NULL for a NULL value).  Works on batch and streaming input.
    """
    decoded = decoded_all_topics(wire.where(F.col("topic").isin(*EVENT_LAYOUTS)))
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(F.length("value") < HEADER_BYTES, "short_frame")
        .when(~F.col("_avro_ok"), "undecodable")
    )
    return decoded.select(
        "topic", "partition", "offset", reason.alias("reason"),
        frame_schema_id("value").alias("schema_id"), F.length("value").cast("int").alias("value_length"),
    ).where(F.col("reason").isNotNull())


def frame_header_audit(wire: DataFrame) -> DataFrame:
    """Messages per topic, magic byte and schema id, with how many cannot be decoded with the topic's layout."""
    decoded = decoded_all_topics(wire.where(F.col("topic").isin(*EVENT_LAYOUTS)))
    return (
        decoded.select(
            "topic", frame_magic("value").alias("magic_byte"), frame_schema_id("value").alias("schema_id"), "_avro_ok"
        )
        .groupBy("topic", "magic_byte", "schema_id")
        .agg(F.count(F.lit(1)).alias("messages"), F.count(F.when(~F.col("_avro_ok"), 1)).alias("undecodable"))
    )


def encode_events(tables: dict[str, DataFrame]) -> DataFrame:
    """Typed event rows back to framed Avro messages, keyed by their ``msg_key``.

    ``tables`` maps topic names to event tables.  Rows with a NULL record field
    cannot be encoded and are left out (see ``unencodable_events``).  Bodies
    are written on Arrow batches (``marquee.operators.avro_batches``); the
    column-expression encoder gives the same bytes.
    """
    parts = []
    for topic, df in tables.items():
        layout = EVENT_LAYOUTS[topic]
        complete = reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n, _ in layout])
        rows = df.where(complete).select("msg_partition", "msg_offset", "msg_key", *[n for n, _ in layout])
        parts.append(
            encode_frames_arrow(rows, layout, EVENT_SCHEMA_IDS[topic]).select(
                F.lit(topic).alias("topic"), "msg_partition", "msg_offset",
                F.encode(F.col("msg_key"), "UTF-8").alias("key"), "value",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def unencodable_events(tables: dict[str, DataFrame]) -> DataFrame:
    """Event rows that cannot be encoded, with the first NULL field named."""
    parts = []
    for topic, df in tables.items():
        layout = EVENT_LAYOUTS[topic]
        first_null = F.coalesce(*[F.when(F.col(n).isNull(), F.lit(n)) for n, _ in layout])
        parts.append(
            df.select(F.lit(topic).alias("topic"), "msg_partition", "msg_offset", first_null.alias("null_field")).where(
                F.col("null_field").isNotNull()
            )
        )
    return reduce(DataFrame.unionByName, parts)


def event_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return {topic: read_table(spark, data_dir, table) for topic, table in EVENT_TABLES.items()}


# ---------------------------------------------------------------- queries


def land_registrations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_events(_wire(spark, data_dir), "user_registration")


def land_sign_ins_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_events(_wire(spark, data_dir), "sign_in")


def land_sign_outs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_events(_wire(spark, data_dir), "sign_out")


def land_item_views_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_events(_wire(spark, data_dir), "item_view")


def land_cart_adds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_events(_wire(spark, data_dir), "add_to_cart")


def land_checkouts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_events(_wire(spark, data_dir), "check_out")


def land_all_topics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_all_topics(_wire(spark, data_dir))


def quarantine_bad_messages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return bad_messages(_wire(spark, data_dir))


def frame_header_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return frame_header_audit(_wire(spark, data_dir))


def encode_events_avro_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_events(event_tables(spark, data_dir))
