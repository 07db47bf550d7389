"""Landing and encoding of framed Avro messages, checked against a plain Python decoder."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions.avro import decode_frame, encode_frame, encode_record
from marquee.functions.time import event_time
from marquee.plans import landing
from marquee.schemas import EVENT_LAYOUTS

# A sign_in record ("2024-01-01T10:00:00", "sign_in", 300) framed with schema id 1, as the Avro Java library writes it.
SIGN_IN_FRAME = bytes.fromhex("0000000001" "26323032342d30312d30315431303a30303a3030" "0e7369676e5f696e" "d804")


def _read_varint(buf: bytes, pos: int):
    shift, raw = 0, 0
    for i in range(10):
        if pos + i >= len(buf):
            return None, pos
        b = buf[pos + i]
        raw |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            return (raw >> 1) ^ -(raw & 1), pos + i + 1
    return None, pos


def python_decode(value, layout):
    """Reference decoder: the fields of a framed flat record, or None when it cannot be read."""
    if value is None or len(value) < 5:
        return None
    buf, pos, out = bytes(value), 5, {}
    for name, kind in layout:
        n, pos = _read_varint(buf, pos)
        if n is None:
            return None
        if kind == "string":
            if n < 0 or pos + n > len(buf):
                return None
            out[name] = buf[pos:pos + n].decode("utf-8", "replace")
            pos += n
        else:
            if kind == "int" and not -(2**31) <= n < 2**31:
                return None
            out[name] = n
    return out


def test_fixture_vector_decodes(spark):
    df = spark.createDataFrame([(bytearray(SIGN_IN_FRAME),)], "value binary")
    row = decode_frame(df, "value", EVENT_LAYOUTS["sign_in"]).first()
    assert (row.timestamp, row.event_name, row.user_id, row._avro_ok) == ("2024-01-01T10:00:00", "sign_in", 300, True)


def test_fixture_vector_encodes(spark):
    df = spark.createDataFrame([("2024-01-01T10:00:00", "sign_in", 300)], "timestamp string, event_name string, user_id long")
    value = df.select(encode_frame(1, encode_record(EVENT_LAYOUTS["sign_in"])).alias("v")).first().v
    assert bytes(value) == SIGN_IN_FRAME


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-(2**63), max_value=2**63 - 1), min_size=1, max_size=20))
def test_varint_round_trip(spark, numbers):
    layout = (("n", "long"),)
    df = spark.createDataFrame([(n,) for n in numbers], "n long")
    framed = df.select("n", encode_frame(9, encode_record(layout)).alias("value"))
    back = decode_frame(framed.withColumnRenamed("n", "orig"), "value", layout).collect()
    assert all(r.n == r.orig and r._avro_ok for r in back)


TOPIC_QUERIES = {
    "user_registration": landing.land_registrations_query, "sign_in": landing.land_sign_ins_query,
    "sign_out": landing.land_sign_outs_query, "item_view": landing.land_item_views_query,
    "add_to_cart": landing.land_cart_adds_query, "check_out": landing.land_checkouts_query,
}


def _expected(spark, sf, topic):
    wire = spark.read.parquet(f"{sf}/wire_messages.parquet").where(F.col("topic") == topic).collect()
    seen, rows = set(), []
    for m in wire:
        if (m.partition, m.offset) in seen:
            continue
        seen.add((m.partition, m.offset))
        rec = python_decode(m.value, EVENT_LAYOUTS[topic])
        if rec is not None:
            rows.append(tuple(rec[n] for n, _ in EVENT_LAYOUTS[topic]))
    return rows


@pytest.mark.parametrize("topic", list(TOPIC_QUERIES))
def test_land_topic_matches_python_decoder(spark, sf001, topic):
    expected = _expected(spark, sf001, topic)
    schema = ", ".join(f"{n} {'string' if k == 'string' else 'bigint' if k == 'long' else 'int'}" for n, k in EVENT_LAYOUTS[topic])
    want = spark.createDataFrame(expected, schema).withColumn("timestamp", event_time("timestamp"))
    got = TOPIC_QUERIES[topic](spark, sf001)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_all_topics_and_quarantine_cover_every_message(spark, sf001):
    wire = spark.read.parquet(f"{sf001}/wire_messages.parquet")
    unique = wire.dropDuplicates(["topic", "partition", "offset"]).count()
    landed = landing.land_all_topics_query(spark, sf001)
    bad = landing.quarantine_bad_messages_query(spark, sf001)
    assert landed.count() + bad.count() == unique
    for topic, query in TOPIC_QUERIES.items():
        one = query(spark, sf001)
        sub = landed.where(F.col("topic") == topic).select(*one.columns)
        assert sub.exceptAll(one).count() == 0 and one.exceptAll(sub).count() == 0
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"null_value", "short_frame", "undecodable"}
    audit = landing.frame_header_audit_query(spark, sf001)
    totals = audit.agg(F.sum("messages"), F.sum("undecodable")).first()
    assert (totals[0], totals[1]) == (unique, bad.count())


def test_encode_then_land_round_trip(spark, sf001):
    tables = landing.event_tables(spark, sf001)
    encoded = landing.encode_events(tables)
    wire = encoded.select("topic", F.col("msg_partition").alias("partition"), F.col("msg_offset").alias("offset"), "key", "value")
    for topic, df in tables.items():
        layout = EVENT_LAYOUTS[topic]
        complete = df.dropna(subset=[n for n, _ in layout])
        want = complete.select(*[(event_time(n) if n == "timestamp" else F.col(n)).alias(n) for n, _ in layout])
        got = landing.land_events(wire, topic)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    skipped = landing.unencodable_events(tables).count()
    assert encoded.count() + skipped == sum(df.count() for df in tables.values())


def test_short_and_null_values(spark):
    # Message values made up for the test: NULL, 3 bytes, a truncated body and a good frame with trailing bytes.
    rows = [
        ("sign_in", 0, 1, None), ("sign_in", 0, 2, bytearray(b"\x00\x00\x01")),
        ("sign_in", 0, 3, bytearray(SIGN_IN_FRAME[:-1])), ("sign_in", 0, 4, bytearray(SIGN_IN_FRAME + b"\x01\x02")),
        ("sign_in", 0, 4, bytearray(SIGN_IN_FRAME + b"\x01\x02")),
    ]
    wire = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    reasons = {r.offset: (r.reason, r.schema_id, r.value_length) for r in landing.bad_messages(wire).collect()}
    assert reasons == {1: ("null_value", None, None), 2: ("short_frame", None, 3), 3: ("undecodable", 1, len(SIGN_IN_FRAME) - 1)}
    landed = landing.land_events(wire, "sign_in").collect()
    assert len(landed) == 1 and landed[0].user_id == 300 and landed[0].timestamp == dt.datetime(2024, 1, 1, 10)


def test_arrow_and_expression_decoders_agree(spark, sf001):
    from marquee.functions.avro import decode_frames_by_topic
    from marquee.operators.avro_batches import decode_frames_arrow

    wire = spark.read.parquet(f"{sf001}/wire_messages.parquet")
    by_expr = decode_frames_by_topic(wire, "value", "topic", EVENT_LAYOUTS)
    by_arrow = decode_frames_arrow(wire, "value", EVENT_LAYOUTS, topic="topic").select(*by_expr.columns)
    assert by_expr.exceptAll(by_arrow).count() == 0 and by_arrow.exceptAll(by_expr).count() == 0
    odd = spark.createDataFrame(
        # Message values made up for the test: NULL, short, truncated, and one with trailing bytes.
        [("sign_in", None), ("sign_in", bytearray(b"\x00\x01")), ("sign_in", bytearray(SIGN_IN_FRAME[:-1])),
         ("sign_in", bytearray(SIGN_IN_FRAME + b"\xff")), ("other", bytearray(SIGN_IN_FRAME))],
        "topic string, value binary",
    )
    a = decode_frames_by_topic(odd, "value", "topic", EVENT_LAYOUTS)
    b = decode_frames_arrow(odd, "value", EVENT_LAYOUTS, topic="topic").select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_arrow_and_expression_encoders_agree(spark, sf001):
    from marquee.operators.avro_batches import encode_frames_arrow

    for topic, df in landing.event_tables(spark, sf001).items():
        layout = EVENT_LAYOUTS[topic]
        rows = df.dropna(subset=[n for n, _ in layout])
        by_expr = rows.select("msg_offset", "msg_partition", encode_frame(7, encode_record(layout)).alias("value"))
        by_arrow = encode_frames_arrow(rows, layout, 7).select("msg_offset", "msg_partition", "value")
        assert by_expr.exceptAll(by_arrow).count() == 0 and by_arrow.exceptAll(by_expr).count() == 0


def test_arrow_encoder_extremes(spark):
    from marquee.operators.avro_batches import encode_frames_arrow

    layout = (("s", "string"), ("n", "long"))
    # Values made up for the test: empty, multi-byte and long text, extreme longs.
    rows = [("", 0), ("é" * 70, -1), ("x" * 300, 2**63 - 1), ("y", -(2**63)), ("z", 63), ("w", -64), ("v", 64)]
    df = spark.createDataFrame(rows, "s string, n long")
    a = df.select("s", "n", encode_frame(1, encode_record(layout)).alias("value"))
    b = encode_frames_arrow(df, layout, 1).select("s", "n", "value")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
