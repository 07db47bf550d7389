"""Column functions: JSON decoding and encoding, frame stripping, prices."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.functions import decode_json, display_price, price_amount, strip_frame
from marquee.plans.catalog import catalog_messages_of


def test_json_decode_and_encode(spark):
    # JSON values made up for the test, one of them broken on purpose.
    df = spark.createDataFrame([('{"a":5}',), ('{"A":"x"}',), ("{bad",)], "v string")
    got = [r.s.a if r.s is not None else None for r in df.select(decode_json("v", "a string").alias("s")).collect()]
    assert got == ["5", None, None]
    row = spark.createDataFrame([("x", None)], "item_id string, b string")
    assert catalog_messages_of(row).first().value == '{"item_id":"x"}'


def test_strip_frame(spark):
    df = spark.createDataFrame([(bytearray(b"\x00\x00\x00\x00\x01body"),), (bytearray(b"\x00\x01"),)], "v binary")
    assert [bytes(r.b) for r in df.select(strip_frame("v").alias("b")).collect()] == [b"body", b""]


def test_prices(spark):
    rows = ["129900USD$1,299.00", "$19.99", "19.99", "£9.99", "$5.00,$6.00", "", None, "$$5", "$1.5", "$1.505"]
    df = spark.createDataFrame([(r,) for r in rows], "p string").select(
        "p", display_price("p").alias("shown"), price_amount(display_price("p")).alias("amount")
    )
    got = [(r.shown, None if r.amount is None else str(r.amount)) for r in df.collect()]
    assert got == [
        ("$1,299.00", "1299.00"), ("$19.99", "19.99"), ("19.99", "19.99"), ("£9.99", None), ("$5.00,$6.00", None),
        ("", None), (None, None), ("$$5", None), ("$1.5", "1.50"), ("$1.505", None),
    ]
    assert df.where(F.col("amount") < 0).count() == 0
