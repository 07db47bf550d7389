"""Streams that share a table, text that ends in a line break, and corrupt message lengths."""

from __future__ import annotations

import pyarrow as pa

from marquee.functions.money import price_amount
from marquee.functions.time import event_time
from marquee.operators.avro_batches import decode_values
from marquee.sources.sinks import BatchWriter


def test_streams_on_one_table_keep_each_others_rows(spark, scratch_dir):
    path = f"{scratch_dir}/shared"
    one, two = BatchWriter(path, stream="one"), BatchWriter(path, stream="two")
    one(spark.range(3), 0)
    two(spark.range(10, 12), 0)
    one(spark.range(5), 0)  # a replayed batch replaces only its own output
    rows = spark.read.parquet(path)
    assert sorted(r.id for r in rows.collect()) == [0, 1, 2, 3, 4, 10, 11]


def test_text_ending_in_a_line_break_is_no_time_and_no_price(spark):
    df = spark.createDataFrame([("2025-03-03T10:00:00\n", "$5.00\n"), ("2025-03-03T10:00:00", "$5.00")], "t string, p string")
    got = df.select(event_time("t"), price_amount("p")).collect()
    assert [v is None for row in got for v in row] == [True, True, False, False]


def test_largest_possible_length_is_undecodable():
    # A made-up message: header, then a string length of 2**63 - 1 as a zigzag varint.
    corrupt = b"\0\0\0\0\1" + b"\xfe" + b"\xff" * 8 + b"\1" + b"abc"
    fields, ok = decode_values(pa.array([corrupt]), [("name", "string")])
    assert not ok[0] and fields[0][0].as_py() is None
