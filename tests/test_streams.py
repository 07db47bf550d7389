"""Streaming jobs: real micro-batch runs compared with the batch replay, restarts and replays."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from marquee.functions.time import event_time
from marquee.plans import catalog, landing, streams
from marquee.sources.sinks import BatchWriter
from marquee.sources.versions import VersionedTable
from marquee.streaming import jobs
from tests.compare import rows_of_spark
from tests.streaming_helpers import stage_batches

REG_SCHEMA = pa.schema([("msg_partition", pa.int32()), ("msg_offset", pa.int64()), ("arrived", pa.timestamp("us", tz="UTC")),
                        ("timestamp", pa.string()), ("user_id", pa.int64())])
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _slot_frames(rows):
    """Group (slot, event text) rows into one frame per consecutive slot, empty slots included."""
    last = max(s for s, _ in rows)
    frames, offset = [], 0
    for slot in range(last + 1):
        texts = [t for s, t in rows if s == slot]
        frames.append(pd.DataFrame({
            "msg_partition": pd.Series([0] * len(texts), dtype="int32"),
            "msg_offset": pd.Series(range(offset, offset + len(texts)), dtype="int64"),
            "arrived": pd.Series([T0 + dt.timedelta(minutes=10 * slot, seconds=1)] * len(texts), dtype="datetime64[us, UTC]"),
            "timestamp": pd.Series(texts, dtype="object"),
            "user_id": pd.Series([1] * len(texts), dtype="int64"),
        }))
        offset += len(texts)
    return frames


# Brackets of one micro-batch each: hourly counts with a one-hour watermark.
LATE_CASE = [(0, "2024-01-01T10:05:00"), (0, "2024-01-01T10:50:00"), (1, "2024-01-01T11:30:00"), (2, "2024-01-01T10:55:00"),
             (3, "2024-01-01T13:10:00"), (4, "2024-01-01T13:20:00"), (5, "2024-01-01T10:10:00"), (6, "2024-01-01T16:00:00")]


def _frame(spark, rows):
    return spark.createDataFrame(pd.concat(_slot_frames(rows))).withColumn("event_time", event_time("timestamp"))


def test_replay_of_late_case(spark):
    got = {r.window_start.hour: r.registrations for r in streams.streamed_registration_counts(_frame(spark, LATE_CASE)).collect()}
    assert got == {10: 3, 11: 1, 13: 2, 16: 1}
    late = streams.late_registrations(_frame(spark, LATE_CASE)).collect()
    assert [(r.event_time.hour, r.event_time.minute, r.watermark.hour, r.watermark.minute) for r in late] == [(10, 10, 12, 10)]


def _random_rows(seed=7, n=60, slots=24):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        slot = rng.randrange(slots)
        lateness = rng.choice([0, 0, 0, 5, 20, 70, 130])
        t = T0 + dt.timedelta(minutes=10 * slot - lateness, seconds=rng.randrange(600))
        rows.append((slot, t.strftime("%Y-%m-%dT%H:%M:%S")))
    rows.append((rng.randrange(slots), "not a time"))
    return rows


def _run_stream(spark, folder, out, ckpt, slide=None, stop_after=None):
    source = jobs.stream_parquet(spark, folder, schema=spark.read.parquet(folder).schema, max_files_per_trigger=1)
    q = jobs.start_append(jobs.registration_counts_stream(source, slide=slide), out, ckpt)
    q.processAllAvailable()
    q.stop()


def _sentinel(n):
    # A far-future row closes every real window; its own window never closes.
    return _slot_frames([(0, "2100-01-01T00:00:00")])[0].assign(msg_offset=pd.Series([n], dtype="int64"))


def test_stream_equals_replay(spark, scratch_dir):
    for slide in (None, "15 minutes"):
        rows = _random_rows()
        base = os.path.join(scratch_dir, f"reg-{slide is not None}")
        frames = _slot_frames(rows)
        stage_batches(f"{base}/in", frames + [_sentinel(1000)], REG_SCHEMA)
        _run_stream(spark, f"{base}/in", f"{base}/out", f"{base}/ckpt", slide=slide)
        got = spark.read.parquet(f"{base}/out").drop("batch_id")
        want = streams.streamed_registration_counts(_frame(spark, rows), slide=slide)
        cols = ["window_start", "window_end", "window_type", "registrations"]
        assert rows_of_spark(got, cols) == rows_of_spark(want, cols)


def test_late_rows_leave_as_second_output(spark, scratch_dir):
    rows = _random_rows(seed=5, n=90) + [(30, "2024-01-01T00:10:00")]
    frames = _slot_frames(rows)
    base = os.path.join(scratch_dir, "late-split")
    for part, first in ((frames[:14], 0), (frames[14:], 14)):
        stage_batches(f"{base}/in", part, REG_SCHEMA, start=first)
        source = jobs.stream_parquet(spark, f"{base}/in", max_files_per_trigger=1)
        query = jobs.start_late_split(source, f"{base}/timely", f"{base}/late", f"{base}/ckpt")
        query.processAllAvailable()
        query.stop()
    late, timely = spark.read.parquet(f"{base}/late"), spark.read.parquet(f"{base}/timely")
    want = streams.late_registrations(_frame(spark, rows))
    assert rows_of_spark(late, want.columns) == rows_of_spark(want) and want.count() > 3
    assert late.count() + timely.count() == len(rows) - 1
    counted = timely.groupBy(F.window(event_time("timestamp"), "1 hour")["start"].alias("window_start")).agg(F.count("*").alias("registrations"))
    assert rows_of_spark(counted) == rows_of_spark(streams.streamed_registration_counts(_frame(spark, rows)), counted.columns)


def test_restart_from_checkpoint(spark, scratch_dir):
    rows = _random_rows(seed=11)
    frames = _slot_frames(rows) + [_sentinel(1000)]
    base = os.path.join(scratch_dir, "restart")
    half = len(frames) // 2
    stage_batches(f"{base}/in", frames[:half], REG_SCHEMA)
    _run_stream(spark, f"{base}/in", f"{base}/out", f"{base}/ckpt")
    stage_batches(f"{base}/in", frames[half:], REG_SCHEMA, start=half)
    _run_stream(spark, f"{base}/in", f"{base}/out", f"{base}/ckpt")
    got = spark.read.parquet(f"{base}/out")
    cols = ["window_start", "registrations"]
    want = streams.streamed_registration_counts(_frame(spark, rows))
    assert rows_of_spark(got, cols) == rows_of_spark(want, cols)


class _CrashOnce(BatchWriter):
    """Writes a batch, then fails before the commit the first time it sees ``crash_batch``."""

    def __init__(self, *args, crash_batch, **kwargs):
        super().__init__(*args, **kwargs)
        self.crash_batch = crash_batch
        self.crashed = False

    def __call__(self, batch, batch_id):
        super().__call__(batch, batch_id)
        if batch_id == self.crash_batch and not self.crashed:
            self.crashed = True
            raise RuntimeError("simulated crash after write")


def test_landing_replay_is_idempotent(spark, sf0001, scratch_dir):
    base = os.path.join(scratch_dir, "land")
    wire = spark.read.parquet(f"{sf0001}/wire_messages.parquet").where(F.col("topic") == "add_to_cart")
    wire.withColumn("day", F.to_date("timestamp")).repartition("day").write.partitionBy("day").parquet(f"{base}/staged")
    days = sorted(os.listdir(f"{base}/staged"))
    days = [d for d in days if d.startswith("day=")]
    schema = wire.schema
    os.makedirs(f"{base}/in")
    writer = _CrashOnce(f"{base}/table", transform=lambda b: landing.land_events(b, "add_to_cart"), crash_batch=2)
    for d in days:
        spark.read.parquet(f"{base}/staged/{d}").write.mode("append").parquet(f"{base}/in")
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/in")
    try:
        q = source.writeStream.option("checkpointLocation", f"{base}/ckpt").foreachBatch(writer).start()
        q.processAllAvailable()
    except Exception:
        pass
    finally:
        q.stop()
    assert writer.crashed
    q = source.writeStream.option("checkpointLocation", f"{base}/ckpt").foreachBatch(writer).start()
    q.processAllAvailable()
    q.stop()
    got = spark.read.parquet(f"{base}/table").drop("batch_id")
    want = landing.land_cart_adds_query(spark, sf0001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_publish_catalog_once(spark, sf0001, scratch_dir):
    base = os.path.join(scratch_dir, "publish")
    catalog.build_catalog_query(spark, sf0001).write.parquet(f"{base}/snapshot")
    for _ in range(2):
        q = jobs.publish_catalog_once(spark, f"{base}/snapshot", f"{base}/topic", f"{base}/ckpt")
        q.awaitTermination()
    published = spark.read.parquet(f"{base}/topic")
    assert published.count() == catalog.build_catalog_query(spark, sf0001).count()


def test_two_input_stream_equals_replay(spark, scratch_dir):
    rng = random.Random(5)
    ins_rows = _random_rows(seed=3, n=40, slots=20)
    # Sign-outs go quiet after slot 8, so their watermark holds back both inputs.
    outs_rows = [(s, t) for s, t in _random_rows(seed=4, n=40, slots=20) if s <= 8]
    last = max(s for s, _ in ins_rows + outs_rows)
    base = os.path.join(scratch_dir, "net")
    for name, rows in (("ins", ins_rows), ("outs", outs_rows)):
        frames = _slot_frames(rows + [(last, "2024-01-01T00:00:00")])[: last + 1]
        frames = [f if i < last else f.iloc[:-1] for i, f in enumerate(frames)]
        stage_batches(f"{base}/{name}", frames + [_sentinel(5000 + rng.randrange(10))], REG_SCHEMA)
    src = [jobs.stream_parquet(spark, f"{base}/{n}", max_files_per_trigger=1) for n in ("ins", "outs")]
    q = jobs.start_append(jobs.net_sessions_stream(*src), f"{base}/out", f"{base}/ckpt")
    q.processAllAvailable()
    q.stop()
    got = spark.read.parquet(f"{base}/out")
    want = streams.streamed_net_sessions(_frame(spark, ins_rows), _frame(spark, outs_rows))
    cols = ["window_start", "net_sessions"]
    assert rows_of_spark(got, cols) == rows_of_spark(want, cols)


CART_SCHEMA = pa.schema([("arrived", pa.timestamp("us", tz="UTC")), ("timestamp", pa.string()), ("item_id", pa.string()),
                         ("cart_id", pa.string())])
CHECKOUT_SCHEMA = pa.schema([("arrived", pa.timestamp("us", tz="UTC")), ("timestamp", pa.string()), ("cart_id", pa.string()),
                             ("user_id", pa.int64()), ("payment_method", pa.string())])


def _batches(rows, columns, n_slots):
    frames = []
    for slot in range(n_slots):
        part = [r[1:] for r in rows if r[0] == slot]
        frame = pd.DataFrame(part, columns=columns[1:])
        frame.insert(0, "arrived", pd.Series([T0 + dt.timedelta(minutes=10 * slot)] * len(part), dtype="datetime64[us, UTC]"))
        frames.append(frame)
    return frames


def test_sales_stream_equals_batch(spark, scratch_dir):
    from marquee.plans import sales

    # Cart and checkout rows made up for the test: (slot, event time, ...), on time, one cart checked out twice.
    carts = [(0, "2024-01-01T10:01:00", "1", "c1"), (0, "2024-01-01T10:40:00", "2", "c2"), (1, "2024-01-01T10:50:00", "2", "c2"),
             (2, "2024-01-01T11:05:00", "3", "c3"), (3, "2024-01-01T09:00:00", "1", "c4"), (3, "2024-01-01T11:20:00", "9", "c5")]
    checkouts = [(1, "2024-01-01T10:02:00", "c1", 1, "Card"), (2, "2024-01-01T11:00:00", "c2", 2, "Cash"),
                 (3, "2024-01-01T11:30:00", "c3", 3, "Card"), (3, "2024-01-01T11:31:00", "c3", 3, "Card"),
                 (3, "2024-01-01T11:25:00", "c4", 4, "Card"), (3, "2024-01-01T11:25:00", "c5", 5, "Card")]
    sentinel_cart = (4, "2100-01-01T00:00:00", "none", "sentinel-cart")
    sentinel_checkout = (4, "2100-01-01T00:00:00", "sentinel-checkout", 0, "Card")
    messages = spark.createDataFrame(
        [(4 * publish + i, bytearray(json.dumps({"item_id": str(i), "ListPrice": price} if price else {"item_id": str(i)}).encode()))
         for publish in range(4) for i, price in ((1, f"$1,29{publish}.00"), (2, "$19.99"), (3, None))],
        "offset long, value binary",
    ).withColumn("timestamp", F.lit(dt.datetime(2024, 1, 1)))
    messages.orderBy("offset").repartitionByRange(4, "offset").write.parquet(f"{scratch_dir}/sales-stream/catalog")
    base = os.path.join(scratch_dir, "sales-stream")
    stage_batches(f"{base}/carts", _batches(carts + [sentinel_cart], ["slot", "timestamp", "item_id", "cart_id"], 5), CART_SCHEMA)
    stage_batches(f"{base}/checkouts", _batches(checkouts + [sentinel_checkout],
                                                ["slot", "timestamp", "cart_id", "user_id", "payment_method"], 5), CHECKOUT_SCHEMA)
    cart_batch = spark.createDataFrame(pd.DataFrame([r[1:] for r in carts], columns=["timestamp", "item_id", "cart_id"]))
    checkout_batch = spark.createDataFrame(pd.DataFrame([r[1:] for r in checkouts], columns=["timestamp", "cart_id", "user_id", "payment_method"]))
    cols = ["item_id", "window_start", "total_sales"]
    join_state = {}
    for gap, batch in ((None, sales.item_sales(cart_batch, checkout_batch, messages)),
                       ("1 hour", sales.item_sales_bounded_gap(cart_batch, checkout_batch, messages))):
        name = "gap" if gap else "nogap"
        src = [jobs.stream_parquet(spark, f"{base}/{n}", max_files_per_trigger=1) for n in ("carts", "checkouts")]
        prices = VersionedTable(spark, f"{base}/prices-{name}")
        catalog = jobs.stream_parquet(spark, f"{base}/catalog", max_files_per_trigger=1)
        jobs.start_prices(catalog, prices, f"{base}/ckpt-prices-{name}", {"availableNow": True}).awaitTermination()
        q = jobs.start_item_sales(jobs.item_pairs_stream(*src, max_gap=gap), prices, f"{base}/out-{name}", f"{base}/ckpt-{name}")
        q.processAllAvailable()
        join_state[name] = sum(
            op["numRowsTotal"] for op in q.lastProgress["stateOperators"] if "Join" in op["operatorName"]
        )
        q.stop()
        got = spark.read.parquet(f"{base}/out-{name}")
        assert rows_of_spark(got, cols) == rows_of_spark(batch, cols)
    # With a bounded gap the watermark evicts matched cart and checkout rows; a key-only join keeps them all.
    assert join_state["gap"] < join_state["nogap"]


def test_land_all_topics_stream(spark, sf0001, scratch_dir):
    base = os.path.join(scratch_dir, "land-all")
    wire = spark.read.parquet(f"{sf0001}/wire_messages.parquet").dropDuplicates(["topic", "partition", "offset"])
    wire.withColumn("day", F.to_date("timestamp")).repartition("day").write.partitionBy("day").parquet(f"{base}/staged")
    source = spark.readStream.schema(wire.schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 3).parquet(
        f"{base}/staged"
    )
    q = jobs.start_landing_all(source, f"{base}/tables", f"{base}/quarantine", f"{base}/ckpt")
    q.processAllAvailable()
    q.stop()
    for topic, table in (("add_to_cart", "ADD_TO_CART"), ("user_registration", "USER_REGISTRATION")):
        got = spark.read.parquet(f"{base}/tables/{table}").drop("batch_id")
        want = landing.land_events(wire, topic)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    expected_bad = landing.bad_messages(wire).count()
    if expected_bad:
        assert spark.read.parquet(f"{base}/quarantine").count() == expected_bad
    else:
        assert not [f for f in os.listdir(f"{base}/quarantine") if f.startswith("batch_id=")]
