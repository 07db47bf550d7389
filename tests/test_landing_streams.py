"""Live landing: repeated captures, corrupt messages and a crash between a batch's write and its commit."""

from __future__ import annotations

import pytest

from marquee.sources.sinks import BatchWriter
from marquee.streaming import jobs
from tests.test_landing import SIGN_IN_FRAME

SCHEMA = "topic string, partition int, offset long, value binary"
# A made-up message whose first string claims to be 2**63 - 1 bytes long.
CORRUPT = SIGN_IN_FRAME[:5] + b"\xfe" + b"\xff" * 8 + b"\x01" + b"abc"
BATCHES = [
    [(0, 1, SIGN_IN_FRAME), (0, 2, SIGN_IN_FRAME), (0, 2, SIGN_IN_FRAME)],
    [(0, 2, SIGN_IN_FRAME), (0, 3, CORRUPT), (1, 2, SIGN_IN_FRAME)],
    [(0, 1, SIGN_IN_FRAME), (0, 3, CORRUPT), (0, 4, SIGN_IN_FRAME)],
]


@pytest.mark.parametrize("all_topics", [False, True])
def test_each_offset_lands_once(spark, scratch_dir, monkeypatch, all_topics):
    base = f"{scratch_dir}/landing-{all_topics}"
    write, crashed = BatchWriter.__call__, []

    def crash_once(self, batch, batch_id):
        write(self, batch, batch_id)
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("stopped after writing, before the commit")

    monkeypatch.setattr(BatchWriter, "__call__", crash_once)

    def run() -> None:
        messages = jobs.stream_parquet(spark, f"{base}/topic")
        if all_topics:
            query = jobs.start_landing_all(messages, f"{base}/tables", f"{base}/bad", f"{base}/checkpoint")
        else:
            query = jobs.start_landing(messages, "sign_in", f"{base}/tables/SIGN_IN", f"{base}/bad", f"{base}/checkpoint")
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    for i, rows in enumerate(BATCHES):
        batch = spark.createDataFrame([("sign_in", p, o, bytearray(v)) for p, o, v in rows], SCHEMA)
        batch.coalesce(1).write.mode("append").parquet(f"{base}/topic")
        if i == 1:
            with pytest.raises(Exception, match="before the commit"):
                run()
        run()
    assert crashed
    landed = spark.read.parquet(f"{base}/tables/SIGN_IN")
    assert sorted(r.batch_id for r in landed.collect()) == [0, 0, 1, 2]
    assert [(r.offset, r.reason) for r in spark.read.parquet(f"{base}/bad").collect()] == [(3, "undecodable")]
