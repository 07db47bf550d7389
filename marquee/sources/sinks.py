"""Sinks: snapshots, replay-safe micro-batch appends and key-based merges.

Streaming sinks here are idempotent per micro-batch: a batch is written into
its own ``batch_id=<n>`` partition with dynamic partition overwrite, so a batch
that Spark replays after a failure (written, but not yet committed in the
checkpoint) replaces its own earlier output instead of adding a second copy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a Parquet snapshot."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


class BatchWriter:
    """``foreachBatch`` callback appending each micro-batch to a Parquet table exactly once.

    ``transform`` may reshape the batch first; ``side_outputs`` maps further
    table paths to functions of the batch (for example undecodable messages
    to a quarantine table).  With ``path=None`` only the side outputs are
    written.  Streams that share a table need different ``stream`` names: each
    then replaces only its own batches, below a ``stream=<name>`` partition.

    With ``once=(keys, ledger)`` a row is written only by the first batch that
    holds its keys.  The folder ``ledger`` keeps the keys of every batch; the
    last key is an ordered one, such as an offset, which narrows what is read.
    """

    def __init__(
        self,
        path: str | None,
        transform: Callable[[DataFrame], DataFrame] | None = None,
        side_outputs: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
        stream: str | None = None,
        once: tuple[Sequence[str], str] | None = None,
    ) -> None:
        self.stream = stream
        self.once = once
        self.path = path
        self.transform = transform
        self.side_outputs = side_outputs or {}

    def _write(self, df: DataFrame, path: str, batch_id: int) -> None:
        keys = ["batch_id"] if self.stream is None else ["stream", "batch_id"]
        (
            df.withColumns({"stream": F.lit(self.stream)} if self.stream is not None else {})
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*keys)
            .parquet(path)
        )

    def _unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Rows whose keys no earlier batch holds.  A replayed batch does not count as earlier than itself."""
        keys, ledger = self.once
        ids = batch.select(*keys).distinct()
        self._write(ids, ledger, batch_id)
        low, high = batch.agg(F.min(keys[-1]), F.max(keys[-1])).first()
        kept = batch.sparkSession.read.schema(ids.schema.add("batch_id", "long")).parquet(ledger)
        earlier = kept.where((F.col("batch_id") < batch_id) & F.col(keys[-1]).between(low, high))
        return batch.join(earlier.select(*keys), list(keys), "left_anti").select(*batch.columns)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        held = [batch.persist()]
        try:
            if self.once:
                held.append(self._unseen(batch, batch_id).persist())
            rows = held[-1]
            if self.path is not None:
                out = self.transform(rows) if self.transform else rows
                self._write(out, self.path, batch_id)
            for side_path, side in self.side_outputs.items():
                self._write(side(rows), side_path, batch_id)
        finally:
            for df in held:
                df.unpersist()


def merge_into(current: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``current`` on ``keys``: matched rows are replaced, new rows inserted.

    Returns the merged table; the caller writes it as the next snapshot.  Keys
    are compared with null-safe equality, so a NULL key is a key of its own.
    """
    cond = [current[k].eqNullSafe(updates[k]) for k in keys]
    kept = current.join(updates.select(*keys), cond, "left_anti")
    return kept.unionByName(updates.select(*current.columns))
