"""Staging helpers for finite stream tests: one Parquet file per micro-batch, in order."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq


def stage_batches(folder: str, batches: list[pd.DataFrame], schema: pa.Schema, start: int = 0) -> None:
    """Write each batch as its own file with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, frame in enumerate(batches, start=start):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(pa.Table.from_pandas(frame, schema=schema, preserve_index=False), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
