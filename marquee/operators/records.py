"""Numbering the records of an ordered text export in parallel.

A line starting with the header prefix opens a record; a line belongs to the
record whose header is the last one at or before it, and records are numbered
by the running count of headers (record 0 holds the lines before the first
header).  A running count over the whole file as one window would put every
line in a single task.  Instead lines are cut into fixed ranges of
``line_no`` (blocks): headers are counted per block, a prefix sum over the
small per-block table gives each block's starting number, and a running count
inside each block finishes the job.  Blocks are ranges of the line position,
so they are equally sized whatever the content, and the numbering does not
depend on how the file was split into tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_LINES = 1 << 16


def number_records(
    lines: DataFrame,
    header_prefix: str = "ITEM",
    position: str = "line_no",
    value: str = "value",
    block_lines: int = DEFAULT_BLOCK_LINES,
) -> DataFrame:
    """Add ``is_header`` and ``item_id`` (the record number, a long) to every line.

    The per-block table has one row per ``block_lines`` lines, so the prefix
    sum over it and its join back to the lines stay small: a billion
    lines give about 15,000 rows.
    """
    flagged = lines.withColumn("is_header", F.coalesce(F.col(value).startswith(header_prefix), F.lit(False))).withColumn(
        "_block", F.floor(F.col(position) / block_lines)
    )
    per_block = flagged.groupBy("_block").agg(F.sum(F.col("is_header").cast("long")).alias("_headers"))
    before = F.sum("_headers").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_block.select("_block", F.coalesce(before, F.lit(0)).cast("long").alias("_before"))
    running = F.sum(F.col("is_header").cast("long")).over(
        Window.partitionBy("_block").orderBy(position).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        flagged.join(offsets, "_block")
        .withColumn("item_id", F.col("_before") + running)
        .drop("_block", "_before")
    )


def split_key_value(df: DataFrame, value: str = "value", sep: str = "=") -> DataFrame:
    """Split a line at its first ``sep`` into ``key`` and ``attr_value``; lines without it get NULLs.

    Nothing is trimmed or case-folded, and the value keeps any later ``sep``.
    """
    pos = F.instr(F.col(value), sep)
    return df.withColumn("key", F.when(pos > 0, F.substring_index(F.col(value), sep, 1))).withColumn(
        "attr_value", F.when(pos > 0, F.expr(f"substr({value}, instr({value}, '{sep}') + 1)"))
    )
