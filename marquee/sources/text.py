"""Text files as numbered lines, numbered in parallel.

``spark.read.text`` yields one row per line, but no line number.  Each split
of a file is identified by its path and block start; within a task
``monotonically_increasing_id`` counts rows consecutively, so a line's offset
inside its split is its id minus the split's smallest id.  Counting lines per
split gives a small table (one row per split) whose prefix sum, broadcast
back, turns those offsets into 1-based line numbers over the whole input, in
path order.  No step sorts or gathers the lines themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, value)`` for every line of the text file(s) at ``path``."""
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    splits = lines.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.select("_file", "_block", "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    return lines.join(F.broadcast(offsets), ["_file", "_block"]).select(
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("long").alias("line_no"), "value"
    )
