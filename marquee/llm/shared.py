"""Steps that several corpus operators share: lineage cuts and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store a result in the shared checkpoint folder and go on from there.

    The folder is the one that ``spark.checkpoint.dir`` names.  Only where none is set, one below the
    session's warehouse is used.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        named = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(named or f"{df.sparkSession.conf.get('spark.sql.warehouse.dir')}/checkpoints")
    return df.checkpoint()


def in_small_batches(docs: DataFrame) -> DataFrame:
    """Let Spark hand texts to Python at most 500 at a time, since some are very long.

    Changes ``spark.sql.execution.arrow.maxRecordsPerBatch`` of the session where it is larger.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(docs.sparkSession.conf.get(name)) <= 500:
        docs.sparkSession.conf.set(name, "500")
    return docs


def column_blocks(spark: SparkSession) -> int:
    """Into how many blocks hashed features are dealt: twice as many as a shuffle has partitions."""
    return max(1, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected edges ``(a, b)``: ``(node, component)``, the smallest node of each.

    Alternates large-star and small-star steps, which need a number of passes that grows with the logarithm of
    the number of nodes.  Nodes that are their own component may be left out of the result.
    """
    edges = cut_lineage(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = cut_lineage(small.unionByName(least.withColumnRenamed("least", "b")).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
