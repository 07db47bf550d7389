"""Batch readers for the shop's Parquet tables.

Tables are read by name from a folder that holds one ``<name>.parquet`` per
table.  Readers return lazy DataFrames: column pruning and filters chosen later
by a job reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.time import event_time

EVENT_TABLE_NAMES: tuple[str, ...] = (
    "registrations", "sign_ins", "sign_outs", "item_views", "cart_adds", "checkouts",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_event_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An event table with its parsed UTC ``event_time`` added."""
    return read_table(spark, data_dir, name).withColumn("event_time", event_time("timestamp"))


def with_event_time(df: DataFrame, text: str = "timestamp") -> DataFrame:
    return df.withColumn("event_time", event_time(F.col(text)))
