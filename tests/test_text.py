"""Numbering the lines of a raw text export in parallel, across many small splits."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marquee.plans import catalog
from marquee.sources.text import read_lines
from tests.compare import rows_of_spark


@pytest.fixture()
def small_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_line_numbers_match_file_order(spark, sf0001, scratch_dir, small_splits):
    dump = spark.read.parquet(f"{sf0001}/catalog_dump.parquet").orderBy("line_no").toPandas()
    path = os.path.join(scratch_dir, "export.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(dump.value) + "\n")
    lines = read_lines(spark, path)
    assert lines.rdd.getNumPartitions() > 5
    got = {r.line_no: r.value for r in lines.collect()}
    assert got == {i + 1: v for i, v in enumerate(dump.value)}
    from_text = catalog.build_catalog_from_text(spark, path)
    from_table = catalog.build_catalog_query(spark, sf0001)
    assert rows_of_spark(from_text) == rows_of_spark(from_table)
    assert from_text.where(F.col("item_id") == "0").count() == from_table.where(F.col("item_id") == "0").count()


def test_refresh_catalog_from_text(spark, sf0001, scratch_dir):
    dump = spark.read.parquet(f"{sf0001}/catalog_dump.parquet").orderBy("line_no").toPandas()
    base = os.path.join(scratch_dir, "refresh")
    os.makedirs(base)
    with open(os.path.join(base, "export.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(dump.value) + "\n")
    catalog.refresh_catalog(spark, f"{base}/export.txt", f"{base}/snapshot", f"{base}/topic", f"{base}/table", f"{base}/ckpt")
    published = spark.read.parquet(f"{base}/topic")
    assert published.count() == catalog.build_catalog_query(spark, sf0001).count()
    assert sorted(published.columns) == ["key", "value"]
    built = catalog.build_catalog_query(spark, sf0001)
    assert rows_of_spark(spark.read.parquet(f"{base}/table").select(*built.columns)) == rows_of_spark(built)
