"""Merging and overwriting versioned tables."""

from __future__ import annotations

import os

from marquee.sources.versions import VersionedTable


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_merge_reads_and_writes_the_same_table(spark, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/versions/users")
    assert table.read() is None
    table.merge(spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string"), ["id"])
    table.merge(spark.createDataFrame([("c", 2), ("n", None)], "name string, id int"), ["id"])
    table.merge(spark.createDataFrame([(None, "m")], "id int, name string"), ["id"])
    assert rows(table.read()) == [(1, "a"), (2, "c"), (None, "m")]


def test_a_version_without_its_mark_is_not_read(spark, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/versions/crash")
    table.write(spark.createDataFrame([(1, 5)], "id int, n int"))
    # A job that stops before its last step leaves files without the mark.
    table.write(spark.createDataFrame([(1, 6)], "id int, n int"))
    os.rename(f"{table.path}/version={1:012d}/_SUCCESS", f"{table.path}/version={1:012d}/_temporary")
    assert rows(table.read()) == [(1, 5)]
    table.merge(spark.createDataFrame([(2, 7)], "id int, n int"), ["id"])
    assert rows(table.read()) == [(1, 5), (2, 7)] and table.versions() == [0, 2]


def test_a_repeated_batch_changes_nothing(spark, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/versions/replay")
    for batch_id, n in ((0, 1), (1, 2), (1, 2)):
        known = table.read(before=batch_id)
        total = n + (known.first().n if known else 0)
        table.merge(spark.createDataFrame([(1, total)], "id int, n int"), ["id"], version=batch_id)
    assert rows(table.read()) == [(1, 3)]


def test_backfilled_windows_replace_only_their_span(spark, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/versions/windows")
    table.write(spark.createDataFrame([(h, 1) for h in range(5)] + [(None, 9)], "hour int, n int"))
    table.overwrite(spark.createDataFrame([(2, 1), (7, 3)], "n int, hour int").select("hour", "n"), "hour")
    assert rows(table.read()) == [(0, 1), (1, 2), (3, 7), (4, 1), (None, 9)]
    table.overwrite(table.read().limit(0), "hour")
    assert table.read().count() == 5
