"""Tables that are merged and overwritten: every change writes a new version, readers take the newest complete one.

A version is a Parquet folder of its own below the table's path.  Spark marks a folder complete as its last step, so
readers never see half a version, a change may read the table that it changes, and a job that stops half-way leaves
the table as it was.  Earlier versions stay for running readers and for audits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.sinks import merge_into


class VersionedTable:
    """A Parquet table at ``path`` in any store that Spark can write.

    One job at a time may write.  ``version`` numbers, where given, make a change repeatable: a stream that passes its
    batch id and runs a batch again after a failure builds the same version from the same earlier one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version:012d}"

    def versions(self, complete: bool = True) -> list[int]:
        """The numbers of the complete versions, or of all that were begun."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        store = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not store.exists(root):
            return []
        folders = [f.getPath() for f in store.listStatus(root) if f.getPath().getName().startswith("version=")]
        done = lambda folder: store.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))
        return sorted(int(f.getName().partition("=")[2]) for f in folders if not complete or done(f))

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest complete version, or the newest one with a smaller number than ``before``; None if there is none."""
        found = [v for v in self.versions() if before is None or v < before]
        return self.spark.read.parquet(self._folder(found[-1])) if found else None

    def write(self, rows: DataFrame, version: int | None = None) -> None:
        """Replace the whole table."""
        if version is None:
            version = max(self.versions(complete=False), default=-1) + 1
        rows.write.mode("overwrite").parquet(self._folder(version))

    def merge(self, updates: DataFrame, keys: Sequence[str], version: int | None = None) -> None:
        """Replace the rows that agree with ``updates`` on all ``keys`` and insert the others; keys of ``updates`` are unique."""
        current = self.read(version)
        self.write(updates if current is None else merge_into(current, updates, keys), version)

    def overwrite(self, rows: DataFrame, by: str, version: int | None = None) -> None:
        """Replace everything between the least and greatest value of column ``by`` in ``rows``, such as backfilled windows."""
        current = self.read(version)
        low, high = rows.selectExpr(f"min({by})", f"max({by})").first()
        if current is not None and low is not None:
            rows = current.where(~current[by].between(low, high) | current[by].isNull()).unionByName(rows.select(*current.columns))
        elif current is not None:
            rows = current
        self.write(rows, version)
