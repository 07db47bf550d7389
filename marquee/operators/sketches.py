"""Bounded-memory sketches that Spark has no built-in for.

Heavy hitters use the Misra-Gries summary: each task keeps at most ``k``
counters while it streams its rows, folding every Arrow batch in and, when the
table grows past ``k``, subtracting the (k+1)-th largest count from all
counters (the mergeable form of the algorithm).  A counter underestimates its
item by at most ``n / (k + 1)`` for a task of ``n`` rows, so the summed
summaries of all tasks are within ``N / (k + 1)`` of the truth, with ``N`` the
total row count, which every task reports alongside its counters.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "item string, estimate long, is_total boolean"


def _summarize(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[str, int] = {}
        total = 0
        for batch in batches:
            values = batch["item"]
            total += len(values)
            for item, count in values.value_counts(sort=False).items():
                counters[item] = counters.get(item, 0) + int(count)
            if len(counters) > k:
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {i: c - cut for i, c in counters.items() if c > cut}
        yield pd.DataFrame(
            {
                "item": list(counters) + [None],
                "estimate": list(counters.values()) + [total],
                "is_total": [False] * len(counters) + [True],
            }
        )

    return summarize


def heavy_hitters(df: DataFrame, column: str, report_share: float = 0.0075, k: int = 1000) -> DataFrame:
    """Items whose estimated share of the non-NULL rows is at least ``report_share``.

    With ``k`` counters the estimate is within ``N / (k + 1)`` below the true
    count, so with the defaults every item of at least 1% is reported and none
    under 0.5% is.  Columns: ``item``, ``estimated_rows`` (double).
    """
    summaries = df.where(F.col(column).isNotNull()).select(F.col(column).cast("string").alias("item")).mapInPandas(
        _summarize(k), SUMMARY_SCHEMA
    )
    total = summaries.where("is_total").select(F.sum("estimate")).scalar()
    return (
        summaries.where(~F.col("is_total"))
        .groupBy("item")
        .agg(F.sum("estimate").cast("double").alias("estimated_rows"))
        .where(F.col("estimated_rows") >= total * F.lit(report_share))
    )
