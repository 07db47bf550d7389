"""Deduplication of producer retries and capture copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None, keep: Sequence[str] | None = None
) -> DataFrame:
    """Keep one row per key.

    Without ``order`` any row of a key is kept (retries carry the same
    payload).  With ``order`` the first row by that ordering wins; it is chosen
    with ``min_by`` over a struct, a partial aggregate, so a key repeated many
    times is reduced map-side before the shuffle instead of being sorted.

    ``keep`` names the columns to return, all by default.  Columns chosen
    afterwards still travel through the shuffle inside the struct, so a job
    that needs few of them should name them here.
    """
    kept = list(keep or df.columns)
    if order is None:
        return df.dropDuplicates(list(keys)).select(*kept)
    others = [c for c in kept if c not in keys]
    ordering = F.struct(*order)
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*[F.col(c) for c in others]), ordering).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])
        .select(*kept)
    )
