"""Samples of bounded size for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _bound(share: float) -> int:
    """The value that a 64-bit hash stays at or below with probability ``share``."""
    return max(-2 ** 63, min(2 ** 63 - 1, int(share * 2 ** 64) - 2 ** 63))


def about(df: DataFrame, rows: int, key: str) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if fewer), chosen by a hash of ``key``.

    The choice depends on the key alone, so it is the same in every run and on every
    executor.
    """
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.xxhash64(F.lit("sample"), key) <= _bound(share))


def about_each(df: DataFrame, rows: int, key: str, group: str, least: int) -> DataFrame:
    """As ``about``, but with about ``least`` rows of every ``group`` (all, if fewer), however rare it is."""
    sizes = {r[group]: r["count"] for r in df.groupBy(group).count().collect()}
    if not sizes:
        return df
    part = rows / sum(sizes.values())
    shares = F.create_map(*(F.lit(x) for name, n in sizes.items()
                            for x in (name, _bound(min(1.0, max(part, least / n))))))
    return df.where(F.xxhash64(F.lit("sample"), key) <= shares[F.col(group)])
