"""Gaps in integer domains such as week numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing_values(df: DataFrame, col: str, lo: int, hi: int, out: str | None = None) -> DataFrame:
    """Integers in ``lo..hi`` that never occur in ``col`` (nulls in ``col`` are ignored)."""
    out = out or col
    seen = df.select(F.col(col).cast("bigint").alias("id")).filter(F.col("id").isNotNull()).distinct()
    domain = df.sparkSession.range(lo, hi + 1)
    return domain.join(seen, "id", "left_anti").select(F.col("id").cast("int").alias(out))


def month_calendar(df: DataFrame, date: str) -> DataFrame:
    """Every month from the earliest to the latest ``date``, none skipped, as month_start."""
    month = F.trunc(F.col(date), "month")
    bounds = df.agg(F.min(month).alias("_a"), F.max(month).alias("_b"))
    return bounds.select(F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
