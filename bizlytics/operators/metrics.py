"""Conditional counts, rates, rule-based scores, buckets, exact percentiles and shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlytics.functions.numbers import percent_rounded


def conditional_counts(df: DataFrame, keys, conditions: dict[str, Column]) -> DataFrame:
    """One count column per named condition (rows where the condition is true)."""
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in conditions.items()]
    return df.groupBy(*keys).agg(*aggs)


def score_points(df: DataFrame, keys, amount: str, rules, default_rate, out: str = "points") -> DataFrame:
    """Sum of ``amount`` times the rate of the first matching rule.

    ``rules`` is a sequence of ``(condition, rate)``; rows matching none use ``default_rate``.
    """
    rate = None
    for cond, r in rules:
        rate = F.when(cond, F.lit(r)) if rate is None else rate.when(cond, F.lit(r))
    rate = F.lit(default_rate) if rate is None else rate.otherwise(F.lit(default_rate))
    return df.groupBy(*keys).agg(F.sum(F.col(amount) * rate).cast("bigint").alias(out))


def bucket_label(c: Column, edges, other: str) -> Column:
    """Label a value by inclusive ``(lo, hi, label)`` ranges; values in no range get ``other``."""
    expr = None
    for lo, hi, label in edges:
        cond = (c >= lo) & (c <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))


def discrete_percentiles(df: DataFrame, keys, value: str, percentiles: dict[str, float],
                         weight: str | None = None, mean_col: str | None = None) -> DataFrame:
    """Exact discrete percentiles per group: the smallest v with at least p of the values <= v.

    The values are first counted per (group, value) with a partial aggregation, so the work per
    group grows with its number of distinct values, not its rows; a running sum over those
    counts then finds each percentile. ``weight`` names a column of row multiplicities.
    Optionally the exact mean is returned as ``mean_col``.
    """
    keys = list(keys)
    w_expr = F.col(weight) if weight else F.lit(1)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.sum(w_expr).alias("_n"))
    part = Window.partitionBy(*keys)
    run = part.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (counts.withColumn("_cum", F.sum("_n").over(run))
                    .withColumn("_tot", F.sum("_n").over(part)))
    aggs = []
    for name, p in percentiles.items():
        # cum / tot >= p, compared on integers: cum * 10000 >= round(p * 10000) * tot
        pk = int(round(p * 10000))
        hit = F.col("_cum") * 10000 >= F.lit(pk) * F.col("_tot")
        aggs.append(F.min(F.when(hit, F.col(value))).alias(name))
    if mean_col:
        aggs.append((F.sum(F.col(value) * F.col("_n")) / F.sum("_n")).cast("double").alias(mean_col))
    return ranked.groupBy(*keys).agg(*aggs)


def share_of_total(df: DataFrame, group_keys, measure: str, out: str = "percentage",
                   scale: int = 2) -> DataFrame:
    """Add each row's percentage of its group's total of ``measure`` (rounded half away from 0).

    Meant for already aggregated rows (one per group and category), so the window over a group
    holds only its categories.
    """
    total = F.sum(measure).over(Window.partitionBy(*group_keys))
    return df.withColumn(out, percent_rounded(F.col(measure), total, scale))


def rate(df: DataFrame, keys, hit: Column, total_name: str = "total", hit_name: str = "hits") -> DataFrame:
    """Hits and totals per group (rows), for rates computed afterwards."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(total_name),
                                 F.count_if(F.coalesce(hit, F.lit(False))).alias(hit_name))


def qualifying_entities(df: DataFrame, key: str, period: Column, counts: dict[str, Column], predicate: Column,
                        out: str = "customers") -> DataFrame:
    """Per period, the number of entities whose conditional counts meet ``predicate``.

    ``counts`` names conditions counted per (period, entity) by one partial aggregation;
    ``predicate`` is written over those names. Returns (period, out) for periods with at least
    one qualifying entity.
    """
    per = conditional_counts(df.withColumn("_period", period), ["_period", key], counts)
    return per.filter(predicate).groupBy("_period").agg(F.count(F.lit(1)).alias(out))


def bucket_stats(df: DataFrame, col: str, edges, other: str, out: str = "bucket") -> DataFrame:
    """Row count and mean of ``col`` per labelled inclusive range (see ``bucket_label``)."""
    return (df.filter(F.col(col).isNotNull())
              .groupBy(bucket_label(F.col(col), edges, other).alias(out))
              .agg(F.count(F.lit(1)).alias("rows"), F.avg(col).cast("double").alias("mean")))


def duration_stats(df: DataFrame, keys, start: str, end: str, open_end, percentiles: dict[str, float]) -> DataFrame:
    """Mean and exact discrete percentiles of whole days from ``start`` to ``end`` per group.

    Rows whose end is null or equals ``open_end`` (still open) are left out.
    """
    closed = (df.filter(F.col(end).isNotNull() & (F.col(end) != F.lit(open_end)))
                .withColumn("_days", F.datediff(F.col(end), F.col(start))))
    return discrete_percentiles(closed, keys, "_days", percentiles, mean_col="mean_days")
