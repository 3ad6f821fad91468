"""Intervals that overlap: how many hold at a time, without comparing intervals with each other.

Every interval adds one where it starts and takes one away where it ends; a running sum over these changes is
the number that hold. Changes are first added up per moment, so repeated intervals cost nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _running(w):
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def merged_spans(df: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Inclusive date spans of each key, overlapping and adjoining ones merged: keys, first_day, last_day.

    Days are numbers, counted from 1970-01-01. Spans that end before they start cover no day.
    """
    spans = (df.select(*keys, F.unix_date(start).alias("first_day"), F.unix_date(end).alias("last_day"))
               .filter(F.col("last_day") >= F.col("first_day"))
               .groupBy(*keys, "first_day").agg(F.max("last_day").alias("last_day")))
    w = Window.partitionBy(*keys).orderBy("first_day")
    covered = F.max("last_day").over(w.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first_day") > covered + 1, F.lit(True)).cast("int")
    return (spans.withColumn("_apart", apart).withColumn("_span", F.sum("_apart").over(_running(w)))
                 .groupBy(*keys, "_span").agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")).drop("_span"))


def coverage(df: DataFrame, key: str, items: list[str], start: str, end: str) -> DataFrame:
    """Each key's time from its first to its last covered day, cut where the number of different items that cover a
    day changes: key, from_date, to_date, covering."""
    spans = merged_spans(df, [key, *items], start, end)
    changes = F.explode(F.array(F.struct(F.col("first_day").alias("day"), F.lit(1).alias("change")),
                                F.struct((F.col("last_day") + 1).alias("day"), F.lit(-1).alias("change")))).alias("_c")
    days = (spans.select(key, changes).groupBy(key, F.col("_c.day").alias("_day")).agg(F.sum("_c.change").alias("_change"))
                 .filter(F.col("_change") != 0))
    w = Window.partitionBy(key).orderBy("_day")
    periods = days.withColumn("covering", F.sum("_change").over(_running(w))).withColumn("_next", F.lead("_day").over(w))
    return periods.filter(F.col("_next").isNotNull()).select(
        key, F.date_from_unix_date("_day").alias("from_date"), F.date_from_unix_date(F.col("_next") - 1).alias("to_date"), "covering")


def peak_load(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """The most intervals [start, end) that hold at once, per key and, with a null key, for all keys together:
    key, intervals, peak, peak_start (the first moment with that many).

    The running sum is taken within each hour. Of an hour only its highest load and its total change are kept, and
    the sum of all hours before is added to the highest load. So even all keys together, or one key with most of the
    rows, are worked on by many tasks.
    """
    ends = F.explode(F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("change"), F.lit(1).alias("starts")),
                             F.struct(F.col(end).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("starts")))).alias("_e")
    # A real key and "all keys" (null) are kept apart by _all, which lets both share one plan.
    moments = (df.select(key, ends).select(F.explode(F.array(F.lit(False), F.lit(True))).alias("_all"), key, "_e")
                 .groupBy("_all", F.when(~F.col("_all"), F.col(key)).alias(key), F.col("_e.at").alias("_at"))
                 .agg(F.sum("_e.change").alias("_change"), F.sum("_e.starts").alias("_starts"))
                 .withColumn("_hour", F.unix_date(F.to_date("_at")) * 24 + F.hour("_at")))
    within = F.sum("_change").over(_running(Window.partitionBy("_all", key, "_hour").orderBy("_at")))
    hours = (moments.withColumn("_within", within).groupBy("_all", key, "_hour")
                    .agg(F.sum("_change").alias("_change"), F.sum("_starts").alias("_starts"),
                         F.min(F.struct((-F.col("_within")).alias("load"), F.col("_at").alias("at"))).alias("_p")))
    earlier = Window.partitionBy("_all", key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    least = F.min(F.struct((F.col("_p.load") - F.col("_before")).alias("load"), F.col("_p.at").alias("at")))
    return (hours.withColumn("_before", F.coalesce(F.sum("_change").over(earlier), F.lit(0))).filter(F.col("_hour").isNotNull())
                 .groupBy("_all", key).agg(F.sum("_starts").alias("intervals"), least.alias("_p"))
                 .select(key, "intervals", (-F.col("_p.load")).alias("peak"), F.col("_p.at").alias("peak_start")))
