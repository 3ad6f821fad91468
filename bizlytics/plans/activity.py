"""Distinct active customers for any range of days, from stored daily sketches.

A sketch has a fixed size, however many customers it saw, and sketches can be merged. The ledger is read once: every load
adds one sketch for each day it has rows of, also for days that were seen before. Ranges are then answered from the sketches alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlytics.sources.tables import read_table
from bizlytics.streaming.runs import checkpoint_root

#: Binary logarithm of a sketch's registers: 16 KB at most, with a standard error of 0.8 %.
SKETCH_SIZE = 14


def sketch_days(transactions: DataFrame) -> DataFrame:
    """A sketch of the customers of each day with rows: txn_date, customers."""
    return transactions.groupBy("txn_date").agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("customers"))


def add_activity(transactions: DataFrame, folder: str) -> None:
    """Write a sketch of the customers of each day; earlier loads in the folder stay as they are."""
    sketch_days(transactions).write.mode("append").parquet(folder)


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """One sketch per day with rows: txn_date, customers."""
    loads = spark.read.schema("txn_date date, customers binary").parquet(folder)
    return loads.groupBy("txn_date").agg(F.hll_union_agg("customers").alias("customers"))


def active_between(spark: SparkSession, folder: str, first, last) -> DataFrame:
    """Estimated number of different customers active from day ``first`` to day ``last``."""
    days = daily_activity(spark, folder).filter(F.col("txn_date").between(F.lit(first), F.lit(last)))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).cast("bigint").alias("customers"))


def monthly_ranges(days: DataFrame) -> DataFrame:
    """Estimated customers of every range of whole months: from_month, to_month, customers.

    Each month's sketch goes to all ranges' first months up to it, and a running union then adds one month after the other.
    The work depends on the number of months only.
    """
    months = days.groupBy(F.trunc("txn_date", "month").alias("to_month")).agg(F.hll_union_agg("customers").alias("_month"))
    known = months.agg(F.collect_set("to_month")).scalar()
    starts = months.select("to_month", "_month", F.explode(known).alias("from_month")).filter("from_month <= to_month")
    so_far = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (starts.withColumn("_all", F.hll_union_agg("_month").over(so_far))
                  .select("from_month", "to_month", F.hll_sketch_estimate("_all").cast("bigint").alias("customers")))


def active_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the ledger in the session's checkpoint folder and answer all ranges of whole months."""
    folder = f"{checkpoint_root(spark)}/active-days-{uuid.uuid4().hex}"
    add_activity(read_table(spark, data_dir, "customer_transactions"), folder)
    return monthly_ranges(daily_activity(spark, folder))
