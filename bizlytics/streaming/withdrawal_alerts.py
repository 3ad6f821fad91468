"""Alerts for customers who withdraw more than a limit within seven days, as transactions arrive.

Each micro-batch is added up per customer and day, and these sums are kept in files beside the checkpoint. So what has
been read takes disk, not memory, however long the ledger, and a busy customer is at most one row per day. The sums of
seven days then come from the days around those of the batch. Sums don't depend on the order of arrival. So there is
no watermark, and no row is ever too late: a late withdrawal raises the sums of its seven days, and alerts that change are
published again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlytics.operators.parts import parts_for
from bizlytics.streaming.runs import checkpoint_root, publish, read_stream, run_available, stream_source

TABLE = "customer_transactions"
LIMIT = 2000
DAYS = 7
SCHEMA = "customer_id bigint, txn_date date, withdrawn bigint, batch_id bigint"


def changed_alerts(sums: DataFrame, batch_id: int, limit: int = LIMIT, days: int = DAYS) -> DataFrame:
    """Customers and days with a withdrawal on which the withdrawals of the last ``days`` days exceed ``limit``, as far as
    a batch changed them.

    ``sums`` has each batch's withdrawals per customer and day. Amounts are never negative, so an alert only grows.
    """
    new = sums.filter(F.col("batch_id") == batch_id).agg(F.min("txn_date").alias("first"), F.max("txn_date").alias("last")).first()
    near = sums.filter(F.col("txn_date").between(F.date_sub(F.lit(new["first"]), days - 1), F.date_add(F.lit(new["last"]), days - 1)))
    daily = (near.repartition(parts_for(sums), "customer_id").groupBy("customer_id", "txn_date")
                 .agg(F.sum("withdrawn").alias("_day"), F.max(F.col("batch_id") == batch_id).alias("_new")))
    last_days = Window.partitionBy("customer_id").orderBy(F.unix_date("txn_date")).rangeBetween(1 - days, 0)
    return (daily.select("customer_id", "txn_date", F.sum("_day").over(last_days).alias("withdrawn"), F.max("_new").over(last_days).alias("_new"))
                 .filter(F.col("_new") & (F.col("withdrawn") > limit)).drop("_new"))


def run_alerts(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str, pattern: str = f"{TABLE}.parquet",
               files_per_batch: int | None = None, limit: int = LIMIT):
    """Publish the alerts of every transaction file available now, then stop; see ``run_available``."""
    sums_dir = f"{checkpoint_dir}/withdrawn"

    def handle(batch: DataFrame, batch_id: int) -> None:
        publish(batch.groupBy("customer_id", "txn_date").agg(F.sum("txn_amount").cast("bigint").alias("withdrawn")), batch_id, sums_dir)
        sums = batch.sparkSession.read.schema(SCHEMA).parquet(sums_dir).filter(F.col("batch_id") <= batch_id)
        publish(changed_alerts(sums, batch_id, limit), batch_id, output_dir)

    withdrawals = read_stream(spark, TABLE, source_dir, pattern, files_per_batch).filter(F.col("txn_type") == "withdrawal")
    return run_available(withdrawals, checkpoint_dir, output_dir, handle)


def current_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every alert with its latest amount."""
    return (spark.read.schema(SCHEMA).parquet(output_dir)
                 .groupBy("customer_id", "txn_date").agg(F.max_by("withdrawn", "batch_id").alias("withdrawn")))


def withdrawal_alerts(spark: SparkSession, data_dir: str, limit: int = LIMIT) -> DataFrame:
    """Run the alert stream over the transactions in ``data_dir`` to completion, from the start."""
    run = f"{checkpoint_root(spark)}/withdrawal-alerts-{uuid.uuid4().hex}"
    source, pattern = stream_source(spark, data_dir, TABLE)
    run_alerts(spark, source, f"{run}/checkpoint", f"{run}/alerts", pattern, limit=limit)
    return current_alerts(spark, f"{run}/alerts")
