"""Live account balances maintained by Structured Streaming.

Transactions are read as a file stream. Each micro-batch updates a per-customer running sum kept
in the streaming state store (a sum does not depend on arrival order, so no watermark is needed
and no row is ever dropped as late). Progress - which files were read and the state - lives in
the checkpoint, so a stopped query restarts where it left off without losing or double counting
rows.

Each micro-batch publishes only the customers it changed, in update mode, as its own folder
``batch_id=<n>`` under the output path; a batch replayed after a failure overwrites its own
folder, so publishing is idempotent. The current balance of a customer is the value from the
newest batch that touched it (``current_balances``). ``compact_balances`` writes a snapshot of
the current balances, so that later reads scan the snapshot and newer batches only.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.operators.ledger import signed_amount
from bizlytics.streaming.runs import checkpoint_root, read_stream, run_available, stream_source

TABLE = "customer_transactions"


def balance_stream(spark: SparkSession, source_dir: str, pattern: str = f"{TABLE}.parquet",
                   files_per_batch: int | None = None) -> DataFrame:
    """Streaming DataFrame of customer_id and balance, updated as transaction files arrive."""
    txns = read_stream(spark, TABLE, source_dir, pattern, files_per_batch)
    return txns.groupBy("customer_id").agg(F.sum(signed_amount()).cast("bigint").alias("balance"))


def run_live_balance(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                     pattern: str = f"{TABLE}.parquet", files_per_batch: int | None = None):
    """Process every transaction file available now, then stop; returns the finished query.

    Calling it again with the same checkpoint picks up only files that arrived since.
    """
    return run_available(balance_stream(spark, source_dir, pattern, files_per_batch), checkpoint_dir, output_dir)


def _latest_snapshot(spark: SparkSession, snapshot_dir: str | None):
    """(snapshot rows, batch id it covers) of the newest snapshot, or (None, None)."""
    if not snapshot_dir:
        return None, None
    try:
        snaps = spark.read.parquet(snapshot_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None, None
    upto = snaps.agg(F.max("upto")).first()[0]
    return snaps.filter(F.col("upto") == upto).select("customer_id", "balance", "batch_id"), upto


def current_balances(spark: SparkSession, output_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """The latest published balance of every customer.

    With a ``snapshot_dir`` written by ``compact_balances``, the newest snapshot is combined
    with the batches published after it only; older batch folders are pruned from the scan.
    """
    published = spark.read.parquet(output_dir)
    base, upto = _latest_snapshot(spark, snapshot_dir)
    if base is not None:
        published = base.unionByName(published.filter(F.col("batch_id") > upto).select(*base.columns))
    return (published.groupBy("customer_id")
                     .agg(F.max_by("balance", "batch_id").cast("bigint").alias("balance")))


def compact_balances(spark: SparkSession, output_dir: str, snapshot_dir: str) -> int:
    """Write the current balances as a new snapshot covering every published batch.

    The snapshot goes to ``<snapshot_dir>/upto=<batch id>``; nothing is deleted, and an
    existing snapshot for the same batch is an error. Later reads through
    ``current_balances(..., snapshot_dir)`` then scan the snapshot plus newer batches only.
    Returns the batch id the snapshot covers.
    """
    upto = spark.read.parquet(output_dir).agg(F.max("batch_id")).first()[0]
    (current_balances(spark, output_dir, snapshot_dir).withColumn("batch_id", F.lit(upto).cast("bigint"))
        .write.mode("errorifexists").parquet(f"{snapshot_dir.rstrip('/')}/upto={upto}"))
    return upto


def live_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live balance stream over the transactions in ``data_dir`` to completion.

    Uses a fresh checkpoint and output folder under the session's checkpoint directory and
    returns the current balance per customer.
    """
    run = f"{checkpoint_root(spark)}/live-balance-{uuid.uuid4().hex}"
    source, pattern = stream_source(spark, data_dir, TABLE)
    run_live_balance(spark, source, f"{run}/checkpoint", f"{run}/balances", pattern)
    return current_balances(spark, f"{run}/balances")
