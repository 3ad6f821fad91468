"""Running file streams to completion: where they read, keep their progress and publish.

Each micro-batch publishes the rows it changed as its own folder ``batch_id=<n>`` under the output path.
A batch replayed after a failure overwrites its own folder, so publishing is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.sources.tables import SCHEMAS, table_path


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir (a folder every executor can reach) "
                         "before running streaming jobs")
    return root.rstrip("/")


def stream_source(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str]:
    """The folder to stream a table from, and the pattern of its file names.

    The table is a folder of part files or a single file; a file stream reads folders only.
    """
    path = table_path(data_dir, table)
    single = any(f.rstrip("/").endswith(f"/{table}.parquet") for f in spark.read.schema(SCHEMAS[table]).parquet(path).inputFiles())
    return (data_dir, f"{table}.parquet") if single else (path, "*")


def read_stream(spark: SparkSession, table: str, source_dir: str, pattern: str, files_per_batch: int | None = None) -> DataFrame:
    """The rows of a table as its files arrive."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def publish(rows: DataFrame, batch_id: int, output_dir: str) -> None:
    """Write a batch's rows as its own folder."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}"))


def run_available(changes: DataFrame, checkpoint_dir: str, output_dir: str, handle=None):
    """Process every file available now, then stop; returns the finished query.

    Each batch is published as it is, or ``handle(batch, batch_id)`` publishes what follows from it.
    Calling it again with the same checkpoint picks up only files that arrived since.
    """
    query = (changes.writeStream.outputMode("update")
             .foreachBatch(handle or (lambda batch, batch_id: publish(batch, batch_id, output_dir)))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return query
