"""Token ids as ORC files, in order of document ids, for readers that share one corpus.

ORC writes integers run by run with as few bits as they need. Its stripes can be read side by side,
and its row index and Bloom filters let a reader of a few documents skip the other stripes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlytics.llm.texts import id_and_text
from bizlytics.llm.tokens import checksum, encode_batch

STRIPE_BYTES = 16 * 1024 * 1024
ROWS_PER_INDEX_ENTRY = 1_000

#: ``part`` and ``nth`` number the files and their rows in order of doc_id.
COLUMNS = "part int, nth long, doc_id long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write each document's ids and ``end_id`` to new files under ``path``.

    Null ids come first. Null and empty texts are the end id alone, and repeated rows are written as often.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written = TaskContext.get().partitionId(), 0
        for batch in batches:
            encoded = encode_batch(tokenizer, batch.column("text"), end_id)
            ends = np.cumsum([0, *(len(x) // 4 for x in encoded)]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(np.full(batch.num_rows, part, np.int32)), "nth": np.arange(written, written + batch.num_rows),
                "doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(encoded), "<i4"))})
            written += batch.num_rows

    texts = id_and_text(docs, id_col, text_col)
    (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(encode, COLUMNS)
     .write.option("compression", "zstd").option("orc.stripe.size", STRIPE_BYTES).option("orc.row.index.stride", ROWS_PER_INDEX_ENTRY)
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COLUMNS).orc(path)


def describe_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files: part, nth, doc_id, n_tokens and a checksum of its ids."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            at, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4", copy=False)
            yield pa.RecordBatch.from_pydict({
                **{c: batch.column(c) for c in ("part", "nth", "doc_id")}, "n_tokens": np.diff(at).astype(np.int64),
                "ids_crc32": pa.array([checksum(values[i:j]) for i, j in zip(at, at[1:], strict=False)], pa.int64())})

    return read_token_files(spark, path).mapInArrow(describe, "part int, nth long, doc_id long, n_tokens long, ids_crc32 long")


def with_starts(described: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    Files are summed up first, so that each file's documents are numbered on their own.
    """
    files = described.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = files.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("nth")) - F.col("n_tokens")
    return (described.withColumn("within", within).join(before, "part")
            .select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))
