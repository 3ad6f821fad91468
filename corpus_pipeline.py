"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written and read again
before the next stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlytics.llm import jobs
from bizlytics.llm.decontamination import drop_leaks
from bizlytics.llm.packing import pack
from bizlytics.llm.repetition import keep_good
from bizlytics.llm.secret_scan import redact
from bizlytics.llm.simhash import keep_one_of_each
from bizlytics.llm.storage import stored


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves too much."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaks(docs, jobs.benchmark(spark, data_dir))


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials; every document stays."""
    return redact(docs, length_col="n_chars")


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence, with its token ids."""
    return pack(docs, jobs.tokenizer_file(), with_ids=True)


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("secret scan", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = jobs.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
