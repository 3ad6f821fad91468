"""Entry functions ``(spark, data_dir)`` that run the corpus operators over the documents of a folder.

They read ``documents.parquet`` (doc_id, text, lang), for leaks ``benchmark.parquet`` (item_id, text) and for
whitening ``embeddings.parquet`` (vec_id, embedding). Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bizlytics.llm.decontamination import find_leaks
from bizlytics.llm.language import identify_languages
from bizlytics.llm.licenses import scan_licenses
from bizlytics.llm.packing import pack
from bizlytics.llm.paragraphs import shared_paragraphs
from bizlytics.llm.ppm import score_texts
from bizlytics.llm.repetition import rate_repetition
from bizlytics.llm.secret_scan import scan_secrets
from bizlytics.llm.simhash import near_duplicates
from bizlytics.llm.storage import new_path, stored
from bizlytics.llm.token_counts import count_tokens
from bizlytics.llm.token_files import describe_token_files, with_starts, write_token_files
from bizlytics.llm.whitening import whiten


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document."""
    return scan_secrets(documents(spark, data_dir))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is under a model of the others."""
    return score_texts(documents(spark, data_dir))


def sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in training sequences of 2048 tokens."""
    return pack(documents(spark, data_dir), tokenizer_file())


def repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document repeats itself, and whether it is kept."""
    return rate_repetition(documents(spark, data_dir))


def leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return find_leaks(documents(spark, data_dir), benchmark(spark, data_dir))


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraphs that several documents share, and which copies to remove."""
    return shared_paragraphs(documents(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(documents(spark, data_dir))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to files in the session's shared folder, and describe what they hold."""
    path = new_path(spark, "token-ids")
    write_token_files(documents(spark, data_dir), path, tokenizer_file(), end_id=2)
    return with_starts(stored(describe_token_files(spark, path), "described"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language."""
    return identify_languages(documents(spark, data_dir))


def section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each line of each document."""
    return count_tokens(documents(spark, data_dir), tokenizer_file())


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or grants."""
    return scan_licenses(documents(spark, data_dir))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four strongest uncorrelated components of each embedding."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
