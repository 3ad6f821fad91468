"""Vectorised access to the words of many texts at once.

The functions work on the Arrow batches that Spark hands to a task. Texts are handled as UTF-8
bytes: A-Z are lower-cased unless case is to be kept, words are runs of anything but ASCII white space, and a null text
counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text bytes that a task handles at once; a single longer text is handled on its own.
SLICE_BYTES = 1_000_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a finaliser of multiplications and shifts)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base (up) or of its inverse modulo 2**64 (down)."""
    if len(_powers[kind]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), _BASE if kind == "up" else pow(_BASE, -1, 2**64), np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in a row, and where each text starts (with the end as a last entry)."""
    texts = texts.fill_null("") if texts.null_count else texts
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    if data is None or not len(at):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


@dataclass
class Words:
    """Words of several texts: byte positions, 64-bit hashes, and each text's first word."""

    data: np.ndarray
    text_at: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        """The row of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: pa.Array, keep_case: bool = False) -> Words:
    raw, at = text_bytes(texts)
    data = raw if keep_case else LOWER[raw]
    inside = ~IS_SPACE[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[at[:-1][at[:-1] < len(data)]] = False
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[at[1:][at[1:] > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * _power("up", len(data)), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _power("down", len(data) + 1)[start])
    return Words(data, at, start, end, np.searchsorted(start, at), hashes)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and the position of its first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words.hashes[k:k + n]
    owner = words.owner
    whole = np.flatnonzero(owner[:n] == owner[size - 1:])
    return mix(total[whole]), whole


def slices(batches: Iterator[pa.RecordBatch], text_col: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text; no text is cut."""
    for batch in batches:
        _, at = text_bytes(batch.column(text_col))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(at, at[i] + size, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id (as ``doc_id``) and the text (as ``text``), so that no other column can clash."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def in_fold(id_column: Column, folds: int) -> Column:
    """Whether crc32 of the id written as text is divisible by ``folds``; false for a null id."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % folds == 0, F.lit(False))
