"""Count the tokens of each section of a document, as a model sees them.

Encoding sections one by one gives other tokens than encoding the document. So whole documents are
encoded once, each token's place in the text follows from its length, and tokens are joined to the
sections whose span they fall into. A token that crosses a boundary counts for one section
only, so that the counts of all sections add up to the document's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlytics.llm.tokens import encoder

#: Which section gets a token that crosses a boundary: the one of its first or of its last byte.
RULES = ("first", "last")


def count_by_section(ids: np.ndarray, lengths: np.ndarray, starts: np.ndarray, rule: str = "first") -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of them reach into another.

    ``lengths`` has the bytes of each id, ``starts`` the byte at which each section begins (the first: 0).
    """
    end = np.cumsum(lengths[ids])
    first = np.searchsorted(starts, end - lengths[ids], "right") - 1
    last = np.searchsorted(starts, end - 1, "right") - 1
    own = first if rule == "first" else last
    return np.bincount(own, minlength=len(starts)), np.bincount(own[first != last], minlength=len(starts))


def section_starts(text: str, starts: list[int] | None) -> np.ndarray:
    """Bytes at which sections begin: those of the given code points, or else each line."""
    data = np.frombuffer(text.encode(), np.uint8)
    if starts is None:
        return np.append(0, np.flatnonzero(data[:-1] == 10) + 1)
    chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    inside = [s for s in starts if s is not None and 0 < s < len(chars) - 1]
    return np.unique(np.append(0, chars[np.array(inside, np.int64)]))


def count_tokens(docs: DataFrame, tokenizer: str, rule: str = "first", starts_col: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and section: doc_id, section (from 0), n_tokens, n_crossing.

    Sections are the text's lines, each with its line break, or begin at the code points that
    ``starts_col`` lists. A null or empty text is one section without tokens. Works with byte-level tokenizers.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    lengths: dict[str, np.ndarray] = {}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        if tokenizer not in lengths:
            lengths[tokenizer] = own.byte_lengths()
        for batch in batches:
            tokens, crossing, sections = [], [], np.zeros(batch.num_rows, np.int64)
            for k, (text, starts) in enumerate(zip(batch.column("text"), batch.column("starts"), strict=True)):
                text = text.as_py() or ""
                n, over = count_by_section(np.frombuffer(own.encode(text), "<u4"), lengths[tokenizer], section_starts(text, starts.as_py()), rule)
                tokens.append(n)
                crossing.append(over)
                sections[k] = len(n)
            row = np.repeat(np.arange(batch.num_rows), sections)
            if len(row):
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").take(pa.array(row)),
                    "section": pa.array(np.arange(len(row)) - np.repeat(np.cumsum(sections) - sections, sections), pa.int32()),
                    "n_tokens": np.concatenate(tokens).astype(np.int64), "n_crossing": np.concatenate(crossing).astype(np.int64)})

    starts = (F.col(starts_col) if starts_col else F.lit(None)).cast("array<int>").alias("starts")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), starts)
    return texts.mapInArrow(count, "doc_id long, section int, n_tokens long, n_crossing long")
