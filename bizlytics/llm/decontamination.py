"""Find benchmark items that were copied into training documents.

A short item inside a long document shares almost nothing with the document as a whole. So items
are partitioned by size, and each partition is searched in windows of one and a half times its
size, which overlap enough that any copy lies within one. MinHash signatures of windows and
items meet in an index; every pair found is verified by counting the item's word shingles in the window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlytics.llm.texts import id_and_text, mix, shingles, slices, split_words

#: Items that are searched for in one pass over the documents; more take more passes.
ITEMS_PER_PASS = 20_000
#: MinHash values per signature. A copy of 80 % of an item fills at least a quarter of its window's
#: union, so it is missed with probability 0.74 ** 40, under one in 100,000.
HASHES = 40
SHINGLE = 5
CONTAINMENT = 0.8


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least hash of each row under each hash function, tagged with the function's number."""
    out = np.empty((HASHES, len(hashes)), np.uint64)
    for k in range(HASHES):
        out[k] = mix(hashes ^ np.uint64(0xA24BAED4963EE407 * (k + 1) % 2**64)).min(axis=1)
    return mix(out + np.arange(HASHES, dtype=np.uint64)[:, None])


class ItemIndex:
    """Shingles and signatures of a bounded number of items, by size."""

    def __init__(self, item_ids: list[int], texts: list[str | None]) -> None:
        words = split_words(pa.array(texts, pa.string()))
        hashes, at = shingles(words, SHINGLE)
        owner = words.owner[at] if len(at) else at
        # Items of one size with the same shingles are searched for together.
        known: dict[tuple[int, bytes], tuple[set[int], np.ndarray]] = {}
        for k, item_id in enumerate(item_ids):
            found = hashes[np.searchsorted(owner, k):np.searchsorted(owner, k, "right")]
            if len(found) and item_id is not None:
                # A copied item has as many shingles in a row as words less four, repeats included.
                size, own = max(4, 1 << (len(found) - 1).bit_length()), np.unique(found)
                known.setdefault((size, own.tobytes()), (set(), own))[0].add(item_id)
        self.items = list(known.values())
        self.all = np.unique(np.concatenate([s for _, s in self.items])) if self.items else np.zeros(0, np.uint64)
        self.marks = np.zeros(1 << 22, bool)
        self.marks[self.all >> np.uint64(42)] = True
        self.by_size: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        sizes = np.array([size for size, _ in known], np.int64)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            keys = np.concatenate([signature(self.items[r][1][None, :])[:, 0] for r in rows])
            order = np.argsort(keys)
            self.by_size[int(size)] = keys[order], np.repeat(rows, HASHES)[order]

    def find(self, hashes: np.ndarray, at: np.ndarray, owner: np.ndarray) -> Iterator[tuple[int, int, float, int]]:
        """``(text row, item id, containment, first word)`` of each item found in each text."""
        hit = np.flatnonzero(self.marks[hashes >> np.uint64(42)]) if len(hashes) else at
        hit = hit[np.isin(hashes[hit], self.all)]
        if not len(hit):
            return
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for size, (keys, rows) in self.by_size.items():
            half = size // 2
            # A window without any item's shingle can't share a least hash with one.
            block = np.unique(hit // half)
            starts = np.unique(np.concatenate([block, block - 1, block - 2])) * half
            starts = starts[starts >= 0]
            for part in np.array_split(starts, len(starts) // 4096 + 1):
                window = np.minimum(part[:, None] + np.arange(3 * half), len(hashes) - 1)
                signed = signature(hashes[window])
                low, high = np.searchsorted(keys, signed), np.searchsorted(keys, signed, "right")
                pairs = {(int(w), int(rows[j])) for f, w in zip(*np.nonzero(high > low), strict=True) for j in range(low[f, w], high[f, w])}
                for w, row in pairs:
                    item_ids, wanted = self.items[row]
                    inside = window[w][np.isin(hashes[window[w]], wanted)]
                    for text in np.unique(owner[inside]):
                        own = inside[owner[inside] == text]
                        share = len(np.unique(hashes[own])) / len(wanted)
                        if share >= CONTAINMENT:
                            found = (-share, int(at[own[0]]))
                            for item_id in item_ids:
                                best[int(text), item_id] = min(best.get((int(text), item_id), found), found)
        for (text, item_id), (share, word) in sorted(best.items()):
            yield text, item_id, -share, word


def _passes(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[ItemIndex]:
    items, rows = id_and_text(benchmark, id_col, text_col), []
    for row in items.toLocalIterator():
        rows.append(row)
        if len(rows) == ITEMS_PER_PASS:
            yield ItemIndex([r["doc_id"] for r in rows], [r["text"] for r in rows])
            rows = []
    if rows:
        yield ItemIndex([r["doc_id"] for r in rows], [r["text"] for r in rows])


def _search(index: ItemIndex, texts: pa.Array) -> tuple[list[tuple[int, int, float, int]], np.ndarray]:
    words = split_words(texts)
    hashes, at = shingles(words, SHINGLE)
    found = list(index.find(hashes, at, words.owner[at] if len(at) else at))
    return [(t, i, share, word - int(words.first[t])) for t, i, share, word in found], words.first


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id, item_id, containment, first_word.

    An item counts as held if a window of the document has at least 80 % of its five-word shingles.
    Items with the same text are all reported. Items of under five words, or
    without an id, are too vague to search for. Clean, empty and null texts give no row.
    """
    out = None
    for index in _passes(benchmark, item_id_col, item_text_col):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text"):
                found, _ = _search(shared.value, part.column("text"))
                if found:
                    text, item, share, word = zip(*found, strict=True)
                    yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id").take(pa.array(text)), "item_id": pa.array(item, pa.int64()),
                                                      "containment": share, "first_word": pa.array(word, pa.int64())})

        held = id_and_text(docs, id_col, text_col).mapInArrow(search, "doc_id long, item_id long, containment double, first_word long")
        out = held if out is None else out.union(held)
    if out is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, containment double, first_word long")
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns. Null and empty texts hold none."""
    for index in _passes(benchmark, item_id_col, item_text_col):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, text_col):
                clean = np.ones(part.num_rows, bool)
                clean[[t for t, *_ in _search(shared.value, part.column(text_col))[0]]] = False
                yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
