"""Pack tokenized documents into as few fixed-length sequences as possible.

Piece lengths are whole numbers up to the sequence length, so a count per length describes the
whole corpus in a table that never outgrows the sequence length. The packing is planned on that
table: pieces over a third of a sequence are matched greedily, two to a sequence at most, then the
shorter ones go where they leave the smallest gap. Spark numbers the pieces of each length,
and the plan tells a piece's place from its length and number.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlytics.llm.storage import stored
from bizlytics.llm.texts import id_and_text, slices
from bizlytics.llm.tokens import checksum, encode_batch

#: Groups in which pieces of one length are numbered side by side.
NUMBERING_GROUPS = 1024

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
IDS = ", ids array<int>"


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length.

    Each entry (length, first, number, sequence, each, offset) puts pieces first, first + 1, ... of
    that length into sequences from ``sequence`` on, ``each`` side by side from ``offset``.
    """
    left = {s: n for s, n in counts.items() if n > 0}
    used: dict[int, int] = defaultdict(int)
    places: list[tuple[int, int, int, int, int, int]] = []
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: runs of (sequence, number)
    gaps: list[int] = []
    sequences = 0

    def put(length: int, number: int, sequence: int, each: int, offset: int) -> None:
        places.append((length, used[length], number, sequence, each, offset))
        used[length] += number
        left[length] -= number

    def leave(gap: int, sequence: int, number: int) -> None:
        if gap and number:
            if not open_runs[gap]:
                insort(gaps, gap)
            open_runs[gap].append((sequence, number))

    large = sorted(s for s in left if 3 * s > capacity)
    while large:
        a = large[-1]
        k = bisect_left(large, capacity - a + 1) - 1
        b = large[k] if k >= 0 else None
        number = left[a] if b is None else min(left[a], left[b]) if a != b else left[a] // 2
        if not number:  # an odd one of a length that pairs with itself: match the next shorter
            b, number = (large[k - 1] if k > 0 else None), 1
        put(a, number, sequences, 1, 0)
        if b is not None:
            put(b, number, sequences, 1, a)
        leave(capacity - a - (b or 0), sequences, number)
        sequences += number
        large = [s for s in large if left[s]]

    for length in sorted((s for s in left if left[s]), reverse=True):
        while left[length]:
            k = bisect_left(gaps, length)
            if k == len(gaps):
                fits = capacity // length
                number = -(-left[length] // fits)
                gap, sequence = capacity, sequences
                sequences += number
            else:
                gap = gaps[k]
                fits = gap // length
                sequence, there = open_runs[gap].pop()
                if not open_runs[gap]:
                    gaps.pop(k)
                number = min(there, -(-left[length] // fits))
                leave(gap, sequence + number, there - number)
            full, rest = divmod(left[length], fits) if left[length] < number * fits else (number, 0)
            if full:
                put(length, full * fits, sequence, fits, capacity - gap)
                leave(gap - fits * length, sequence, full)
            if rest:
                put(length, rest, sequence + full, rest, capacity - gap)
                leave(gap - rest * length, sequence + full, 1)
    return places


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str, text_col: str, with_ids: bool) -> DataFrame:
    """Each document's ids, cut into pieces of ``capacity``; only the first may be shorter. ``with_ids`` keeps the ids themselves."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):  # ids and their copies take several times a text's memory
            out: dict[str, list] = {k: [] for k in ("doc_id", "piece", "start", "length", "ids_crc32")}
            encoded = encode_batch(tokenizer, batch.column("text"), end_id)
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
                size = len(ids) // 4
                ends = range(size % capacity or capacity, size + 1, capacity)
                for k, end in enumerate(ends):
                    start = ends[k - 1] if k else 0
                    for name, value in zip(out, (doc_id, k, start, end - start, checksum(ids[4 * start:4 * end])), strict=True):
                        out[name].append(value)
            columns = {k: pa.array(v, pa.int32() if k == "piece" else pa.int64()) for k, v in out.items()}
            if with_ids:
                ends = np.append(0, np.cumsum(out["length"], dtype=np.int64)).astype(np.int32)
                columns["ids"] = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(encoded), "<i4"))
            yield pa.RecordBatch.from_pydict(columns)

    return id_and_text(docs, id_col, text_col).mapInArrow(cut, PIECES + IDS * with_ids)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece with its place: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``with_ids`` adds the piece's token ids. A sequence is made of its pieces' ids by offset.
    A null or empty text is the end id alone. Repeated rows are packed as documents of their own.
    An empty table gives no rows.
    """
    group = F.pmod(F.xxhash64("doc_id", "piece", "start", "ids_crc32"), F.lit(NUMBERING_GROUPS)).cast("int")
    pieces = cut_pieces(docs, tokenizer, end_id, capacity, id_col, text_col, with_ids).withColumn("part", group)
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    # Few rows: at most one for each length and group.
    parts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    # Dealt by both columns, so that the pieces of a common length are numbered in several tasks.
    before = parts.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before")).repartition("length", "part")
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    places = np.array(sorted(plan_packing(counts, capacity)), np.int64).reshape(-1, 6)
    lengths, firsts, _, sequences, each, offsets = places.T
    # Places by length, then by the number of their first piece: one sorted key finds a piece's place.
    length_at = np.searchsorted(lengths, np.arange(capacity + 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = batch.column("number").to_numpy()
            row = np.zeros(len(length), np.int64)
            for size in np.unique(length):
                a, b = length_at[size], length_at[size + 1]
                own = length == size
                row[own] = a + np.searchsorted(firsts[a:b], number[own], "right") - 1
            nth = number - firsts[row]
            yield pa.RecordBatch.from_pydict({
                **{c: batch.column(c) for c in ("row", "doc_id", "piece", "start", "length", "ids_crc32")},
                "sequence_id": sequences[row] + nth // each[row], "offset": offsets[row] + nth % each[row] * length})

    ordered = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32")
    numbered = (pieces.drop("ids").withColumn("nth", F.row_number().over(ordered) - 1)
                .join(before, ["length", "part"])
                .withColumn("number", F.col("nth") + F.col("before")))
    placed = numbered.select("row", "doc_id", "piece", "start", "length", "ids_crc32", "number").mapInArrow(
        place, f"row long, {PIECES}, sequence_id long, offset long")
    # The ids are many times larger than all else, so they only meet the places at the end.
    return (placed.join(pieces.select("row", "ids"), "row") if with_ids else placed).drop("row")
