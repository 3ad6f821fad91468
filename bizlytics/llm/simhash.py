"""Near-duplicate documents by SimHash, compared with bit-sliced counters.

A fingerprint sums up the word shingles of a document in 64 bits; fingerprints of similar texts
differ in few bits. Fingerprints are compared only within buckets: if two differ in at most three bits
and the bits are cut into four blocks, they agree on a whole block. A bucket with too many
fingerprints is cut again by the same rule over its remaining bits, which loses no link.

Within buckets the fingerprints are stored as bit planes: one packed row for each of the 64 bits.
Exclusive-or of the planes with themselves, shifted by some places, compares every
fingerprint with the one so many places on, and carry-save counters add up all distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlytics.llm.components import connected_components
from bizlytics.llm.storage import stored
from bizlytics.llm.texts import id_and_text, slices

#: Larger buckets are cut again.
BUCKET = 1024
ALL = np.uint64(2**64 - 1)


def fingerprints_of(texts: pa.Array, shingle: int) -> np.ndarray:
    """The fingerprint of each text: the bits that are set in over half of its shingles' hashes."""
    hashes: list[int] = []
    counts = np.zeros(len(texts), np.int64)
    for k, text in enumerate(texts):
        words = (text.as_py() or "").encode().lower().split()  # bytes: only ASCII letters and white space count
        runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words] if words else []
        before = len(hashes)
        hashes += map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42))
        counts[k] = len(hashes) - before
    out = np.zeros(len(texts), np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled):
        bits = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        starts = (np.cumsum(counts) - counts)[filled]
        for k in range(8):
            part = np.unpackbits(bits[:, k:k + 1], axis=1, bitorder="little")
            ones = np.add.reduceat(part, starts, axis=0, dtype=np.int64)
            byte = np.packbits(2 * ones > counts[filled, None], axis=1, bitorder="little")[:, 0]
            out[filled] |= byte.astype(np.uint64) << np.uint64(8 * k)
    return out


def to_planes(values: np.ndarray) -> np.ndarray:
    """64 rows of packed bits: row b holds bit b of every value."""
    padded = np.zeros(-(-len(values) // 64) * 64 + 64, "<u8")
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


#: Planes after which blocks are looked at for whether they can be abandoned.
PLANES_AT_ONCE = 8


def differences(planes: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """For each plane and step, a row of packed bits: where each value and the one ``step`` places on differ."""
    width = planes.shape[1]
    ahead = np.zeros((len(planes), len(steps), width), np.uint64)
    for row, step in enumerate(steps.tolist()):
        words, bits = divmod(step, 64)
        ahead[:, row, :width - words] = planes[:, words:] >> np.uint64(bits)
        if bits:
            ahead[:, row, :width - words - 1] |= planes[:, words + 1:] << np.uint64(64 - bits)
    ahead ^= planes[:, None]
    return ahead


def near_at(planes: np.ndarray, count: int, steps: range, radius: int) -> np.ndarray:
    """A row of packed bits per step: whether each of ``count`` values and the one ``step`` places on are near.

    Near means that at most ``radius`` bits differ. The rows are blocks of comparisons; one is abandoned as soon as
    all its distances exceed the radius.
    """
    steps, width = np.array(steps), planes.shape[1]
    # Places past the last value have no partner and count as exceeded from the start.
    over = np.packbits(np.arange(64 * width) >= count - steps[:, None], axis=1, bitorder="little").view("<u8")
    near = np.zeros((len(steps), width), np.uint64)
    digits = (radius + 1).bit_length()
    # The counters start so that they overflow with one difference more than the radius.
    counter = [np.full(over.shape, ALL if (2**digits - radius - 1) >> k & 1 else 0, np.uint64) for k in range(digits)]
    rows = np.arange(len(steps))
    for first in range(0, 64, PLANES_AT_ONCE):
        open_ = ~(over == ALL).all(axis=1)
        if not open_.all():
            rows, over, counter = rows[open_], over[open_], [c[open_] for c in counter]
        if not len(rows):
            return near
        for carry in differences(planes[first:first + PLANES_AT_ONCE], steps[rows]):
            for k in range(digits):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
            over |= carry
    near[rows] = ~over
    return near


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[i] and b[i]; ``root`` points from each member towards its set's first."""
    while len(a):
        while (root[root] != root).any():
            root[:] = root[root]
        a, b = root[a], root[b]
        apart = a != b
        a, b = np.minimum(a[apart], b[apart]), np.maximum(a[apart], b[apart])
        np.minimum.at(root, b, a)


def link_within(values: np.ndarray, group: np.ndarray, radius: int) -> np.ndarray:
    """For each value, the place of the first value of its group that it is linked to, over any way.

    Groups are runs of equal numbers.
    """
    root = np.arange(len(values))
    new = np.ones(len(values), bool)
    new[1:] = group[1:] != group[:-1]
    size = np.diff(np.append(np.flatnonzero(new), len(values)))[np.cumsum(new) - 1] if len(values) else root
    least = 2
    while least <= size.max(initial=0):  # groups of similar size together
        own = np.flatnonzero((size >= least) & (size < 2 * least))
        if len(own):
            planes, part, local = to_planes(values[own]), group[own], np.arange(len(own))
            steps = range(1, int(size[own].max()))
            together = max(1, 4096 // planes.shape[1])
            for k in range(0, len(steps), together):
                near = np.unpackbits(near_at(planes, len(own), steps[k:k + together], radius).view(np.uint8), axis=1, bitorder="little")
                row, at = np.nonzero(near[:, :len(own)])
                then = at + np.array(steps[k:k + together])[row]
                real = then < len(own)
                at, then = at[real], then[real]
                same = part[at] == part[then]
                unite(local, at[same], then[same])
            while (local[local] != local).any():
                local = local[local]
            root[own] = own[local]
        least *= 2
    return root


def cut_masks(agreed: int, parts: int) -> list[int]:
    """The agreed bits with one more block each, of ``parts`` blocks of the remaining bits."""
    free = [b for b in range(64) if not agreed >> b & 1]
    cuts = [len(free) * k // parts for k in range(parts + 1)]
    return [agreed | sum(1 << b for b in free[i:j]) for i, j in zip(cuts, cuts[1:], strict=False)]


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def _links(bucketed: DataFrame, radius: int) -> DataFrame:
    """Links of each fingerprint to the first of those it hangs together with in its bucket."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in (*batches, None):
            rows = None if batch is None else np.stack([batch.column(c).to_numpy() for c in ("mask", "value", "fp")])
            rows = kept if rows is None else rows if kept is None else np.concatenate([kept, rows], axis=1)
            if rows is None or not rows.shape[1]:
                continue
            new = np.ones(rows.shape[1], bool)
            new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
            # The last bucket may go on in the next batch.
            end = rows.shape[1] if batch is None else int(np.flatnonzero(new)[-1])
            kept, fp = rows[:, end:], rows[2, :end]
            root = link_within(fp.view(np.uint64), np.cumsum(new[:end]), radius)
            linked = np.flatnonzero(root != np.arange(end))
            yield pa.RecordBatch.from_pydict({"a": fp[root[linked]], "b": fp[linked]})

    return (bucketed.repartition("mask", "value").sortWithinPartitions("mask", "value", "fp")
            .select("mask", "value", "fp").mapInArrow(compare, "a long, b long"))


def linked_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that hold together all distinct fingerprints ``fp`` within the radius."""
    masks, rows, links = [0], fingerprints.select("fp", F.lit(0).cast("long").alias("mask")), None
    while True:
        children = {m: cut_masks(m, radius + 1) for m in masks}
        cut = F.create_map(*(F.lit(x) for m, c in children.items() for x in (_signed(m), [_signed(x) for x in c])))
        cut_rows = (rows.select("fp", F.explode(cut[F.col("mask")]).alias("mask")).distinct()
                    .withColumn("value", F.col("fp").bitwiseAND(F.col("mask"))))
        sizes = cut_rows.groupBy("mask", "value").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        bucketed = stored(cut_rows.join(sizes, ["mask", "value"]), "buckets")
        masks = sorted({m for c in children.values() for m in c})
        # With few bits left, a bucket has no room for many fingerprints.
        last = min(64 - m.bit_count() for m in masks) <= BUCKET.bit_length()
        found = _links(bucketed if last else bucketed.where(F.col("size") <= BUCKET), radius)
        links = found if links is None else links.union(found)
        rows = bucketed.where(F.col("size") > BUCKET).select("fp", "mask")
        if last or rows.isEmpty():
            return links


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (hexadecimal), component_id, component_key, text_key.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and component_id is
    the smallest doc_id that links lead to. Texts without words have fingerprint zero and are linked
    like others. Null ids are passed over in component_id unless a component has no other.
    ``component_key`` tells components apart even if ids repeat or are null, and ``text_key``, a hash
    of the text, does so for rows.
    """
    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "text_key": part.column("text_key"),
                                              "fp": fingerprints_of(part.column("text"), shingle).view(np.int64)})

    texts = id_and_text(docs, id_col, text_col).withColumn("text_key", F.xxhash64("text"))
    marked = stored(texts.mapInArrow(fingerprint, "doc_id long, text_key long, fp long"), "fingerprints")
    distinct = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = connected_components(linked_fingerprints(distinct, radius)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = rooted.join(first, "root").select("fp", "component_id", F.col("root").alias("component_key"))
    return marked.join(component, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "component_key", "text_key")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The first document of each component, with all its columns.

    Of rows that repeat a document, one stays.
    """
    found = near_duplicates(docs, shingle, radius, id_col, text_col)
    first = found.groupBy("component_key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"))
    keys = first.select(F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key"))
    same = docs[id_col].cast("long").eqNullSafe(keys["_id"]) & (F.xxhash64(docs[text_col].cast("string")) == keys["_key"])
    return docs.join(keys, same, "left_semi").dropDuplicates([id_col, text_col])
