"""Score texts by prediction by partial matching (PPM) over bytes, learned from the whole corpus.

The model is a trie of byte contexts up to ``ORDER`` bytes long with the counts of what followed them.
A byte is predicted from the longest context that was seen. If it never followed that context, the
model pays for an escape (estimated from how many different bytes followed) and goes on with the
next shorter context, from which the bytes already ruled out are excluded.

The trie is as large as the corpus makes it, so no task holds all of it. Documents are
dealt into blocks of bounded size. Each block asks for the contexts and words that occur in it, once
each. The parts of the trie, dealt by the last two bytes of context (three where these two are common), add up the
counts of all blocks and answer with code lengths. There are more parts for a larger corpus. Then each block adds up the code lengths of its documents. Word counts for the
unigram baseline take the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlytics.llm.storage import stored
from bizlytics.llm.texts import LOWER, id_and_text, in_fold, mix, slices, split_words, text_bytes

ORDER = 5
#: Text bytes per block; a longer document is a block's largest part.
BLOCK_BYTES = 32_000_000
#: Text bytes that are dealt into blocks at once: smaller bundles compress worse.
BUNDLED_BYTES = 2_000_000
#: Parts of the trie and of the word counts: at least so many, and one for so many text bytes.
PARTS = 256
PART_BYTES = 128_000_000

#: What each symbol that followed a context gives to the escape, as a part of one count.
ESCAPE = 0.5

BITS = 9  # a symbol is a byte plus one; 0 stands for either end of a text
SYMBOLS = 257
END_WORD = np.uint64(0x5851F42D4C957F2D)


def contexts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for each byte and text end with its context, and where each text's numbers start.

    From the highest bits on it holds the last byte of context, the one before it and so on, and then
    the symbol itself. So contexts that end alike are neighbours in sorted order.
    """
    data, at = text_bytes(texts)
    n, padded = len(texts), np.zeros(len(data) + (len(texts) + 1) * ORDER, np.int64)
    size = np.diff(at)
    shift = np.repeat((np.arange(n) + 1) * ORDER, size)
    padded[np.arange(len(data)) + shift] = LOWER[data].astype(np.int64) + 1
    code = padded.copy()
    for back in range(1, ORDER + 1):
        code[back:] |= padded[:-back] << BITS * (ORDER + 1 - back)
    first = at[:-1] + (np.arange(n) + 1) * ORDER
    counted = np.zeros(len(padded) + 1, np.int64)
    np.add.at(counted, first, 1)
    np.add.at(counted, first + size + 1, -1)
    return code[np.cumsum(counted[:-1]) > 0], np.append(0, np.cumsum(size + 1))


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and of its end, and where each text's start."""
    words = split_words(texts)
    return np.insert(words.hashes, words.first[1:], END_WORD).view(np.int64), words.first + np.arange(len(words.first))


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")  # runs that are sorted already make this a merge
    keys, counts = keys[order], counts[order]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[at], np.add.reduceat(counts, at)


@dataclass(frozen=True)
class Frequent:
    """Counts of the whole corpus that every part of the trie needs; their number is bounded by that of the symbols.

    ``short[a, b]`` is how often symbol b followed symbol a. Contexts of two symbols in ``is_common`` are so frequent that several
    parts share them. ``pairs`` are these contexts with each symbol that followed, and ``counts`` say how often.
    """

    short: np.ndarray
    is_common: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray

    def parts_of(self, codes: np.ndarray, parts: int) -> np.ndarray:
        """The part that holds each code's context."""
        pair = codes >> BITS * (ORDER - 1)
        deal = np.where(self.is_common[pair], codes >> BITS * (ORDER - 2) | 1 << 3 * BITS, pair)
        return (mix(deal.view(np.uint64)) % np.uint64(parts)).astype(np.int64)


class Trie:
    """Counts of a part of all contexts of two or more bytes; what other parts have a share in comes from ``frequent``."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, frequent: Frequent) -> None:
        codes, counts = codes[counts > 0], counts[counts > 0]
        short = frequent.short
        self.after: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        symbol = codes & (1 << BITS) - 1
        for order in range(ORDER, 1, -1):
            self.after[order] = summed(codes >> BITS * (ORDER + 1 - order) << BITS | symbol, counts)
        pairs, n = self.after[2]
        own = ~frequent.is_common[pairs >> BITS]
        self.after[2] = summed(np.append(pairs[own], frequent.pairs), np.append(n[own], frequent.counts))
        pair, symbol = np.nonzero(short)
        self.after[1] = (pair << BITS | symbol).astype(np.int64), short[pair, symbol]
        total = short.sum(axis=0)
        self.after[0] = np.flatnonzero(total), total[total > 0]
        #: By order: contexts, their totals, how many symbols followed, and what those count one order below.
        self.nodes: dict[int, tuple[np.ndarray, ...]] = {}
        for order in range(ORDER + 1):
            keys, n = self.after[order]
            if not len(keys):
                self.nodes[order] = keys, n, n, n
                continue
            node, symbol = keys >> BITS, keys & (1 << BITS) - 1
            at = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
            below = self._count(order - 1, (node >> BITS) << BITS | symbol) if order else n
            self.nodes[order] = node[at], np.add.reduceat(n, at), np.diff(np.append(at, len(node))), np.add.reduceat(below, at)

    @staticmethod
    def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(table):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        return at, table[at] == keys

    def _count(self, order: int, keys: np.ndarray) -> np.ndarray:
        table, n = self.after[order]
        at, there = self._find(table, keys)
        return np.where(there, n[at], 0) if len(n) else np.zeros(len(keys), np.int64)

    def log10_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Of each symbol in its context."""
        out = np.zeros(len(codes))
        found = np.zeros(len(codes), bool)
        gone = np.zeros(len(codes), np.int64)  # what the symbols ruled out so far count one order below
        ruled_out = np.zeros(len(codes), np.int64)
        symbol = codes & (1 << BITS) - 1
        for order in range(ORDER, -1, -1):
            node = codes >> BITS * (ORDER + 1 - order)
            nodes, totals, kinds, below = self.nodes[order]
            at, seen = self._find(nodes, node)
            if not len(nodes):
                continue
            left, new = totals[at] - gone, kinds[at] - ruled_out
            n = self._count(order, node << BITS | symbol)
            able = ~found & seen & (left > 0)
            hit, miss = able & (n > 0), able & (n == 0)
            # Each symbol that followed gives a part of its first count to the escape.
            out[hit] += np.log10((n[hit] - ESCAPE) / left[hit])
            out[miss] += np.log10(ESCAPE * new[miss] / left[miss])
            found |= hit
            gone, ruled_out = np.where(seen, below[at], gone), np.where(seen, kinds[at], ruled_out)
        return out - np.where(found, 0, np.log10(np.maximum(1, SYMBOLS - ruled_out)))


class Lookup:
    """Finds the values of many keys at once, by hash tables that each take what the last had no room for."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.keys, self.values, self.tables = keys, values, []
        self.shift = 64 - max(4, int(4 * len(keys)).bit_length())
        left = np.arange(len(keys))
        while len(left):
            table = np.zeros(1 << 64 - self.shift, np.int32)
            slot = self._slot(keys[left], len(self.tables))
            table[slot] = left
            self.tables.append(table)
            left = left[table[slot] != left]

    def _slot(self, keys: np.ndarray, level: int) -> np.ndarray:
        factor = (0x9E3779B97F4A7C15 * (2 * level + 1)) % 2**64
        return (keys.view(np.uint64) * np.uint64(factor) >> np.uint64(self.shift)).view(np.int64)

    def __getitem__(self, wanted: np.ndarray) -> np.ndarray:
        """The values of keys that are all known."""
        at = self.tables[0][self._slot(wanted, 0)]
        for level in range(1, len(self.tables)):
            missed = np.flatnonzero(self.keys[at] != wanted)
            if not len(missed):
                break
            at[missed] = self.tables[level][self._slot(wanted[missed], level)]
        return self.values[at]


GRAM, WORD = 0, 1
ASKED = "part int, asking boolean, block int, kind int, keys array<long>, counts array<int>"
ANSWERED = "block int, kind int, keys array<long>, logs array<float>, counts array<long>, texts binary"


def _arrays(values: list[np.ndarray | None], kind: pa.DataType) -> pa.Array:
    return pa.array(values, pa.list_(kind))


def _count_triples(docs: DataFrame) -> DataFrame:
    """How often each symbol followed each two in training texts, by task; the triple -1 has all texts' bytes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, size = np.zeros(SYMBOLS**3, np.int64), 0
        for part in slices(batches, "text"):
            size += len(text_bytes(part.column("text"))[0])
            codes, _ = contexts(part.filter(pc.invert(part.column("held_out"))).column("text"))
            last, before, symbol = (codes >> BITS * k & (1 << BITS) - 1 for k in (ORDER, ORDER - 1, 0))
            np.add.at(counts, (last * SYMBOLS + before) * SYMBOLS + symbol, 1)
        found = np.flatnonzero(counts)
        last, before, symbol = found // SYMBOLS**2, found // SYMBOLS % SYMBOLS, found % SYMBOLS
        yield pa.RecordBatch.from_pydict({"triple": np.append((last << BITS | before) << BITS | symbol, -1), "n": np.append(counts[found], size)})

    return docs.mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n"))


def _frequent(docs: DataFrame) -> tuple[Frequent, int, int]:
    """What every part needs, the number of parts, and all texts' bytes."""
    def fetched(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        table = df.toArrow()
        return tuple(table.column(k).to_numpy().astype(np.int64) for k in range(2))

    triples = stored(_count_triples(docs), "triples")
    last, symbol = F.shiftright("triple", 2 * BITS), F.col("triple").bitwiseAND(F.lit((1 << BITS) - 1))
    follows, n = fetched(triples.groupBy(F.shiftleft(last, BITS).bitwiseOR(symbol)).agg(F.sum("n")))
    size = int(n[follows < 0].sum())  # the triple -1 stays -1
    parts = max(PARTS, -(-size // PART_BYTES))
    follows, n = follows[follows >= 0], n[follows >= 0]
    short = np.zeros((SYMBOLS, 1 << BITS), np.int64)
    short[follows >> BITS, follows & (1 << BITS) - 1] = n
    triples = triples.where("triple >= 0")
    pair = F.shiftright("triple", BITS).alias("pair")
    common = triples.groupBy(pair).agg(F.sum("n").alias("total")).where(F.col("total") > int(short.sum()) // parts)
    pairs, counts = fetched(triples.select("triple", "n", pair).join(common, "pair").select("triple", "n"))
    is_common = np.zeros(1 << 2 * BITS, bool)
    is_common[pairs >> BITS] = True
    return Frequent(short, is_common, pairs, counts), parts, size


def _in_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """Documents dealt into blocks by hash, compressed together to make the shuffle small."""
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for part in slices(batches, "text", BUNDLED_BYTES):
            block = part.column("block").to_numpy()
            numbers, bundles = np.unique(block), []
            for number in numbers:
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=options) as writer:
                    writer.write_batch(part.take(pa.array(np.flatnonzero(block == number))))
                bundles.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_pydict({"block": pa.array(numbers, pa.int32()), "texts": pa.array(bundles, pa.binary())})

    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")
    return docs.withColumn("block", block).mapInArrow(bundle, "block int, texts binary")


def _unbundle(texts: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(texts.as_buffer()).read_next_batch()


def _ask(bundled: DataFrame, blocks: int, frequent: Broadcast[Frequent], parts: int) -> DataFrame:
    """What each block has seen, with counts from its training texts, and what it asks for."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[int, int], list] = {}
        for batch in batches:
            for block, texts in zip(batch.column("block").to_pylist(), batch.column("texts"), strict=True):
                docs = _unbundle(texts)
                trained = ~docs.column("held_out").to_numpy(zero_copy_only=False)
                for kind, (keys, at) in ((GRAM, contexts(docs.column("text"))), (WORD, word_keys(docs.column("text")))):
                    own = np.repeat(trained, np.diff(at))
                    for part, weight in ((keys[own], 1), (keys[~own], 0)):
                        distinct, counts = np.unique(part, return_counts=True)
                        seen.setdefault((block, kind), []).append((distinct, counts * weight))
                    if len(seen[block, kind]) > 64:
                        seen[block, kind] = [_merged(seen[block, kind])]
        for (block, kind), found in seen.items():
            keys, counts = _merged(found)
            part = frequent.value.parts_of(keys, parts) if kind == GRAM else (mix(keys.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            numbers, at = np.unique(part[order], return_index=True)
            keys, counts = np.split(keys[order], at[1:]), np.split(counts[order].astype(np.int32), at[1:])
            for asking in (False, True):
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(numbers, pa.int32()), "asking": pa.array([asking] * len(numbers)),
                    "block": pa.array([block] * len(numbers), pa.int32()), "kind": pa.array([kind] * len(numbers), pa.int32()),
                    "keys": _arrays(keys, pa.int64()), "counts": _arrays([None] * len(keys) if asking else counts, pa.int32())})

    return bundled.repartitionById(blocks, F.col("block")).mapInArrow(ask, ASKED)


def _merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    return summed(np.concatenate([k for k, _ in found]), np.concatenate([n for _, n in found]))


def _answer(asked: DataFrame, frequent: Broadcast[Frequent]) -> DataFrame:
    """Code lengths and word counts for each block. Rows without keys tell how many words a part knows."""
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, seen, table = None, [], None
        for batch in batches:
            out: list[tuple] = []
            columns = [batch.column(c) for c in ("part", "kind", "asking", "block", "keys", "counts")]
            for part, kind, asking, block, keys, counts in zip(*columns, strict=True):
                if now != (part.as_py(), kind.as_py()):
                    now, seen, table = (part.as_py(), kind.as_py()), [], None
                keys = keys.values.to_numpy()
                if not asking.as_py():
                    seen.append((keys, counts.values.to_numpy().astype(np.int64)))
                    if len(seen) > 64:
                        seen = [_merged(seen)]
                    continue
                if table is None:
                    known, n = _merged(seen)
                    if kind.as_py() == GRAM:
                        table = Trie(known, n, frequent.value)
                    else:
                        table = known, n
                        out.append((0, WORD, None, None, np.array([(n > 0).sum(), n.sum()]), None))
                if kind.as_py() == GRAM:
                    out.append((block.as_py(), GRAM, keys, table.log10_probabilities(keys).astype(np.float32), None, None))
                else:
                    out.append((block.as_py(), WORD, keys, None, table[1][np.searchsorted(table[0], keys)], None))
            if out:
                blocks, kinds, keys, logs, counts, texts = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(blocks, pa.int32()), pa.array(kinds, pa.int32()), _arrays(keys, pa.int64()), _arrays(logs, pa.float32()),
                     _arrays(counts, pa.int64()), pa.array(texts, pa.binary())], names=["block", "kind", "keys", "logs", "counts", "texts"])

    return asked.repartition("part").sortWithinPartitions("part", "kind", "asking").mapInArrow(answer, ANSWERED)


def _add_up(answers: DataFrame, bundled: DataFrame, blocks: int) -> DataFrame:
    """Scores of each document; rows without a document carry on how many words the model knows."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got: dict[int, list] = {GRAM: [], WORD: []}
        grams = words = None
        names = ("doc_id", "held_out", "n_tokens", "n_known", "word_logs", "score", "words", "train_tokens")
        for batch in batches:
            for kind, keys, logs, counts, texts in zip(*(batch.column(c) for c in ("kind", "keys", "logs", "counts", "texts")), strict=True):
                if not texts.is_valid:
                    if not keys.is_valid:
                        known, total = counts.as_py()
                        yield pa.RecordBatch.from_pydict(dict(zip(names, ([None], [None], [None], [None], [None], [None], [known], [total]), strict=True)),
                                                         schema=schema)
                    else:
                        values = logs if kind.as_py() == GRAM else counts
                        got[kind.as_py()].append((keys.values.to_numpy(), values.values.to_numpy()))
                    continue
                if grams is None:
                    grams, words = (Lookup(*map(np.concatenate, zip(*got[k], strict=True))) for k in (GRAM, WORD))
                    got.clear()
                docs = _unbundle(texts)
                codes, at = contexts(docs.column("text"))
                keys, first = word_keys(docs.column("text"))
                counts, none = words[keys], pa.nulls(docs.num_rows, pa.int64())
                n_tokens = np.diff(first)
                values = (docs.column("doc_id"), docs.column("held_out"), n_tokens, np.add.reduceat(counts > 0, first[:-1], dtype=np.int64),
                          np.add.reduceat(np.log10(counts + 0.1), first[:-1]), np.add.reduceat(grams[codes].astype(np.float64), at[:-1]), none, none)
                yield pa.RecordBatch.from_pydict(dict(zip(names, values, strict=True)), schema=schema)

    fields = "doc_id long, held_out boolean, n_tokens long, n_known long, word_logs double, score double, words long, train_tokens long"
    schema = pa.schema([(n, {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}[t]) for n, t in map(str.split, fields.split(", "))])
    both = answers.unionByName(bundled, allowMissingColumns=True)
    return both.repartitionById(blocks, F.col("block")).sortWithinPartitions(F.col("texts").isNotNull()).mapInArrow(score, fields)


def score_texts(docs: DataFrame, folds: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its log10 probability under the model and under word counts.

    The model learns from all documents but those whose crc32 of doc_id is divisible by ``folds``
    (``held_out``). Columns: doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (smoothed word counts), score (PPM). Null and empty texts are
    a text end alone. Rows with a null id are trained on. Without training texts all bytes are equally likely.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("held_out", in_fold(F.col("doc_id"), folds))
    frequent, parts, size = _frequent(texts)
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    blocks = max(1, -(-size // BLOCK_BYTES))
    bundled = _in_blocks(texts, blocks)
    scored = stored(_add_up(_answer(_ask(bundled, blocks, shared, parts), shared), bundled, blocks), "scores")
    known = scored.where("doc_id is null and words is not null").agg(F.sum("words").alias("v"), F.sum("train_tokens").alias("n")).first()
    v, n = known["v"] or 0, known["n"] or 0
    return scored.where("words is null").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        (F.col("word_logs") - F.col("n_tokens") * log10(n + 0.1 * (v + 1))).alias("base_score"), "score")
