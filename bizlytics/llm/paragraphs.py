"""Find paragraphs that several documents share, exactly or nearly, and mark all but one for removal.

A paragraph is what lies between line breaks or sentence ends, so that a copied passage is found
wherever it was put. Short lines and sentences in a row are joined into paragraphs. Paragraphs with equal words are one text.

Others are compared if they meet in a band: a key made of a few MinHash values of their word shingles. There are so many
bands that nearly all texts with a Jaccard similarity of 0.8 meet in one. Many different texts may still share a band,
because they have a phrase in common. Such a large group is compared in blocks, and texts of it that don't hang together yet
are dealt out again by further MinHash values. Linked texts form components, and each component keeps its
first paragraph.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlytics.llm.components import connected_components
from bizlytics.llm.simhash import unite
from bizlytics.llm.storage import stored
from bizlytics.llm.texts import Words, id_and_text, mix, shingles, slices, split_words

SHINGLE = 5
SIMILARITY = 0.8

IS_SENTENCE_END = np.zeros(256, bool)
IS_SENTENCE_END[list(b".!?")] = True


def bands_for(similarity: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` MinHash values that let texts of that similarity meet with that probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


#: MinHash values in a band, and the number of bands.
ROWS = 2
BANDS = bands_for(SIMILARITY, 0.997, ROWS)
#: Further values by which a large group is dealt out, each on its own, and how often that is repeated.
FURTHER = bands_for(SIMILARITY, 0.999, 1)
CUTS = 2
#: Texts with a common key are compared in blocks of about so many.
BLOCK = 1024


def _ordered_hash(words: Words, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of the words of each piece and their order."""
    order = np.arange(len(words.hashes)) - np.repeat(at, size)
    return np.add.reduceat(mix(words.hashes + order.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25)), at) if len(at) else words.hashes


def paragraph_of(words: Words, min_words: int) -> np.ndarray:
    """The number of each word's paragraph, counted over all texts.

    Lines and sentences of at least ``min_words`` words are paragraphs. Shorter ones in a row are joined:
    a new paragraph starts at the piece whose hash is the least of all that start within ``min_words`` words,
    so that a copied passage is cut alike wherever it stands.
    """
    if not len(words.start):
        return np.zeros(0, np.int64)
    lines = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum(words.data == 10, out=lines[1:])
    new = np.ones(len(words.start), bool)
    new[1:] = (lines[words.start[1:]] != lines[words.end[:-1]]) | IS_SENTENCE_END[words.data[words.end[:-1] - 1]]
    new[words.first[:-1][words.first[:-1] < len(new)]] = True
    at = np.flatnonzero(new)
    size = np.diff(np.append(at, len(new)))
    text, short, value = words.owner[at], size < min_words, _ordered_hash(words, at, size)
    opens = np.ones(len(at), bool)
    opens[1:] = ~short[1:] | ~short[:-1] | (text[1:] != text[:-1])
    run = np.cumsum(opens) - 1
    run_at = at[opens]
    cut = (at - run_at[run] >= min_words) & (np.append(run_at[1:], len(new))[run] - at >= min_words)
    for k in range(1, min(min_words, len(at))):
        near = (run[k:] == run[:-k]) & (at[k:] - at[:-k] < min_words)
        cut[k:] &= ~near | (value[k:] < value[:-k])
        cut[:-k] &= ~near | (value[:-k] <= value[k:])
    starts = np.zeros(len(new), np.int64)
    starts[at[opens | cut]] = 1
    return np.cumsum(starts) - 1


def _paragraphs(texts: pa.Array, min_words: int) -> dict[str, np.ndarray]:
    """Position, content hash and shingles of each paragraph of at least ``min_words`` words."""
    words = split_words(texts)
    number = paragraph_of(words, min_words)
    at = np.flatnonzero(np.diff(number, prepend=-1)) if len(number) else number
    size = np.diff(np.append(at, len(number)))
    long = np.flatnonzero(size >= min_words)
    content = _ordered_hash(words, at, size)
    hashes, word = shingles(words, SHINGLE)
    inside = (number[word] == number[word + SHINGLE - 1]) & (size[number[word]] >= min_words) if len(word) else np.zeros(0, bool)
    hashes, owner = hashes[inside], number[word[inside]]
    chars = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum((words.data & 0xC0) != 0x80, out=chars[1:])
    row = words.owner[at[long]] if len(long) else long
    return {"row": row, "start": chars[words.start[at[long]]] - chars[words.text_at[row]],
            "end": chars[words.end[at[long] + size[long] - 1]] - chars[words.text_at[row]], "n_words": size[long],
            "content": mix(content[long]).view(np.int64), "hashes": hashes, "first": np.searchsorted(owner, long)}


def min_hashes(hashes: np.ndarray, at: np.ndarray, first: int, number: int) -> np.ndarray:
    """MinHash values ``first`` to ``first + number`` of each list of hashes; lists start at ``at`` and aren't empty."""
    seeds = mix(np.arange(first + 1, first + number + 1, dtype=np.uint64)) | np.uint64(1)
    return np.stack([np.minimum.reduceat(mix(hashes * seed), at) for seed in seeds], axis=1) if len(at) else np.zeros((0, number), np.uint64)


def _shingle_sets(found: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each paragraph, and where each paragraph's start."""
    n = len(found["row"])
    owner = np.repeat(np.arange(n), np.diff(np.append(found["first"], len(found["hashes"]))))
    hashes = found["hashes"]
    order = np.argsort(hashes)
    # Numbers of 16 bits sort fastest.
    order = order[np.argsort(owner[order].astype(np.uint16 if n < 2**16 else np.int64), kind="stable")]
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(n + 1))


def _mark(docs: DataFrame, min_words: int) -> DataFrame:
    """Each paragraph with its place, content hash and the keys of its bands."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = _paragraphs(part.column("text"), min_words)
            if not len(found["row"]):
                continue
            filled = np.diff(np.append(found["first"], len(found["hashes"]))) > 0
            values = min_hashes(found["hashes"], found["first"][filled], 0, BANDS * ROWS).reshape(-1, BANDS, ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
            for k in range(ROWS):
                keys = mix(keys ^ values[:, :, k])
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id").take(pa.array(found["row"])),
                **{k: found[k] for k in ("start", "end", "n_words", "content")},
                "keys": pa.ListArray.from_arrays(np.append(0, np.cumsum(BANDS * filled)).astype(np.int32), keys.ravel().view(np.int64))})

    return docs.mapInArrow(mark, "doc_id long, start long, end long, n_words long, content long, keys array<long>")


def _shingled(docs: DataFrame, min_words: int) -> DataFrame:
    """The shingles of each paragraph; within a pair of paragraphs 32 bits tell them apart."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = _paragraphs(part.column("text"), min_words)
            if len(found["row"]):
                hashes, at = _shingle_sets(found)
                yield pa.RecordBatch.from_pydict({"content": found["content"], "shingles": pa.ListArray.from_arrays(
                    at.astype(np.int32), (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32))})

    return docs.mapInArrow(cut, "content long, shingles array<int>")


def _similar(a: np.ndarray, b: np.ndarray, at: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Whether texts a[i] and b[i] are similar. ``held`` has each text's number and shingles, in order."""
    size = np.diff(at)
    less, more = np.where(size[a] <= size[b], a, b), np.where(size[a] <= size[b], b, a)
    out = size[less] >= SIMILARITY * size[more] - 1e-6
    for part in np.array_split(np.flatnonzero(out), out.sum() // 100_000 + 1):
        if len(part):
            x, y = less[part], more[part]
            ends = np.cumsum(size[x])
            own = held[np.arange(ends[-1]) + np.repeat(at[x] - ends + size[x], size[x])]
            wanted = (own & np.uint64(2**32 - 1)) | np.repeat(y.astype(np.uint64) << np.uint64(32), size[x])
            hit = held[np.minimum(np.searchsorted(held, wanted), len(held) - 1)] == wanted
            common = np.add.reduceat(hit, ends - size[x], dtype=np.int64)
            out[part] = common / (size[x] + size[y] - common) >= SIMILARITY
    return out


def link_similar(group: np.ndarray, node: np.ndarray, at: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links ``a, b`` between the nodes of similar texts of a group. Groups are runs of equal numbers.

    Texts of one node count as linked, and so do those that other links hold together.
    """
    held = np.repeat(np.arange(len(group), dtype=np.uint64) << np.uint64(32), np.diff(at)) | shingles.astype(np.uint64)
    _, place, count = np.unique(group, return_inverse=True, return_counts=True)
    size = count[place]
    links, least = [], 2
    while least <= size.max(initial=0):  # groups of similar size together
        own = np.flatnonzero((size >= least) & (size < 2 * least))
        if len(own):
            part, (nodes, place) = group[own], np.unique(node[own], return_inverse=True)
            root = np.arange(len(nodes))
            for step in range(1, int(size[own].max())):
                near = np.flatnonzero((part[step:] == part[:-step]) & (root[place[step:]] != root[place[:-step]]))
                near = near[_similar(own[near], own[near + step], at, held)]
                if len(near):
                    a, b = place[near], place[near + step]
                    links.append((nodes[a], nodes[b]))
                    unite(root, a, b)
                    while (root[root] != root).any():
                        root = root[root]
        least *= 2
    return (np.concatenate([x for x, _ in links]), np.concatenate([x for _, x in links])) if links else (node[:0], node[:0])


def _links(grouped: DataFrame) -> DataFrame:
    """Links between the nodes of similar texts that have ``key``, ``block`` and ``other`` in common."""
    names = ("key", "block", "other", "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in (*batches, None):
            parts = [x for x in (kept, batch) if x is not None and x.num_rows]
            if not parts:
                continue
            table = pa.Table.from_batches(parts).combine_chunks()
            rows = np.stack([table.column(c).to_numpy() for c in names])
            new = np.ones(rows.shape[1], bool)
            new[1:] = (rows[:3, 1:] != rows[:3, :-1]).any(axis=0)
            # The last group may go on in the next batch.
            end = table.num_rows if batch is None else int(np.flatnonzero(new)[-1])
            kept = table.slice(end).to_batches()[0] if end < table.num_rows else None
            if end:
                lists = table.column("shingles").chunk(0).slice(0, end)
                at = lists.offsets.to_numpy().astype(np.int64)
                a, b = link_similar(np.cumsum(new[:end]), rows[3, :end], at - at[0], lists.flatten().to_numpy().view(np.uint32))
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return (grouped.repartition("key", "block", "other").sortWithinPartitions("key", "block", "other", "node")
            .select(*names, "shingles").mapInArrow(compare, "a long, b long"))


def _grouped(keyed: DataFrame) -> DataFrame:
    """The rows ``key, content`` whose key others have too, with the size of their group."""
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return stored(keyed.join(sizes, "key"), "keys")


def _in_blocks(held: DataFrame, known: list[DataFrame]) -> DataFrame:
    """Each group's texts, dealt into blocks by a hash. Texts that are known to hang together count as one node."""
    block = F.pmod(F.xxhash64("content", "key"), F.ceil(F.col("size") / BLOCK))
    return _rooted(held, known).select("key", "content", "node", block.alias("block"), F.lit(0).cast("long").alias("other"))


def _rooted(rows: DataFrame, known: list[DataFrame]) -> DataFrame:
    """The rows with ``node``, what stands for the text: its root, and in turn that one's root, as far as ``known``."""
    rows = rows.withColumn("node", F.col("content"))
    for roots in known:
        rows = rows.join(roots, "node", "left").withColumn("node", F.coalesce("root", "node")).drop("root")
    return rows


def _apart(held: DataFrame, known: list[DataFrame]) -> DataFrame:
    """The texts ``key, content, node`` of large groups that don't all hang together."""
    rooted = _rooted(held.where(F.col("size") > BLOCK), known)
    apart = rooted.groupBy("key").agg((F.min("node") != F.max("node")).alias("apart")).where("apart").select("key")
    return stored(rooted.join(apart, "key").select("key", "content", "node"), "apart")


def _deal_out(rows: DataFrame, cut: int) -> DataFrame:
    """Rows ``key, content, shingles`` under new keys, each made of the old one and one further MinHash value."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists = batch.column("shingles")
                at = lists.offsets.to_numpy().astype(np.int64)
                values = min_hashes(mix(lists.flatten().to_numpy().view(np.uint32).astype(np.uint64)), at[:-1] - at[0], BANDS * ROWS + cut * FURTHER, FURTHER)
                old = batch.column("key").to_numpy().view(np.uint64)[:, None]
                keys = mix(mix(old + np.arange(1, FURTHER + 1, dtype=np.uint64)) ^ values)
                yield pa.RecordBatch.from_pydict({"key": keys.ravel().view(np.int64), "content": np.repeat(batch.column("content").to_numpy(), FURTHER)})

    return rows.select("key", "content", "shingles").mapInArrow(deal, "key long, content long")


def _across_blocks(rooted: DataFrame) -> DataFrame:
    """Texts of large groups, once for each two blocks that may still hold a new link.

    Many texts that hang together already have blocks of their own, which needn't meet each other.
    """
    counts = rooted.groupBy("key", "node").agg(F.count(F.lit(1)).alias("n"))
    many = F.col("n") > BLOCK // 2
    apart = counts.groupBy("key").agg(F.count(F.lit(1)).alias("nodes"), F.sum(F.when(~many, F.col("n"))).alias("rest")).where("nodes > 1")
    together = F.when(many, F.col("n")).otherwise(F.col("rest"))
    own = F.when(many, F.col("node"))
    placed = stored(rooted.join(counts, ["key", "node"]).join(apart, "key").select(
        "key", "content", "node", own.alias("own"),
        F.xxhash64(own, F.pmod(F.xxhash64("content", "key"), F.ceil(together / BLOCK))).alias("at")), "blocks")
    blocks = placed.groupBy("key").agg(F.collect_set(F.struct("at", "own")).alias("blocks"))
    return placed.join(blocks, "key").select(
        "key", "content", "node", "at",
        F.explode(F.filter("blocks", lambda x: F.col("own").isNull() | ~x["own"].eqNullSafe(F.col("own")))["at"]).alias("to")).select(
        "key", "content", "node", F.least("at", "to").alias("block"), F.greatest("at", "to").alias("other"))


def shared_paragraphs(docs: DataFrame, min_words: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per paragraph that another document has too, exactly or with a similarity of 0.8 or more.

    Columns: doc_id, start, end (code points), n_words, component (equal for all paragraphs that are
    linked), first_doc_id (the smallest doc_id with one of them) and removed (false for that
    document's first one). Of paragraphs that are just similar enough, 0.3 % are expected to be missed, of more similar ones
    fewer; equal ones are all found. Null and empty texts give no row, nor do fewer than ``min_words`` words between longer
    paragraphs or in a whole text. Rows that repeat a doc_id count as one document.
    """
    texts = id_and_text(docs, id_col, text_col).where("doc_id is not null")
    marked = stored(_mark(texts, min_words), "paragraphs")
    held = _grouped(marked.groupBy("content").agg(F.first("keys").alias("keys")).select("content", F.explode("keys").alias("key")))
    shingled = stored(_shingled(texts, min_words).join(held.select("content").distinct(), "content", "left_semi").dropDuplicates(["content"]), "shingles")
    known = [connected_components(stored(_links(_in_blocks(held, []).join(shingled, "content")), "similar"))]
    links = None
    for cut in range(CUTS + 1):
        apart = _apart(held, known)
        if apart.isEmpty():
            break
        if cut < CUTS:
            held = _grouped(_deal_out(apart.join(shingled, "content"), cut))
            found = _in_blocks(held, known)
        else:  # what no value tells apart is compared in full
            found = _across_blocks(apart)
        new = stored(_links(found.join(shingled, "content")), "similar")
        links = new if links is None else links.union(new)
        known = [known[0], connected_components(links)]  # new links join roots, so this graph is small
    roots = known[0]
    if links is not None:
        onward = known[1].select(F.col("node").alias("root"), F.col("root").alias("next"))
        roots = (roots.union(onward.select("root", "root")).distinct().join(onward, "root", "left")
                 .select("node", F.coalesce("next", "root").alias("root")))
    roots = roots.withColumnRenamed("node", "content")

    texts_held = marked.groupBy("content").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("last"))
    rooted = texts_held.join(roots, "content", "left").withColumn("component", F.coalesce("root", "content"))
    groups = (rooted.groupBy("component").agg(F.min("first").alias("first"), F.max("last").alias("last"))
              .where("first.doc_id != last").select("component", "first"))
    # Stored, so that Spark can split the join below where one paragraph is very common.
    shared = stored(rooted.select("content", "component").join(groups, "component"), "shared")
    return marked.join(shared, "content").select(
        "doc_id", "start", "end", "n_words", "component", F.col("first.doc_id").alias("first_doc_id"),
        (F.struct("doc_id", "start") != F.col("first")).alias("removed"))
