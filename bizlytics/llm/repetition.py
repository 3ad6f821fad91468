"""Quality rules on repetition inside a document, from a suffix array of its words.

The suffix array orders all positions of a text by the words that follow. Neighbours in that order
share the longest common prefixes, so the larger of a position's two prefix lengths is the longest
run of words from there that occurs again in the text. The spans of the runs that are long enough
are united. A document fails if they cover too much of it, or if one run is too long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bizlytics.llm.texts import IS_SPACE, Words, id_and_text, mix, slices, split_words

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True
ASCII_SPACE = " \t\n\r\x0b\x0c"


@dataclass(frozen=True)
class Limits:
    """What a document may have. Shares are of its words."""

    min_words: int = 50
    max_repeated_window_share: float = 0.5
    #: Repeated runs count from this many words on.
    min_run: int = 8
    #: A short text that says one paragraph twice is covered to two fifths, and is fine.
    max_covered_share: float = 0.45
    #: A single repeated run may be this long, whatever its share.
    longest_run: int = 200


#: Words that are compared at once.
COMPARED = 1 << 20


def _common(key: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from a[i] and b[i] on are equal; the first ones are. Compares ever longer blocks."""
    common, left, size = np.ones(len(a), np.int64), np.arange(len(a)), 1
    while len(left):
        going = []
        step = np.arange(size)
        for part in np.array_split(left, len(left) * size // COMPARED + 1):
            if len(part):
                x, y = ((side[part] + common[part])[:, None] + step for side in (a, b))
                inside = np.maximum(x, y) < len(key)
                same = inside & (key[np.where(inside, x, 0)] == key[np.where(inside, y, 0)])
                whole = same.all(axis=1)
                common[part] += np.where(whole, size, same.argmin(axis=1))
                going.append(part[whole])
        left, size = np.concatenate(going), 2 * size
    return common


def suffix_array(key: np.ndarray, text_end: np.ndarray) -> np.ndarray:
    """All positions, ordered by the words from there to the end of the text."""
    n = len(key)
    order = np.argsort(key)
    new = np.ones(n, bool)
    new[1:] = key[order[1:]] != key[order[:-1]]
    rank = np.full(n + 1, -1, np.int64)  # a group's rank is where it starts in the order; -1: past the end
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    slots, step = np.flatnonzero(~(new & np.append(new[1:], True))), 1
    while len(slots):  # double the compared length; only groups of several positions go on
        at = order[slots]
        then = at + step
        second = np.where(then < text_end[at], rank[np.minimum(then, n)], -1)
        by = np.lexsort((second, rank[at]))
        at, second, group = at[by], second[by], rank[at][by]
        order[slots] = at
        new = np.ones(len(at), bool)
        new[1:] = (group[1:] != group[:-1]) | (second[1:] != second[:-1])
        rank[at] = slots[np.flatnonzero(new)[np.cumsum(new) - 1]]
        slots = slots[~(new & np.append(new[1:], True))]
        step *= 2
    return order


def longest_repeats(words: Words) -> np.ndarray:
    """For each word: how many words from there on occur again elsewhere in the same text.

    Memory grows with the number of words only, however much a text repeats itself.
    """
    n = len(words.hashes)
    if not n:
        return np.zeros(0, np.int64)
    # The text's row is part of the key, so that runs never match across texts.
    key = words.hashes ^ mix(words.owner.astype(np.uint64) + np.uint64(1))
    order = suffix_array(key, np.repeat(words.first[1:], np.diff(words.first)))
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    shares = (before >= 0) & (key[before] == key)
    # If the words in front are equal too, the prefix is the one found there less a word. Only the others are compared.
    follows = shares & (before > 0)
    follows[0] = False
    follows[1:] &= key[before[1:] - 1] == key[:-1]
    common = np.zeros(n, np.int64)
    compared = np.flatnonzero(shares & ~follows)
    common[compared] = _common(key, compared, before[compared])
    here = np.arange(n)
    source = np.maximum.accumulate(np.where(follows, 0, here))
    common = common[source] - (here - source)
    longest = common.copy()
    longest[order[:-1]] = np.maximum(common[order[:-1]], common[order[1:]])
    return longest


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the values of each text."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def covered(run: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words of each text within the united spans that start at each word and are ``run`` long."""
    here = np.arange(len(run))
    reach = np.maximum.accumulate(np.where(run > 0, here + run, 0)) if len(run) else run
    return per_text(reach > here, first)


def measure(texts: pa.Array, limits: Limits) -> dict[str, np.ndarray]:
    """Counts and verdict for each text. Words are compared as written."""
    words = split_words(texts, keep_case=True)
    n_words = np.diff(words.first)
    longest = longest_repeats(words)
    visible = ~IS_SPACE[words.data] & ((words.data & 0xC0) != 0x80)
    repeated = covered(np.where(longest >= 3, 3, 0), words.first)
    runs = np.where(longest >= limits.min_run, longest, 0)
    in_runs = covered(runs, words.first)
    most = np.zeros(len(n_words), np.int64)
    filled = n_words > 0
    if filled.any():
        most[filled] = np.maximum.reduceat(runs, words.first[:-1][filled])
    lines = [[x for x in (t.as_py() or "").split("\n") if x.strip(ASCII_SPACE)] for t in texts]
    failed = (n_words < limits.min_words) | (repeated > limits.max_repeated_window_share * n_words)
    return {
        "n_words": n_words,
        "word_chars": per_text(visible, words.text_at),
        "n_symbols": per_text(IS_SYMBOL[words.data], words.text_at),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": repeated,
        "base_failed": failed,
        "kept": ~failed & (in_runs <= limits.max_covered_share * n_words) & (most <= limits.longest_run),
        "n_run_words": in_runs,
        "longest_run": most,
    }


def rate_repetition(docs: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its repetition counts and whether it is kept.

    Null and empty texts have no words and fail. Repeated rows give repeated rows.
    """
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), **measure(part.column("text"), limits)})

    return id_and_text(docs, id_col, text_col).mapInArrow(
        rate, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, kept boolean, n_run_words long, longest_run long")


def keep_good(docs: DataFrame, limits: Limits = Limits(), text_col: str = "text") -> DataFrame:
    """The documents that pass, with all their columns. Null and empty texts don't."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            yield part.filter(pa.array(measure(part.column(text_col), limits)["kept"]))

    return docs.mapInArrow(keep, docs.schema)
