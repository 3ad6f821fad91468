"""Identify languages by cross-parsing with suffix automata.

An automaton of a language's sample text knows every substring of it. A document is cut, from left
to right, into the longest phrases that the automaton knows. The better a language fits, the longer
the phrases and the fewer of them. Phrases are weighed by the length of the sample, so that
languages with little labelled text compare fairly.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlytics.llm.texts import id_and_text, in_fold

SAMPLE_DOCUMENTS = 100
SAMPLE_CHARACTERS = 500
#: Groups of a language's texts from which its sample is chosen side by side.
SAMPLING_GROUPS = 16
#: Letters that a language reads before the languages are compared again.
STRETCH = 256
UNKNOWN = "und"


def letters_only(text: str) -> str:
    """Lower-case words of letters with single spaces between."""
    text = text.lower()
    return " ".join(text.translate({ord(c): c if c.isalpha() else " " for c in set(text)}).split())


def suffix_automaton(text: str) -> dict:
    """The automaton's start state. A state maps each character that may follow to the next state."""
    states: list[dict] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new = len(states)
        states.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and c not in states[at]:
            states[at][c] = new
            at = link[at]
        if at >= 0:
            then = states[at][c]
            if length[then] != length[at] + 1:  # also reached by longer strings: split it
                split = len(states)
                states.append(dict(states[then]))
                link.append(link[then])
                length.append(length[at] + 1)
                link[then] = split
                while at >= 0 and states[at].get(c) == then:
                    states[at][c] = split
                    at = link[at]
                then = split
            link[new] = then
        last = new
    for state in states:
        for c in state:
            state[c] = states[state[c]]
    return states[0]


def count_phrases(text: str, start: dict, state: dict | None = None) -> tuple[int, dict]:
    """How many longest known phrases begin in the text; an unknown character is one of its own.

    ``state`` is where the text before left off. The new one is returned too.
    """
    nowhere: dict = {}
    phrases, state = 0, nowhere if state is None else state
    for c in text:
        then = state.get(c)
        if then is None:
            phrases += 1
            then = start.get(c, nowhere)
        state = then
    return phrases, state


class Languages:
    """An automaton for each language, built from its sample when a text first needs it."""

    def __init__(self, samples: dict[str, str]) -> None:
        self.samples = samples
        self.traits = [(lang, log2(len(s) + 2), frozenset(s)) for lang, s in sorted(samples.items())]
        self.shared = frozenset.intersection(*(known for _, _, known in self.traits)) if samples else frozenset()
        self.automata: dict[str, dict] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"automata": {}}

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language, and by what part of the runner-up's phrases it needed fewer.

        Costs only grow along the text, so the cheapest language so far always goes on. The first two to reach the
        end are the best two, and the others can stop where they are. Letters that a language doesn't know are
        a phrase each, so languages of other scripts don't even start.
        """
        letters = letters_only(text or "")
        if not letters or not self.samples:
            return UNKNOWN, 0.0
        counts = {c: letters.count(c) for c in set(letters) - self.shared}
        running = [(sum(counts[c] for c in counts.keys() - known) * weight, lang, weight, 0, 0, None) for lang, weight, known in self.traits]
        heapify(running)
        best: list[tuple[float, str]] = []
        while running and len(best) < 2:
            cost, lang, weight, at, phrases, state = heappop(running)
            if at >= len(letters):
                best.append((cost, lang))
                continue
            if lang not in self.automata:
                self.automata[lang] = suffix_automaton(self.samples[lang])
            more, state = count_phrases(letters[at:at + STRETCH], self.automata[lang], state)
            heappush(running, (max(cost, (phrases + more) * weight), lang, weight, at + STRETCH, phrases + more, state))
        return best[0][1], 1 - best[0][0] / best[1][0] if len(best) > 1 else 1.0


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_documents: int = SAMPLE_DOCUMENTS,
                    sample_characters: int = SAMPLE_CHARACTERS) -> Languages:
    """Samples of every label: the different texts with the smallest hashes, whatever the corpus' order.

    A sample has ``sample_documents`` texts at most, and ``sample_characters`` letters of each.

    Copies count once. The characters come from a place in the text that its hash decides, so that
    common headers don't fill the sample.
    """
    text = F.col(text_col).cast("string")
    labelled = docs.select(F.col(lang_col).alias("lang"), text.alias("text"), F.xxhash64(text).alias("hash")).where("lang is not null and text rlike '\\\\p{L}'")
    # First the least of each group, then the least of all, so that no task ranks all texts of a common language.
    chosen = labelled.select("lang", "hash", F.pmod("hash", F.lit(SAMPLING_GROUPS)).alias("part")).distinct()
    for groups in (["lang", "part"], ["lang"]):
        nth = F.row_number().over(Window.partitionBy(*groups).orderBy("hash"))
        chosen = chosen.withColumn("nth", nth).where(F.col("nth") <= sample_documents).drop("nth")
    chosen = chosen.select("lang", "hash")
    letters = F.trim(F.regexp_replace(F.lower("text"), "[^\\p{L}]+", " "))
    start = F.pmod("hash", F.greatest(F.length("letters") - sample_characters, F.lit(0)) + 1).cast("int") + 1
    pieces = (labelled.join(F.broadcast(chosen), ["lang", "hash"]).select("lang", "hash", letters.alias("letters"))
              .select("lang", "hash", F.substring("letters", start, F.lit(sample_characters)).alias("piece")).groupBy("lang", "hash").agg(F.min("piece").alias("piece")))
    samples: dict[str, list[str]] = {}
    for row in pieces.collect():
        samples.setdefault(row["lang"], []).append(letters_only(row["piece"]))
    return Languages({lang: " ".join(sorted(texts)) for lang, texts in samples.items()})


def identify_languages(docs: DataFrame, folds: int = 5, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       sample_documents: int = SAMPLE_DOCUMENTS, sample_characters: int = SAMPLE_CHARACTERS) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred and score (0 to 1).

    Documents whose crc32 of doc_id is divisible by ``folds`` are held out of the samples. A null text
    or one without letters is ``und`` with score 0, and so is every text if nothing is labelled. The samples are
    bounded by ``sample_documents`` texts and ``sample_characters`` letters of each for a language.
    """
    held_out = in_fold(F.col(id_col), folds)
    shared = docs.sparkSession.sparkContext.broadcast(learn_languages(docs.where(~held_out), text_col, lang_col, sample_documents, sample_characters))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = zip(*(shared.value.predict(t.as_py()) for t in batch.column("text")), strict=True) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                                              "lang_pred": pa.array(langs, pa.string()), "score": pa.array(scores, pa.float64())})

    texts = id_and_text(docs, id_col, text_col).withColumn("held_out", in_fold(F.col("doc_id"), folds))
    return texts.mapInArrow(identify, "doc_id long, held_out boolean, lang_pred string, score double")
