"""Find licences in text with one suffix automaton of all licence passages.

The automaton knows every run of words of every passage. While a text streams through it, the length of
the longest known run that ends at each word (the matching statistic) is at hand at any time. Long runs
of one passage that follow each other in the passage's order are chained into a span, so a licence is
found although words were changed, added or left out. Names such as ``MIT License`` are short passages that
must stand there in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from bizlytics.llm.texts import id_and_text

#: Names of licences and the label of each.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Passages by which licences are granted, by label.
PASSAGES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at"],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer."],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["CC BY-NC", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-nd": ["CC BY-ND", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "cc-by-sa": ["CC BY-SA", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies."],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software"],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at"],
    "unlicense": [
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, "
        "sell, or distribute this software"],
}

#: Runs of ASCII letters and digits and of all other characters beyond ASCII, in UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_BETWEEN_WORDS = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
#: Bytes of a text that are split into words at once.
BLOCK_BYTES = 1_000_000


def words_of(text: str) -> list[bytes]:
    return WORD.findall(text.encode().lower())


def word_blocks(data: memoryview) -> Iterator[list[bytes]]:
    """The words of a text, block by block; no word is cut."""
    at = 0
    while at < len(data):
        cut = _BETWEEN_WORDS.search(data, at + BLOCK_BYTES)
        end = cut.start() if cut else len(data)
        yield WORD.findall(bytes(data[at:end]).lower())
        at = end


class WordAutomaton:
    """Suffix automaton of several word lists. State 0 is the empty run.

    ``steps`` gives the next state by word number, ``link`` the state of the longest shorter run that ends in
    more places, and ``size`` the length of a state's longest run. ``places`` holds where a state's
    runs end: the number of the list and the words up to there.
    """

    def __init__(self, lists: list[list[bytes]]) -> None:
        self.numbers = {w: k for k, w in enumerate(sorted({w for words in lists for w in words}))}
        self.steps: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        self.places: list[list[tuple[int, int]]] = [[]]
        last = 0
        for k, words in enumerate(lists):
            for place, word in enumerate(words, 1):
                last = self._append(last, self.numbers[word])
                self.places[last].append((k, place))
            last = self._append(last, -1 - k)  # a mark that no text holds keeps the lists apart
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.places[self.link[state]] += self.places[state]

    def _new(self, steps: dict[int, int], link: int, size: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.size.append(size)
        self.places.append([])
        return len(self.size) - 1

    def _append(self, last: int, word: int) -> int:
        new = self._new({}, 0, self.size[last] + 1)
        at = last
        while at >= 0 and word not in self.steps[at]:
            self.steps[at][word] = new
            at = self.link[at]
        if at >= 0:
            then = self.steps[at][word]
            if self.size[then] > self.size[at] + 1:  # longer runs end there too: give the short ones a state of their own
                short = self._new(dict(self.steps[then]), self.link[then], self.size[at] + 1)
                self.link[then] = short
                while at >= 0 and self.steps[at].get(word) == then:
                    self.steps[at][word] = short
                    at = self.link[at]
                then = short
            self.link[new] = then
        return new


class Chain:
    """Runs of one passage in its order: where they stand in the text and how many of its words they cover."""

    __slots__ = ("covered", "end", "extended", "reached", "start")

    def __init__(self, start: int, end: int, reached: int, covered: int) -> None:
        self.start, self.end, self.reached, self.covered, self.extended = start, end, reached, covered, False


class LicenseScanner:
    """Names and passages, ready to scan texts.

    A run counts from ``min_run`` words on, a chain bridges at most ``max_gap`` words of the text, and a
    span is reported if it covers at least ``min_covered`` of its passage.
    """

    def __init__(self, names: dict[str, str], passages: dict[str, list[str]], min_run: int = 3, max_gap: int = 12, min_covered: float = 0.8) -> None:
        self.min_run, self.max_gap, self.min_covered = min_run, max_gap, min_covered
        listed = [(label, words_of(name), True) for name, label in names.items()]
        listed += [(label, words_of(text), False) for label, texts in passages.items() for text in texts]
        listed = [x for x in listed if x[1]]
        self.labels = [label for label, _, _ in listed]
        self.lengths = [len(words) for _, words, _ in listed]
        self.is_name = [named for _, _, named in listed]
        self.automaton = WordAutomaton([words for _, words, _ in listed])
        #: Names that a state's runs are.
        self.names_at = [[k for k, place in places if self.is_name[k] and place == self.lengths[k] <= size]
                         for places, size in zip(self.automaton.places, self.automaton.size, strict=True)]
        # A name also ends where a longer run ends with it.
        for state in sorted(range(1, len(self.names_at)), key=self.automaton.size.__getitem__):
            if self.automaton.link[state] > 0:
                self.names_at[state] = sorted({*self.names_at[state], *self.names_at[self.automaton.link[state]]})

    def scan(self, data: memoryview) -> tuple[int, list[tuple[int, str]], list[tuple[str, int, int, float]], float]:
        """Of a text in UTF-8: its number of words, the places and labels of names, the spans of passages
        (label, first word, word after the last, share covered), and the largest share of any passage covered."""
        numbers, steps, link, size = self.automaton.numbers, self.automaton.steps, self.automaton.link, self.automaton.size
        names: list[tuple[int, str]] = []
        spans: list[tuple[str, int, int, float]] = []
        chains: dict[int, list[Chain]] = {}
        best, n, state, length = 0.0, 0, 0, 0
        for words in word_blocks(data):
            for at, word in enumerate(map(numbers.get, words), n):
                then = None if word is None else steps[state].get(word)
                if then is None:
                    if length >= self.min_run:
                        best = max(best, self._chain(chains, spans, state, at, length))
                    if word is None:
                        state = length = 0
                        continue
                    while then is None:  # every known word leads on from state 0
                        state = link[state]
                        length = size[state]
                        then = steps[state].get(word)
                state = then
                length += 1
                if self.names_at[state]:
                    names += [(at + 1 - self.lengths[k], self.labels[k]) for k in self.names_at[state] if self.lengths[k] <= length]
            n += len(words)
        if length >= self.min_run:
            best = max(best, self._chain(chains, spans, state, n, length))
        for k, rest in chains.items():
            self._report(k, rest, spans)
        return n, names, self._best_of_each_place(spans), 1.0 if names else best

    def _chain(self, chains: dict[int, list[Chain]], spans: list, state: int, end: int, length: int) -> float:
        """Add a run of the text to the chains of every passage that has it; the largest share covered."""
        start, best = end - length, 0.0
        for k, reached in self.automaton.places[state]:
            if self.is_name[k]:
                continue
            active = chains.setdefault(k, [])
            old = [c for c in active if c.end + self.max_gap < start]
            if old:
                self._report(k, old, spans)
                active[:] = [c for c in active if c.end + self.max_gap >= start]
            new, before = Chain(start, end, reached, length), None
            for c in active:
                again = max(0, c.end - start, c.reached - reached + length)  # words that both runs cover
                if again < length and c.reached < reached and c.covered + length - again > new.covered:
                    new, before = Chain(c.start, end, reached, c.covered + length - again), c
            if before is not None:
                before.extended = True
            active.append(new)
            best = max(best, new.covered / self.lengths[k])
        return best

    def _report(self, k: int, ended: list[Chain], spans: list) -> None:
        spans += [(self.labels[k], c.start, c.end, c.covered / self.lengths[k]) for c in ended
                  if not c.extended and c.covered >= self.min_covered * self.lengths[k]]

    @staticmethod
    def _best_of_each_place(spans: list[tuple[str, int, int, float]]) -> list[tuple[str, int, int, float]]:
        """Licences share sentences: of spans that mostly overlap, the one that covers its passage best."""
        kept: list[tuple[str, int, int, float]] = []
        for span in sorted(spans, key=lambda s: (s[1], s[2], s[0])):
            if kept and 2 * (kept[-1][2] - span[1]) > min(span[2] - span[1], kept[-1][2] - kept[-1][1]):
                kept[-1] = max(kept[-1], span, key=lambda s: (s[3], s[2] - s[1]))
            else:
                kept.append(span)
        return kept


SPAN = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())])


def scan_licenses(docs: DataFrame, names: dict[str, str] = NAMES, passages: dict[str, list[str]] = PASSAGES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the licences that its whole text names or grants.

    Columns: doc_id; n_words; n_base, the places where a name stands, with the first and last of them as word
    numbers from 0 (null if there are none); base_labels, the labels of these names; labels, those
    of passages too; score, the largest share of any passage that the text covers, 1 if it has a name; and spans, the
    passages found. Null and empty texts have no words and score 0. Very long texts are read in blocks. Repeated rows
    give repeated rows, other columns are ignored.
    """
    scanner = LicenseScanner(names, passages)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {c: [] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans")}
            for text in batch.column("text"):
                n, named, spans, score = scanner.scan(memoryview(text.as_buffer() if text.is_valid else b""))
                places, base = [at for at, _ in named], {label for _, label in named}
                row = (n, len(named), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
                       ",".join(sorted(base | {s[0] for s in spans})), score,
                       [dict(zip(("label", "start", "end", "covered"), s, strict=True)) for s in spans])
                for column, value in zip(out.values(), row, strict=True):
                    column.append(value)
            kinds = {"first_word": pa.int64(), "last_word": pa.int64(), "spans": pa.list_(SPAN)}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **{c: pa.array(v, kinds.get(c)) for c, v in out.items()}})

    return id_and_text(docs, id_col, text_col).mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
              "spans array<struct<label: string, start: long, end: long, covered: double>>")
