"""The license scan against a plain search. All texts are made up for the test."""

import random
import re

import pytest

from bizlytics.llm import licenses
from bizlytics.llm.licenses import NAMES, PASSAGES, LicenseScanner, WordAutomaton, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}
PARTS = ["the", "MIT", "mit License", "licence", "GNU General", "public license", "Apache-License,", "CC", "by", "cc/by-NC", "é", "Ünder", "日本",
         "\n", "general", "version 2", "GNU general public license", "\x7f", "_", "x"]


def plain(text):
    words = WORD.findall((text or "").translate(LOWER))
    found = sorted((k, label) for name, label in NAMES.items() for k in range(len(words))
                   if words[k:k + len(name.split())] == name.split())
    return len(words), found


def texts():
    rng = random.Random(3)
    made = [" ".join(rng.choice(PARTS) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    return [*made, None, "", " \n", "MIT License", made[0]]


def test_names_are_found_where_a_plain_search_finds_them(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(k, t, "a", 1, 2) for k, t in rows], "doc_id long, text string, labels string, n_words int, score int")
    got = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    assert len(got) == len(rows)
    for k, text in rows:
        n, found = plain(text)
        row = got[k]
        assert (row["n_words"], row["n_base"]) == (n, len(found))
        assert (row["first_word"], row["last_word"]) == ((found[0][0], found[-1][0]) if found else (None, None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in found}))
        assert set(row["base_labels"].split(",")) <= set(row["labels"].split(",")) or not row["base_labels"]
        assert 0 <= row["score"] <= 1 and (row["score"] == 1 or not found)
    assert scan_licenses(docs.limit(0)).count() == 0


def test_blocks_change_nothing(monkeypatch):
    scanner = LicenseScanner(NAMES, PASSAGES)
    data = "\n".join(t or "" for t in texts()).encode() + PASSAGES["mit"][0].encode()
    whole = scanner.scan(memoryview(data))
    monkeypatch.setattr(licenses, "BLOCK_BYTES", 7)
    assert scanner.scan(memoryview(data)) == whole


def test_runs_are_as_long_as_the_longest_shared_one():
    rng = random.Random(1)
    lists = [[rng.choice([b"a", b"b", b"c"]) for _ in range(12)] for _ in range(3)]
    automaton = WordAutomaton(lists)
    runs = {(k, j): words[i:j] for k, words in enumerate(lists) for j in range(13) for i in range(j)}
    assert runs
    for _ in range(200):
        run = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(1, 6))]
        state = 0
        for word in run:
            state = automaton.steps[state].get(automaton.numbers[word]) if state is not None else None
        ends = {(k, j) for k, words in enumerate(lists) for j in range(len(run), 13) if words[j - len(run):j] == run}
        assert (set(automaton.places[state]) if state else set()) == ends


@pytest.mark.parametrize("label", sorted(PASSAGES))
def test_changed_passages_are_still_found(label):
    scanner = LicenseScanner(NAMES, PASSAGES)
    for passage in PASSAGES[label]:
        words = passage.split()
        changed = " ".join(w for k, w in enumerate(words) if k != 7) if len(words) > 20 else passage
        n_before = len(licenses.words_of("Some words before. "))
        _, _, spans, score = scanner.scan(memoryview(f"Some words before. * {changed.upper()} And after.".encode()))
        assert [s[0] for s in spans] == [label]
        assert spans[0][1] == n_before and score > 0.8


def test_clean_and_repetitive_texts_have_no_passages():
    scanner = LicenseScanner(NAMES, PASSAGES)
    rng = random.Random(2)
    vocabulary = sorted({w.decode() for texts in PASSAGES.values() for t in texts for w in licenses.words_of(t)})
    text = " ".join(rng.choice(vocabulary) for _ in range(20_000)) + " this software and associated" * 5_000
    assert scanner.scan(memoryview(text.encode()))[2] == []
