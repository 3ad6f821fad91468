"""Frequent sequences against trying all of them, on made-up events."""

import datetime as dt
import random
from pathlib import Path

from bizlytics.operators.sequences import frequent_sequences


def follows(days, items):
    """Whether the items can be found on later and later days."""
    last = -1
    for item in items:
        later = [d for d, i in days if i == item and d > last]
        if not later:
            return False
        last = min(later)
    return True


def test_all_frequent_sequences_are_found(spark):
    rng = random.Random(7)
    events = {c: {(rng.randrange(12), rng.choice("aabbcd")) for _ in range(rng.randint(6, 20))} for c in range(30)}
    rows = [(c, dt.date(2021, 1, 1 + d), i) for c, days in events.items() for d, i in days]
    df = spark.createDataFrame(rows + rows[:20], "who long, day date, item string")
    got = {tuple(r["items"]): (r["followers"], r["support"]) for r in frequent_sequences(df, "who", "item", "day", 0.4).collect()}
    expected, grown = {}, [(i,) for i in "abcd"]
    while grown:
        longer = []
        for items in grown:
            n = sum(follows(days, items) for days in events.values())
            if n / 30 >= 0.4:
                longer += [(*items, i) for i in "abcd"]
                if len(items) > 1:
                    expected[items] = (n, n / 30)
        grown = longer
    assert got == expected and max(map(len, got)) > 2
    assert frequent_sequences(df.limit(0), "who", "item", "day", 0.4).count() == 0


def test_search_keeps_no_rows_of_its_rounds_in_files(spark):
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(folder.rglob("*"))
    rows = [(c, dt.date(2021, 1, 1 + d), "ab"[d % 2]) for c in range(20) for d in range(6)]
    rows += [(None, dt.date(2021, 1, 1), "a"), (20, None, "a"), (20, dt.date(2021, 1, 1), "b")]
    df = spark.createDataFrame(rows, "who long, day date, item string")
    found = {tuple(r["items"]): r["followers"] for r in frequent_sequences(df, "who", "item", "day", 20 / 22).collect()}
    assert found[tuple("ababab")] == 20 and ("a", "a", "a", "a") not in found
    assert set(folder.rglob("*")) == before
