"""Conversation repair against trying all edits. All turns are made up, and many are faulty on purpose."""

import hashlib
import random

from bizlytics.llm import conversations
from bizlytics.llm.conversations import EditLists, Repair, Turn, audit_conversations, repair_conversations

SPACE = " \t\n\v\f\r"


def fault_of(turns, k):
    role, text = turns[k]
    last = text.rstrip(SPACE)[-1:]
    return "blank" if not last else "duplicate" if (role, text) in turns[:k] else "truncated" if last not in ".!?" else None


def all_repairs(turns):
    """The cheapest audit by growing every list of edits, most of which are dropped only at the end."""
    lists = {("", ""): 0}  # edits and the initials they give: cost
    def with_inserts(lists):
        out = dict(lists)
        for (audit, roles), cost in lists.items():
            for n in (1, 2):
                for new in ("u", "a", "ua", "au"):
                    if len(new) == n:
                        key = (audit + "I" * n, roles + new)
                        out[key] = min(out.get(key, 99999), cost + 5 * n)
        return {k: c for k, c in out.items() if fits(k[1])}

    def fits(roles):
        rest = roles[1:] if roles[:1] == "s" else roles
        return rest == ("ua" * len(rest))[:len(rest)]

    lists = with_inserts(lists)
    for k, (role, _) in enumerate(turns):
        fault, grown = fault_of(turns, k), {}
        for (audit, roles), cost in lists.items():
            edits = [("D", "", 2)]
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault == "truncated" else 0
                edits += [("K", role[:1], extra), ("R", "u", 1 + extra), ("R", "a", 1 + extra)]
            for letter, initial, more in edits:
                if letter != "K" or initial in ("s", "u", "a"):
                    key = (audit + letter, roles + initial)
                    grown[key] = min(grown.get(key, 99999), cost + more)
        lists = with_inserts({k: c for k, c in grown.items() if fits(k[1])})
    done = [(c, audit) for (audit, roles), c in lists.items() if roles in ("", "s") and roles == "" or roles[-1:] == "a"]
    return min(done)


def made_up(rng, n):
    texts = ["Fine.", "Good!", "cut off", " \n", "", "Why?  ", "Same.", "e", "Yes."]
    return [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool", " "]), rng.choice(texts) if rng.random() < 0.5 else f"No {rng.random()}.")
            for _ in range(n)]


def replayed(turns, audit):
    out, last, at = [], "", 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else turns[at]
        at += edit != "I"
        if edit == "D":
            continue
        role = role if edit == "K" else "assistant" if last == "u" else "user"
        out.append((role, text))
        last = role[0]
    assert at == len(turns)
    return out


def test_repairs_are_the_cheapest_and_least(spark):
    rng = random.Random(4)
    convs = {c: made_up(rng, rng.randint(1, 5)) for c in range(150)}
    rows = [(c, k, role, text, "x") for c, turns in convs.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    got = {r["conv_id"]: r for r in audit_conversations(table).collect()}
    repaired = {}
    for r in sorted(repair_conversations(table).collect(), key=lambda r: (r["conv_id"], r["turn"])):
        repaired.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert got.keys() == convs.keys()
    for c, turns in convs.items():
        row = got[c]
        assert (row["cost"], row["audit"]) == all_repairs(turns), turns
        faults = [fault_of(turns, k) for k in range(len(turns))]
        assert all(row[f] == faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert row["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        after = replayed(turns, row["audit"])
        assert repaired.get(c, []) == after
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in after).encode()).hexdigest()


def test_settling_early_changes_nothing(monkeypatch):
    rng = random.Random(8)
    turns = made_up(rng, 3_000)
    results = []
    for every in (10**9, 64, 1):
        monkeypatch.setattr(conversations, "SETTLE_EVERY", every)
        repair, seen, most = Repair(), set(), 0
        for turn in turns:
            repair.add(Turn(*turn, turn in seen))
            seen.add(turn)
            most = max(most, len(repair.waiting))
        cost = repair.finish()
        results.append((cost, "".join(repair.audit), repair.digest.hexdigest()))
        assert every > 64 or most < 300
    assert results[0] == results[1] == results[2]


def test_lists_compare_as_texts_even_if_all_hashes_collide(monkeypatch):
    rng = random.Random(6)
    for base in (conversations._BASE, 0):
        monkeypatch.setattr(conversations, "_BASE", base)
        lists, texts = EditLists(), [""]
        for _ in range(400):
            before = rng.randrange(max(0, len(texts) - 5), len(texts))
            letter = rng.choice("DIK")
            assert lists.add(before, letter) == len(texts)
            texts.append(texts[before] + letter)
        for _ in range(3_000):
            a, b = rng.randrange(len(texts)), rng.randrange(len(texts))
            assert lists.text(a) == texts[a]
            assert base == 0 or lists.is_less(a, b) == (texts[a] < texts[b])


def test_odd_conversations(spark):
    rows = [(1, None, "user", "Hi."), (1, 5, None, "Well."), (1, 9, "assistant", None), (1, 9, "assistant", None), (None, 1, "user", "Hm."),
            (None, 2, "assistant", "Yes."), (3, None, "user", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(1,), (3,), (7,), (7,)], "conv_id long")
    got = {r["conv_id"]: r for r in audit_conversations(table, ids).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert {c: (r["gaps"], r["blank"], r["illegal"], r["cost"], r["audit"]) for c, r in got.items()} == {
        1: (3, 2, 3, 5, "KRDD"), None: (0, 0, 0, 0, "KK"), 3: (0, 1, 0, 2, "D"), 7: (0, 0, 0, 0, "")}
    assert got[3]["repaired_sha256"] == got[7]["repaired_sha256"] == empty
    assert audit_conversations(table.limit(0)).count() == 0
