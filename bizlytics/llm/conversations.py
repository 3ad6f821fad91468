"""Repair the structure of conversations with as few edits as possible, and say which edits.

A sound conversation is an optional system turn, then user and assistant turns in alternation, ending with the
assistant. Turns can be kept (K), given the other role (R), deleted (D) or inserted (I), each at a cost.
A dynamic program over the turns keeps the cheapest list of edits for each role that may come last. The
lists share their beginnings as linked nodes. Of equally cheap lists the first in ASCII order wins; the
place where two lists part is found by rolling hashes over ancestors at power-of-two distances.

Edits that all remaining lists agree on are settled at once, so that a very long conversation is read as a
stream and only its last turns are in memory.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

#: What comes last so far: nothing, a system turn, a user turn or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: For each kind of turn, what it may follow.
MAY_FOLLOW = {SYSTEM: (NOTHING,), USER: (NOTHING, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
KIND = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLE = {USER: "user", ASSISTANT: "assistant"}

#: Turns after which the settled edits are looked for.
SETTLE_EVERY = 512

_PRIME = 2**61 - 1
_BASE = 0x1F3D5B79A2C4E687 % _PRIME


class EditLists:
    """Lists of edit letters as nodes that point to the node of the list without its last letter.

    Node 0 is the empty list.
    """

    def __init__(self) -> None:
        self.letters, self.before, self.depth, self.hashes = [""], [0], [0], [0]
        self.known: list[list[int] | None] = [[]]

    def add(self, before: int, letter: str) -> int:
        self.letters.append(letter)
        self.before.append(before)
        self.depth.append(self.depth[before] + 1)
        self.hashes.append((self.hashes[before] * _BASE + ord(letter)) % _PRIME)
        self.known.append(None)
        return len(self.letters) - 1

    def ancestors(self, node: int) -> list[int]:
        """The nodes 1, 2, 4, ... letters before a node; made when first asked for, as few lists are ever compared."""
        missing = []
        while self.known[node] is None:
            missing.append(node)
            node = self.before[node]
        for node in reversed(missing):
            up = [self.before[node]]
            while len(further := self.known[up[-1]]) >= len(up):
                up.append(further[len(up) - 1])
            self.known[node] = up
        return self.known[node]

    def at_depth(self, node: int, depth: int) -> int:
        while (left := self.depth[node] - depth) > 0:
            node = self.ancestors(node)[left.bit_length() - 1]
        return node

    def text(self, node: int, stop: int = 0) -> str:
        """The letters after the node ``stop`` up to and with ``node``."""
        out = []
        while node != stop:
            out.append(self.letters[node])
            node = self.before[node]
        return "".join(reversed(out))

    def is_less(self, a: int, b: int) -> bool:
        """Whether list a comes before list b in ASCII order."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self.at_depth(a, depth), self.at_depth(b, depth)
        if self.hashes[x] == self.hashes[y]:
            start = self.last_shared(x, y)
            left, right = self.text(a, start), self.text(b, start)
            return left < right
        for k in reversed(range(len(self.ancestors(x)))):
            if k < len(self.ancestors(x)):
                up, other = self.ancestors(x)[k], self.ancestors(y)[k]
                if self.hashes[up] != self.hashes[other]:
                    x, y = up, other
        # The letters of x and y differ, and by their hashes nothing before does. Different nodes there may still
        # be a collision of hashes, so their letters are compared.
        before, other = self.before[x], self.before[y]
        if before != other:
            start = self.last_shared(before, other)
            left, right = self.text(before, start), self.text(other, start)
            if left != right:
                return left < right
        return self.letters[x] < self.letters[y]

    def last_shared(self, a: int, b: int) -> int:
        """The last node that two lists of the same length share."""
        while a != b:
            a, b = self.before[a], self.before[b]
        return a


@dataclass(slots=True)
class Turn:
    role: str
    text: str
    repeated: bool

    @property
    def fault(self) -> str | None:
        last = self.text.rstrip(SPACE)[-1:]
        return "blank" if not last else "duplicate" if self.repeated else "truncated" if last not in SENTENCE_ENDS else None


@dataclass
class Repair:
    """The repair of one conversation, turn by turn; ``finish`` completes it."""

    keep_turns: bool = False
    lists: EditLists = field(default_factory=EditLists)
    best: dict[int, tuple[int, int]] = field(default_factory=lambda: {NOTHING: (0, 0)})
    waiting: deque[Turn] = field(default_factory=deque)
    audit: list[str] = field(default_factory=list)
    repaired: list[tuple[str, str, str]] = field(default_factory=list)
    counts: dict[str, int] = field(default_factory=lambda: dict.fromkeys(("turns", "blank", "duplicate", "truncated", "illegal"), 0))

    def __post_init__(self) -> None:
        self.digest, self.written, self.last, self.last_role = hashlib.sha256(), 0, NOTHING, None
        self._insert()

    def _offer(self, offers: dict[int, tuple[int, int, str]], kind: int, cost: int, before: int, letter: str) -> None:
        """Note an edit list that ends in ``kind`` if it is the best one so far."""
        known = offers.get(kind)
        if known is not None and known[0] == cost:
            if not self.lists.is_less(self.lists.add(before, letter), self.lists.add(known[1], known[2])):
                return
        elif known is not None and known[0] < cost:
            return
        offers[kind] = (cost, before, letter)

    def _insert(self) -> None:
        """Let a user or assistant turn be inserted after the edits so far."""
        for kind in (USER, ASSISTANT, USER):
            offers: dict[int, tuple[int, int, str]] = {}
            for before in MAY_FOLLOW[kind]:
                if before in self.best:
                    cost, node = self.best[before]
                    self._offer(offers, kind, cost + INSERT_COST, node, "I")
            if kind in offers:
                cost, node, letter = offers[kind]
                old = self.best.get(kind)
                if old is None or cost <= old[0]:
                    new = self.lists.add(node, letter)
                    if old is None or cost < old[0] or self.lists.is_less(new, old[1]):
                        self.best[kind] = (cost, new)

    def add(self, turn: Turn) -> None:
        fault, initial = turn.fault, turn.role[:1]
        self.counts["turns"] += 1
        if fault:
            self.counts[fault] += 1
        if self.last_role is not None and self.last_role + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.last_role = initial
        offers: dict[int, tuple[int, int, str]] = {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for before, (cost, node) in self.best.items():
            self._offer(offers, before, cost + DELETE_COST, node, "D")
            if fault not in ("blank", "duplicate"):
                for kind in (SYSTEM, USER, ASSISTANT):
                    if before in MAY_FOLLOW[kind]:
                        if KIND.get(initial) == kind:
                            self._offer(offers, kind, cost + extra, node, "K")
                        elif kind != SYSTEM:
                            self._offer(offers, kind, cost + extra + REROLE_COST, node, "R")
        self.best = {kind: (cost, self.lists.add(node, letter)) for kind, (cost, node, letter) in offers.items()}
        self._insert()
        # From an assistant turn on, everything can go on as from the other two, but for one system turn to delete.
        least = self.best[ASSISTANT][0] if ASSISTANT in self.best else None
        for kind, more in ((NOTHING, DELETE_COST), (SYSTEM, 0)):
            if least is not None and kind in self.best and self.best[kind][0] > least + more:
                del self.best[kind]
        self.waiting.append(turn)
        if self.counts["turns"] % SETTLE_EVERY == 0:
            self._settle()

    def _settle(self) -> None:
        """Apply the edits that all lists begin with, and keep only the nodes after them."""
        lists, ends = self.lists, [node for _, node in self.best.values()]
        shared = lists.at_depth(ends[0], min(lists.depth[n] for n in ends))
        for end in ends[1:]:
            shared = lists.last_shared(shared, lists.at_depth(end, lists.depth[shared]))
        self._apply(lists.text(shared))
        needed: set[int] = set()
        for node in ends:
            while node != shared and node not in needed:
                needed.add(node)
                node = lists.before[node]
        kept, moved = EditLists(), {shared: 0}
        for node in sorted(needed):
            moved[node] = kept.add(moved[lists.before[node]], lists.letters[node])
        self.lists = kept
        self.best = {kind: (cost, moved[node]) for kind, (cost, node) in self.best.items()}

    def _apply(self, edits: str) -> None:
        self.audit.append(edits)
        for edit in edits:
            turn = Turn("", "", False) if edit == "I" else self.waiting.popleft()
            if edit == "D":
                continue
            after = USER if self.last != USER else ASSISTANT
            role = turn.role if edit == "K" else ROLE[after]
            self.last = KIND[role[0]]
            self.digest.update((("\n" if self.written else "") + f"{role}:{turn.text}").encode())
            self.written += 1
            if self.keep_turns:
                self.repaired.append((edit, role, turn.text))

    def finish(self) -> int:
        """Apply the cheapest edits; returns their cost."""
        ends = [self.best[kind] for kind in (NOTHING, ASSISTANT) if kind in self.best]
        cost, node = ends[0]
        for other, end in ends[1:]:
            if other < cost or (other == cost and self.lists.is_less(end, node)):
                cost, node = other, end
        self._apply(self.lists.text(node))
        return cost


def _ordered(turns: DataFrame, ids: DataFrame | None, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Each conversation's turns next to each other and in order, marked if an earlier turn has the same role and text."""
    rows = turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(F.col(role_col).cast("string"), F.lit(" ")).alias("role"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit(" ")).alias("text"))
    # Copies are told apart by conversation, role and text, so a long conversation is spread over many tasks here.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.withColumn("repeated", F.row_number().over(same) > 1)
    if ids is not None:
        empty = ids.select(F.col(conv_col).cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(empty, allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "repeated")


def _conversations(batches: Iterator[pa.RecordBatch], keep_turns: bool) -> Iterator[tuple[int | None, int, Repair]]:
    """The id, the missing turn numbers and the repair of one conversation after the other."""
    repair, conv_id, first, last, distinct = None, None, None, None, 0
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "repeated"))
        for conv, turn, role, text, repeated in zip(*columns, strict=True):
            if repair is None or conv != conv_id:
                if repair is not None:
                    yield conv_id, 0 if first is None else last - first + 1 - distinct, repair
                repair, conv_id, first, last, distinct = Repair(keep_turns), conv, None, None, 0
            if role is None:
                continue  # only names the conversation
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            repair.add(Turn(role, text, repeated))
    if repair is not None:
        yield conv_id, 0 if first is None else last - first + 1 - distinct, repair


def audit_conversations(turns: DataFrame, ids: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                        role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the repaired turns.

    gaps counts the missing turn numbers. Each turn counts under its first fault: blank, duplicate (role and text
    seen earlier) or truncated (no sentence end). illegal counts neighbours whose roles may not follow each other.
    Blank and duplicate turns must be deleted. ``ids``, if given, names conversations to report even if they have no
    turns; these, and conversations of which nothing stays, get the digest of an empty text.

    Turns without a number come first. Turns with the same number are ordered by role and text. A null role or text
    counts as a space, and turns with a null conversation id form a conversation. Other columns are ignored. A very long conversation is
    one task's work, because its digest has to be made in order, but is never held in memory as a whole.
    """
    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for conv_id, gaps, repair in _conversations(batches, keep_turns=False):
            cost = repair.finish()
            rows.append({"conv_id": conv_id, "gaps": gaps, **repair.counts, "cost": cost, "audit": "".join(repair.audit),
                         "repaired_sha256": repair.digest.hexdigest()})
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    longs = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([(c, pa.int64()) for c in longs] + [("audit", pa.string()), ("repaired_sha256", pa.string()), ("turns", pa.int64())])
    return _ordered(turns, ids, conv_col, turn_col, role_col, text_col).mapInArrow(
        audit, ", ".join(f"{c} long" for c in longs) + ", audit string, repaired_sha256 string, turns long")


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """The repaired conversations: conv_id, turn (from 0), role, text and edit (K, R or I) of every turn that they have now.

    The same rules hold as for ``audit_conversations``. Conversations of which nothing stays have no rows.
    """
    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, _, repair in _conversations(batches, keep_turns=True):
            repair.finish()
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "turn": k, "role": role, "text": text, "edit": edit}
                                              for k, (edit, role, text) in enumerate(repair.repaired)], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
    return _ordered(turns, None, conv_col, turn_col, role_col, text_col).mapInArrow(
        repaired, "conv_id long, turn long, role string, text string, edit string")
