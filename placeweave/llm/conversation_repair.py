"""Repairing the structure of conversations with the fewest, cheapest edits.

A whole conversation has at most one system turn, then user and assistant in
turn. Rows may be blank, repeated, cut off or out of place. A shortest-path
search over the rows, with one state per role that may come last, finds the
edits that restore the form, and keeps an audit of them: one letter per edit.

Audits of equal cost are told apart by their letters, so every state needs its
whole audit at hand. Audits share their beginnings as linked nodes, each with
the hash of its letters and links to its ancestors 1, 2, 4, ... steps back. Two
audits are compared by searching for their longest common beginning in as many
steps as its length has bits. There both must meet in one node, which shows
that no two different beginnings had the same hash; otherwise they are spelled
out.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.llm.links import by_group

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED = 3  # for each truncated row that stays
WHITE_SPACE = " \t\n\v\f\r"
STOPS = ".!?"

# What came last: nothing yet, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
ROLES = {"u": "user", "a": "assistant"}
IN_ORDER = {"su", "ua", "au"}
PRIME, BASE = 2**61 - 1, 1_000_003

REPAIR = pa.schema([
    ("conv_id", pa.int64()), *[(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
    ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
])
REPAIR_DDL = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired array<struct<role: string, text: string>>"
)


class Audit:
    """A sequence of edits, linked to the one it continues."""

    __slots__ = ("letter", "length", "cost", "hash", "back")

    def __init__(self, before: Audit | None, letter: str, cost: int) -> None:
        self.letter = letter
        if before is None:
            self.length, self.cost, self.hash, self.back = 0, cost, 0, []
            return
        self.length, self.cost = before.length + 1, before.cost + cost
        self.hash = (before.hash * BASE + ord(letter)) % PRIME
        self.back = back = [before]
        while len(back[-1].back) >= len(back):
            back.append(back[-1].back[len(back) - 1])

    def first(self, length: int) -> Audit:
        """The audit of the first ``length`` edits."""
        node = self
        while (more := node.length - length) > 0:
            node = node.back[more.bit_length() - 1]
        return node

    def letters(self) -> str:
        found, node = [], self
        while node.length:
            found.append(node.letter)
            node = node.back[0]
        return "".join(reversed(found))


def comes_first(a: Audit, b: Audit) -> bool:
    """Whether the letters of ``a`` come before those of ``b``."""
    shorter = min(a.length, b.length)
    x, y = a.first(shorter), b.first(shorter)
    if x.hash == y.hash:
        return a.length < b.length if x is y else a.letters() < b.letters()
    for step in range(shorter.bit_length() - 1, -1, -1):
        if step < len(x.back) and x.back[step].hash != y.back[step].hash:
            x, y = x.back[step], y.back[step]
    return x.letter < y.letter if x.back[0] is y.back[0] else a.letters() < b.letters()


def better(a: Audit | None, b: Audit | None) -> Audit | None:
    """The cheaper of two audits, on equal cost the one whose letters come first."""
    if a is None or b is None:
        return a or b
    if a.cost != b.cost:
        return a if a.cost < b.cost else b
    return a if comes_first(a, b) else b


def with_insertions(last: list[Audit | None]) -> list[Audit | None]:
    """Also reach states by adding an empty user turn, an assistant turn or both."""
    for into, origins in ((USER, (START, SYSTEM, ASSISTANT)), (ASSISTANT, (USER,))):
        for origin in origins:
            if last[origin]:
                last[into] = better(last[into], Audit(last[origin], INSERT, COST[INSERT]))
    return last


def cheapest_edits(rows: Iterable[tuple[str, str | None]]) -> Audit:
    """The cheapest edits for ``rows`` of role initial and fault, and of those
    the ones whose letters come first."""
    last = with_insertions([Audit(None, "", 0), None, None, None])
    for initial, fault in rows:
        after: list[Audit | None] = [None] * 4
        for state, audit in enumerate(last):
            if audit is None:
                continue
            after[state] = better(after[state], Audit(audit, DELETE, COST[DELETE]))
            if fault in ("blank", "duplicate"):
                continue
            extra = TRUNCATED if fault else 0
            wanted, into = NEXT[state]
            letter = KEEP if initial == wanted else REROLE
            after[into] = better(after[into], Audit(audit, letter, COST[letter] + extra))
            if state == START and initial == "s":
                after[SYSTEM] = better(after[SYSTEM], Audit(audit, KEEP, extra))
        last = with_insertions(after)
    return better(last[START], last[ASSISTANT])


def apply_edits(turns: Iterable[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The turns that are left after the edits of ``audit``."""
    rows, state, repaired = iter(turns), START, []
    for letter in audit:
        role, text = ("", "") if letter == INSERT else next(rows)
        if letter == DELETE:
            continue
        if letter == KEEP and state == START and role[:1] == "s":
            state = SYSTEM
        else:
            wanted, state = NEXT[state]
            role = role if letter == KEEP else ROLES[wanted]
        repaired.append({"role": role, "text": text})
    return repaired


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each turn, if any."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(WHITE_SPACE)
        found.append("blank" if not text else "duplicate" if turn in seen else None if text[-1] in STOPS else "truncated")
        seen.add(turn)
    return found


def repair(conversation: pa.Table) -> pa.RecordBatch:
    turns = list(zip(conversation.column("role").to_pylist(), conversation.column("text").to_pylist()))
    numbers = {n for n in conversation.column("turn").to_pylist() if n is not None}
    found, initials = faults(turns), [role[:1] for role, _ in turns]
    best = cheapest_edits(zip(initials, found))
    audit = best.letters()
    row = {
        "conv_id": conversation.column("conv_id")[0].as_py(), "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in IN_ORDER for a, b in zip(initials, initials[1:])),
        "cost": best.cost, "audit": audit, "repaired": apply_edits(turns, audit),
    }
    return pa.RecordBatch.from_pylist([row], schema=REPAIR)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair ``turns`` (conv_id, turn, role, text); one row per conversation.

    Returns how many turn numbers are missing (``gaps``), how many turns are
    ``blank``, ``duplicate`` (said before in the conversation) or ``truncated``
    (not ended by a full stop, ``!`` or ``?``), how many neighbours are out of
    order (``illegal``), the ``cost`` and ``audit`` of the edits, and the
    ``repaired`` turns. Edits keep (K), delete (D) or change the role of a turn
    (R), or insert an empty one (I).

    Turns come in order of ``turn``, nulls first, then of role and text. A null
    role or text counts as one space, so the turn is given a role, or deleted.
    Repeated rows are duplicates. Rows without a conv_id form one conversation.
    Other columns are ignored. Conversations are sorted, not grouped, so a task
    holds one conversation at a time."""
    space = lambda c: F.coalesce(c, F.lit(" ")).alias(c)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), space("role"), space("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(by_group(["conv_id"], repair), REPAIR_DDL)
