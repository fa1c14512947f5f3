"""Conversation repair against a search through all edits. All turns are made up for the test."""

import itertools
import os
import random
import re

from placeweave.llm import conversation_repair as cr

FORM = re.compile(r"(s?(ua)+)?")


def all_edits(rows):
    """The cheapest audit by trying every edit of every row, with up to two
    turns inserted at each place."""
    best = None
    options = [[("D", 4, "")] if fault in ("blank", "duplicate") else
               [("D", 4, ""), ("K", 3 * bool(fault), initial), ("R", 3 + 3 * bool(fault), "u"), ("R", 3 + 3 * bool(fault), "a")] for initial, fault in rows]
    added = [("", 0, ""), ("I", 3, "u"), ("I", 3, "a"), ("II", 6, "ua"), ("II", 6, "au")]
    slots = [added]
    for option in options:
        slots += [option, added]
    for chosen in itertools.product(*slots):
        letters, cost, roles = ("".join(c[0] for c in chosen), sum(c[1] for c in chosen), "".join(c[2] for c in chosen))
        if FORM.fullmatch(roles) and (best is None or (cost, letters) < best):
            best = cost, letters
    return best


def test_cheapest_edits_equal_trying_everything():
    draw = random.Random(5)
    for _ in range(250):
        rows = [(draw.choice("uuaas "), draw.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(draw.randint(0, 3))]
        found = cr.cheapest_edits(rows)
        assert (found.cost, found.letters()) == all_edits(rows), rows


def plain_edits(rows):
    """The same search with whole strings, for long conversations."""
    last = {cr.START: (0, "")}

    def insert(last):
        for into, origins in ((cr.USER, (cr.START, cr.SYSTEM, cr.ASSISTANT)), (cr.ASSISTANT, (cr.USER,))):
            for o in origins:
                if o in last:
                    last[into] = min(last.get(into, (1e9, "")), (last[o][0] + 3, last[o][1] + "I"))
        return last

    last = insert(last)
    for initial, fault in rows:
        after = {}
        for state, (cost, audit) in last.items():
            steps = [(state, 4, "D")]
            if fault not in ("blank", "duplicate"):
                wanted, into = cr.NEXT[state]
                steps.append((into, (0 if initial == wanted else 3) + 3 * bool(fault), "K" if initial == wanted else "R"))
                if state == cr.START and initial == "s":
                    steps.append((cr.SYSTEM, 3 * bool(fault), "K"))
            for into, more, letter in steps:
                after[into] = min(after.get(into, (1e9, "")), (cost + more, audit + letter))
        last = insert(after)
    return min(last[s] for s in (cr.START, cr.ASSISTANT) if s in last)


def test_long_conversations_and_equal_hashes(monkeypatch):
    draw = random.Random(6)
    rows = [(draw.choice("uas"), draw.choice([None, None, "truncated", "duplicate"])) for _ in range(700)]
    expected = plain_edits(rows)
    for prime in (cr.PRIME, 7, 1):  # a small modulus makes different audits share hashes
        monkeypatch.setattr(cr, "PRIME", prime)
        found = cr.cheapest_edits(rows)
        assert (found.cost, found.letters()) == expected


def test_faults_and_repair(spark):
    schema = "conv_id long, turn long, role string, text string, audit string, `cost` int"
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello. \n"),
        (2, 5, "assistant", "cut off"), (2, None, None, "Who?"), (2, 6, "user", None), (2, 7, "user", "\t"),
        (None, 1, "user", "x" * 100_000 + "."), (None, 2, "assistant", "Yes."),
    ]
    got = {r.conv_id: r for r in cr.repair_conversations(spark.createDataFrame([(*r, "extra", 1) for r in rows], schema)).collect()}
    one, two, none = got[1], got[2], got[None]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 0, 1, 0, 1, 4, "KKDK")
    assert [tuple(t) for t in one.repaired] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello. \n")]
    assert (two.gaps, two.blank, two.duplicate, two.truncated, two.illegal, two.cost, two.audit) == (0, 2, 0, 1, 2, 14, "RKDD")
    assert [tuple(t) for t in two.repaired] == [("user", "Who?"), ("assistant", "cut off")]
    assert (none.cost, none.audit, len(none.repaired)) == (0, "KK", 2)
    assert cr.repair_conversations(spark.createDataFrame([], schema)).count() == 0


def test_given_tables(spark, data_root):
    for folder in ("sf0.001", "odd"):
        turns = spark.read.parquet(os.path.join(data_root, folder, "conversations.parquet"))
        own = {}
        for r in sorted(turns.collect(), key=lambda r: (r.turn is not None, r.turn or 0, r.role or " ", r.text or " ")):
            own.setdefault(r.conv_id, []).append((r.role or " ", r.text or " "))
        got = cr.repair_conversations(turns).collect()
        assert sorted(r.conv_id for r in got) == sorted(own)
        for r in got:
            found = cr.faults(own[r.conv_id])
            assert (r.cost, r.audit) == plain_edits([(role[:1], fault) for (role, _), fault in zip(own[r.conv_id], found)])
            assert FORM.fullmatch("".join(t.role[:1] for t in r.repaired))
