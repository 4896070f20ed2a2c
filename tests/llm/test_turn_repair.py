"""Repaired conversations against a search through all edits."""

import hashlib
import itertools
import random
import re

from riskloom.llm.turn_repair import Repair, repair_turns

ROLES = {"u": "user", "a": "assistant"}


def all_repairs(turns):
    """Every allowed edit of (role, text, fault) turns, with up to two inserts: (cost, letters, repaired turns)."""
    slots = []
    for role, text, fault in turns:
        options = [(2, "D", None)]
        if fault not in ("blank", "duplicate"):
            extra = 5 if fault == "truncated" else 0
            options += [(extra, "K", (role, text)), *((extra + 1, "R", (r, text)) for r in ROLES.values())]
        slots.append(options)
    for inserts in range(3):
        for places in itertools.combinations_with_replacement(range(len(turns) + 1), inserts):
            given = [s for i in range(len(turns) + 1) for s in
                     [[(5, "I", (r, "")) for r in ROLES.values()]] * places.count(i) + slots[i:i + 1]]
            for edits in itertools.product(*given):
                left = [e[2] for e in edits if e[2]]
                if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in left)):
                    yield sum(e[0] for e in edits), "".join(e[1] for e in edits), left


def test_the_cheapest_repair_is_found():
    chance = random.Random(5)
    for _ in range(250):
        turns = [(chance.choice(["system", "user", "assistant", "user", "tool"]), f"t{i}", chance.choice([None, None, "blank", "truncated"]))
                 for i in range(chance.randint(0, 5))]
        repair = Repair()
        for role, text, fault in turns:
            repair.add(role.encode(), text.encode(), fault == "blank", fault == "truncated")
        cost, letters, left = min(all_repairs(turns))
        assert repair.result() == (cost, letters, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()), turns


def test_long_conversations_keep_their_letters():
    chance = random.Random(6)
    turns = [(chance.choice(["user", "assistant"]), "x", chance.random() < 0.1, chance.random() < 0.2) for _ in range(3000)]
    short, wide = Repair(), Repair()
    wide.width = 4000  # never has to write letters down
    for role, text, gone, cut in turns:
        short.add(role.encode(), text.encode(), gone, cut)
        wide.add(role.encode(), text.encode(), gone, cut)
    assert short.width < 200 and wide.width == 4000
    assert short.result() == wide.result()


def test_faults_nulls_and_ties(spark):
    # chat turns made up for the test
    rows = [(1, 0, "user", "Hello."), (1, 1, "assistant", "Hi there"), (1, 4, "assistant", "Hi there."), (1, 4, "assistant", "Hi there."),
            (2, None, "user", "No number."), (2, 3, "assistant", None), (3, None, None, None), (4, 0, "system", "Be kind."), (4, 1, "user", " ok? \n"),
            (4, 2, "assistant", "Yes!")]
    found = {r.conv_id: r for r in repair_turns(spark.createDataFrame(
        [(*r, "extra") for r in rows], "conv_id long, turn int, role string, text string, fault string")).collect()}
    first = found[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal, first.cost, first.audit) == (2, 0, 1, 1, 2, 4, "KDKD")
    assert first.repaired_sha256 == hashlib.sha256(b"user:Hello.\nassistant:Hi there.").hexdigest()
    assert (found[2].gaps, found[2].blank, found[2].audit) == (0, 1, "DD")
    assert (found[3].gaps, found[3].blank, found[3].audit) == (0, 1, "D")
    assert (found[4].cost, found[4].audit, found[4].illegal) == (0, "KKK", 0)


def test_no_turns(spark):
    assert repair_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
