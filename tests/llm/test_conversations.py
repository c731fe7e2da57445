"""Conversation repair against a search of all edits. All turns are made up for the tests."""

import random
from hashlib import sha256
from itertools import product

from batchlens.llm import conversations
from batchlens.llm.conversations import Repair

FAULTS = {None: 0, "truncated": 5}


def cheapest(turns):
    """All edits of some turns, at most one insertion before each and two at the end, tried in full."""
    best = None
    for plan in product(*[["D"] if t[2] in ("blank", "duplicate") else ["D", "K", "R"] for t in turns]):
        for gaps in product(range(3), repeat=len(turns) + 1):
            if sum(gaps) > 3:
                continue
            roles, letters, cost, sound = [], "", 0, True
            system = False
            for i, letter in enumerate([*plan, ""]):
                for edit in ["I"] * gaps[i] + [letter]:
                    letters += edit
                    expected = "a" if (len(roles) - system) % 2 else "u"
                    if edit == "I":
                        cost += 5
                        roles.append(expected)
                    elif edit == "D":
                        cost += 2
                    elif edit in ("K", "R"):
                        role = expected if edit == "R" else turns[i][0][:1]
                        if role == "s" and not roles:
                            system = True
                        elif role != expected:
                            sound = False
                        roles.append(role)
                        cost += (edit == "R") + FAULTS[turns[i][2]]
            if sound and (not roles or (len(roles) - system) % 2 == 0 and len(roles) > system):
                best = min(best or (cost, letters), (cost, letters))
    return best


def test_edits_are_the_cheapest_and_the_first_of_these():
    rng = random.Random(4)
    for _ in range(250):
        turns = [(rng.choice(["user", "user", "assistant", "assistant", "system", " ", "tool"]), str(i),
                  rng.choice([None] * 6 + ["blank", "truncated", "truncated"])) for i in range(rng.randint(1, 5))]
        repair = Repair()
        edits = [e for t in turns for e in repair.add(*t)] + list(repair.finish())
        assert (repair.cost, "".join(letter for letter, _ in edits)) == cheapest(turns), turns


def test_settled_edits_leave_memory():
    repair, given = Repair(), 0
    for i in range(5000):
        given += len(list(repair.add("user" if i % 2 == 0 else "assistant", f"turn {i}.", "truncated" if i % 97 == 0 else None)))
        assert i - given < 12
    # Nothing but the end tells which user turn of an unbroken row has to go, so all stay open.
    one_sided = Repair()
    assert sum(len(list(one_sided.add("user", "and?", None))) for _ in range(3001)) == 0
    letters = "".join(letter for letter, _ in one_sided.finish())
    assert letters == "D" + "KR" * 1500


def test_reports_and_turns(spark):
    rows = [(1, 0, "system", "Be kind.", 9), (1, 1, "user", "Hi!", 9), (1, 2, "assistant", "Hello.", 9),
            (2, 0, "user", "Why?", 9), (2, 3, "user", "Why?", 9), (2, 4, "assistant", "Because", 9), (2, 5, "assistant", "So.", 9),
            (3, None, None, None, 9), (3, 7, "assistant", "\t\n", 9),
            (None, 1, "user", "No id.", 9), (None, 2, "assistant", "x" * 200_000 + ".", 9),
            (4, 1, "assistant", "B.", 9), (4, 1, "user", "A?", 9)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, fault int").repartition(3)
    got = {r.conv_id: r for r in conversations.repair_report(turns).collect()}
    digest = lambda lines: sha256("\n".join(lines).encode()).hexdigest()
    assert tuple(got[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", digest(["system:Be kind.", "user:Hi!", "assistant:Hello."]))
    assert tuple(got[2])[1:] == (2, 0, 1, 1, 2, 4, "KDDK", digest(["user:Why?", "assistant:So."]))
    assert tuple(got[3])[1:] == (0, 2, 0, 0, 1, 4, "DD", digest([]))
    assert got[None].audit == "KK" and got[None].cost == 0
    # Turns of one number stand by role: the assistant's comes first here.
    assert (got[4].gaps, got[4].illegal, got[4].cost, got[4].audit) == (0, 0, 2, "RR")
    steps = conversations.repair_conversations(turns).filter("conv_id in (2, 4)").collect()
    assert sorted(tuple(r) for r in steps) == [
        (2, 0, "K", "user", "Why?"), (2, 1, "D", "user", "Why?"), (2, 2, "D", "assistant", "Because"),
        (2, 3, "K", "assistant", "So."), (4, 0, "R", "user", "B."), (4, 1, "R", "assistant", "A?")]
    assert conversations.repair_report(turns.limit(0)).collect() == []
