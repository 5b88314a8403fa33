"""Conversation repair against trying every sequence of edits.

All turns are made up for the tests.
"""

import hashlib
import itertools
import random
import re

import pytest

from lamina.llm.conversations import cheapest_edits, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")


def all_edits(initials, faults):
    """The cheapest (cost, letters) over every sequence with up to three insertions."""
    n, best = len(initials), None
    for edits in itertools.product("DKR", repeat=n):
        if any(f in ("blank", "duplicate") and e != "D" for e, f in zip(edits, faults)):
            continue
        cost = sum({"D": 2, "K": 0, "R": 1}[e] + (5 if f == "truncated" and e != "D" else 0) for e, f in zip(edits, faults))
        for inserted in range(4):
            for places in itertools.combinations_with_replacement(range(n + 1), inserted):
                letters, roles = "", []
                for i in range(n + 1):
                    letters += "I" * places.count(i)
                    roles += [None] * places.count(i)
                    if i < n:
                        letters += edits[i]
                        roles += [] if edits[i] == "D" else [initials[i] if edits[i] == "K" else None]
                if best is not None and (cost + 5 * inserted, letters) >= best:
                    continue
                # A free role is the one that its place asks for.
                opened = bool(roles) and roles[0] == "s"
                wanted = ("s" if opened else "") + "".join("ua"[k % 2] for k in range(len(roles) - opened))
                if SOUND.fullmatch(wanted) and all(r in (None, w) for r, w in zip(roles, wanted)):
                    best = cost + 5 * inserted, letters
    return best


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(3)
    cases = [([], []), (["s"], [None]), (["a"], ["truncated"]), ([" "], [None]), (["", "x"], [None, "blank"])]
    for _ in range(250):
        n = rng.randint(1, 5)
        cases.append(([rng.choice("suaua ") for _ in range(n)], [rng.choice([None, None, None, "truncated", "blank", "duplicate"]) for _ in range(n)]))
    for initials, faults in cases:
        assert cheapest_edits(initials, faults) == all_edits(initials, faults), (initials, faults)


def test_a_long_conversation():
    cost, audit = cheapest_edits(["u", "a", "a"] * 3000, [None] * 9000)
    assert len(audit.replace("I", "")) == 9000 and cost == sum({"D": 2, "I": 5, "K": 0, "R": 1}[e] for e in audit)


@pytest.fixture(scope="module")
def reports(spark):
    whole = [("system", "Be brief."), ("user", "Why?"), ("assistant", "Because.")]
    turns = [(1, i, *t) for i, t in enumerate(whole)]
    turns += [(2, None, "user", "First.\n"), (2, 4, "user", "Next!"), (2, 4, "user", "Next!"), (2, 9, "assistant", "x" * 2_500_000), (3, 7, None, None), (None, 1, "user", "Hi."), (None, 2, "assistant", "Hello")]
    df = spark.createDataFrame([(*t, "x", 1) for t in turns], "conv_id long, turn long, role string, text string, audit string, opens int")
    others = spark.createDataFrame([(1,), (8,)], "conv_id long")
    return {r.conv_id: r for r in repair_conversations(df, others).collect()}


def test_reports(reports):
    counts = {k: tuple(r)[1:8] for k, r in reports.items()}
    assert counts == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        # Turns 5 to 8 are missing; one user turn too many, a copy and an answer that is cut off.
        2: (4, 0, 1, 1, 2, 5, "KRD" + "D"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        8: (0, 0, 0, 0, 0, 0, ""),
        None: (0, 0, 0, 1, 0, 4, "DD"),
    }


def test_mended_texts(reports):
    said = {1: "system:Be brief.\nuser:Why?\nassistant:Because.", 2: "user:First.\n\nassistant:Next!", 3: "", 8: "", None: ""}
    assert {k: r.repaired_sha256 for k, r in reports.items()} == {k: hashlib.sha256(t.encode()).hexdigest() for k, t in said.items()}


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_conversations(none).isEmpty()
