"""Conversation repair against a search through all edits."""

import random
import re

import plain

from stewardry.llm.queries import repair_digests
from stewardry.llm.repair import apply_edits, faults, lightest_edits, repair_conversations


def all_repairs(roles, found, most_inserts=3):
    """(cost, edits) of every repair with few enough inserts, by trying each one."""
    out = []

    def go(at, cost, edits, initials, inserts):
        if at == len(roles) and re.fullmatch("(s?(ua)+)?", initials):
            out.append((cost, edits))
        if inserts < most_inserts:
            for role in "ua":
                go(at, cost + 5, edits + "I", initials + role, inserts + 1)
        if at == len(roles):
            return
        go(at + 1, cost + 2, edits + "D", initials, inserts)
        if found[at] in (None, "truncated"):
            more = 5 if found[at] else 0
            go(at + 1, cost + more, edits + "K", initials + (roles[at][:1] or "?"), inserts)
            for role in "ua":
                go(at + 1, cost + more + 1, edits + "R", initials + role, inserts)

    go(0, 0, "", "", 0)
    return out


def test_edits_are_the_cheapest_and_the_first_of_those():
    rng = random.Random(6)
    for _ in range(400):
        n = rng.randrange(5)
        roles = [rng.choice(["user", "assistant", "system", "", " ", "tool"]) for _ in range(n)]
        found = [rng.choice([None, None, None, "truncated", "blank", "duplicate"]) for _ in range(n)]
        assert lightest_edits(roles, found) == min(all_repairs(roles, found))


def test_faults_in_order():
    # Made-up turns.
    turns = [("user", "Hi."), ("user", "Hi."), ("assistant", "Hi. "), ("user", " \t"), ("user", "and then"), ("user", "and then"), ("user", "é")]
    assert faults(turns) == [None, "duplicate", None, "blank", "truncated", "duplicate", "truncated"]


def test_long_conversations():
    turns = [(("user", "assistant")[k % 2], f"Line {k}.") for k in range(3000)]
    turns.insert(1000, ("user", ""))
    cost, edits = lightest_edits([role for role, _ in turns], faults(turns))
    assert (cost, edits) == (2, "K" * 1000 + "D" + "K" * 2000)
    assert len(apply_edits(turns, edits)) == 3000


def test_conversations_are_repaired_whole(spark):
    # Made-up turns: out of order, without a number, role or text, and a conversation that has lost all of them.
    rows = [
        (1, 5, "assistant", "Yes."), (1, 2, "user", "Is it?"), (1, None, "system", "Be kind."), (1, 9, "user", "Good"),
        (2, 0, None, "Hello."), (2, 1, "assistant", None), (2, 1, "assistant", "Hello!"), (4, None, "assistant", "Well."),
    ]
    messages = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(3)
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,)], "conv_id bigint")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_digests(messages, ids).collect()}
    assert found == {
        1: (5, 0, 0, 1, 0, 2, "KKKD", plain.sha("system:Be kind.\nuser:Is it?\nassistant:Yes.")),
        2: (0, 1, 0, 0, 2, 3, "RDK", plain.sha("user:Hello.\nassistant:Hello!")),
        3: (0, 0, 0, 0, 0, 0, "", plain.sha("")),
        4: (0, 0, 0, 0, 0, 2, "D", plain.sha("")),
    }
    assert repair_conversations(messages.limit(0)).collect() == []
