"""Repairing the structure of conversations with the cheapest edits.

A repair is a derivation: "the first turns are settled and the last role was this one" follows from the
same about fewer turns, from an edit, and, if the next turn is to stay, from that turn. Knuth's agenda
finds the lightest derivation. It takes conclusions in the order of their cost, and of their edits where
costs are equal, and each one is final when it is taken.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardry.llm.rows import column

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What it costs on top to leave a truncated turn in.
TRUNCATED_COST = 5
#: The roles that may follow each one, by initial; a conversation may end after the assistant, or be empty.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
NAMES = {"u": "user", "a": "assistant"}


def faults(turns: Sequence[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text): blank, duplicate, truncated or none."""
    found, seen = [], set()
    for turn in turns:
        text = turn[1].rstrip(" \t\n\v\f\r")
        if not text:
            found.append("blank")
        elif turn in seen:
            found.append("duplicate")
        else:
            found.append(None if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def lightest_edits(roles: Sequence[str], found: Sequence[str | None]) -> tuple[int, str]:
    """Cost and edits, by initial, of the cheapest repair of turns with these roles and faults.

    Of equally cheap repairs, the one whose edits come first as text.
    """
    turn_stays = "turn"
    agenda = [(0, "", 0, "")]
    agenda += [(TRUNCATED_COST if fault else 0, "", at, turn_stays) for at, fault in enumerate(found) if fault in (None, "truncated")]
    heapq.heapify(agenda)
    final: dict[tuple[int, str], tuple[int, str]] = {}
    best: dict[tuple[int, str], tuple[int, str]] = {}

    def conclude(at: int, last: str, edit: str, *premises: tuple[int, str]) -> None:
        """Add a deduction; its weight is never below that of a premise."""
        value = sum(cost for cost, _ in premises) + COSTS[edit], "".join(edits for _, edits in premises) + edit
        if (at, last) not in final and value < best.get((at, last), (value[0] + 1, "")):
            best[at, last] = value
            heapq.heappush(agenda, (*value, at, last))

    def settle_turn(at: int, last: str) -> None:
        own, turn = final[at, last], final[at, turn_stays]
        if roles[at][:1] and roles[at][:1] in NEXT[last]:
            conclude(at + 1, roles[at][:1], KEEP, own, turn)
        for role in NEXT[last]:
            if role in NAMES:
                conclude(at + 1, role, REROLE, own, turn)

    while True:
        cost, edits, at, last = heapq.heappop(agenda)
        if (at, last) in final:
            continue
        final[at, last] = cost, edits
        if last == turn_stays:
            for before in NEXT:
                if (at, before) in final:
                    settle_turn(at, before)
            continue
        if at == len(roles) and last in ENDS:
            return cost, edits
        if at < len(roles):
            conclude(at + 1, last, DELETE, final[at, last])
            if (at, turn_stays) in final:
                settle_turn(at, last)
        for role in NEXT[last]:
            if role in NAMES:
                conclude(at, role, INSERT, final[at, last])


def apply_edits(turns: Sequence[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The repaired (role, text) turns. The role of a new or changed turn follows from the one before it."""
    out, rest, last = [], iter(turns), ""
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = NAMES[NEXT[last][-1]]
        out.append((role, text))
        last = role[0]
    return out


_REPAIRED = pa.struct(
    [
        *((name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")),
        ("edits", pa.string()),
        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
    ]
)


def repair_conversation(turns: list[tuple[str, str]]) -> dict[str, object]:
    found = faults(turns)
    cost, edits = lightest_edits([role for role, _ in turns], found)
    pairs = [a[:1] + b[:1] for (a, _), (b, _) in zip(turns, turns[1:])]
    repaired = [{"role": role, "text": text} for role, text in apply_edits(turns, edits)]
    counts = {fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")}
    return {**counts, "illegal": sum(pair not in ("su", "ua", "au") for pair in pairs), "cost": cost, "edits": edits, "turns": repaired}


def repair_conversations(
    messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, edits, turns) of each conversation.

    A whole conversation is empty, or has user and assistant in turn, after a system turn or none. The
    cheapest edits that get there are chosen: keep a turn, change its role, delete it, or insert an empty
    one. Blank turns and repeats of an earlier turn always go. ``gaps`` counts the turn numbers that are
    missing between the first and the last one.

    Turns are put in order of ``turn_col``, null first, ties by role and text. A null role or text counts
    as one space. A conversation is repaired as a whole, so it has to fit into one row.
    """

    @F.arrow_udf("struct<blank:bigint,duplicate:bigint,truncated:bigint,illegal:bigint,cost:bigint,edits:string,turns:array<struct<role:string,text:string>>>")
    def repaired(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chats in columns:
            rows = [repair_conversation([(t["role"], t["text"]) for t in chat]) for chat in chats.to_pylist()]
            yield pa.array(rows, _REPAIRED)

    turn, filled = column(turn_col), lambda c: F.coalesce(column(c), F.lit(" "))
    rows = F.sort_array(F.collect_list(F.struct(turn.alias("turn"), filled(role_col).alias("role"), filled(text_col).alias("text"))))
    chats = messages.groupBy(column(conv_col).alias("conv_id")).agg(rows.alias("rows"))
    numbers = F.filter(F.array_distinct(F.transform("rows", lambda r: r["turn"])), lambda n: n.isNotNull())
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("bigint")
    return chats.select("conv_id", gaps.alias("gaps"), repaired("rows").alias("found")).select("conv_id", "gaps", "found.*")
