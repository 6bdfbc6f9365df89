"""Conversation repair against a plain search that keeps whole strings of edits. All turns are made up for the tests."""

from __future__ import annotations

import random

import pytest

from gridcarbon.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, part string, keys long"
AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits by trying, from the last turn back, every edit after every role."""
    faults, seen = [], set()
    for turn in turns:
        text = turn[1].rstrip(repair.SPACE)
        faults.append("go" if not text or turn in seen else "" if text[-1] in ".!?" else "cut")
        seen.add(turn)
    never = (10 ** 9, "")
    best = {last: (0, "") if last in ("", "a") else never for last in AFTER}
    for i in range(len(turns), -1, -1):
        now = dict.fromkeys(AFTER, never) if i < len(turns) else best
        for last in AFTER if i < len(turns) else ():
            cost, rest = best[last]
            now[last] = cost + 3, "D" + rest
            if faults[i] != "go":
                for role in AFTER[last]:
                    cost, rest = best[role]
                    if role == turns[i][0][:1]:
                        now[last] = min(now[last], (cost + (faults[i] == "cut"), "K" + rest))
                    if role != "s":
                        now[last] = min(now[last], (cost + 2 + (faults[i] == "cut"), "R" + rest))
        for _ in range(4):
            for last in AFTER:
                role = AFTER[last][-1]
                now[last] = min(now[last], (now[role][0] + 2, "I" + now[role][1]))
        best = now
    return best[""]


def some_turns(seed: int, n: int) -> list[tuple[str, str]]:
    pick = random.Random(seed)
    return [(pick.choice(["system", "user", "user", "assistant", "assistant", "tool", " "]),
             pick.choice(["", " \n", "Yes.", "No", f"What is {i}?", f"It is {i}", f"Fine, {i}! "])) for i in range(n)]


@pytest.mark.parametrize("piece_turns", [2, 20_000])
def test_cheapest_edits_and_roles(spark, piece_turns):
    talks = {i: some_turns(i, i % 9 if i < 60 else 50) for i in range(70)}
    rows = [(i, turn, *x, "clash", 0) for i, talk in talks.items() for turn, x in enumerate(talk)]
    repaired = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4), piece_turns)
    found = {x.conv_id: x for x in repair.repair_report(repaired).collect()}
    assert {i: (x.cost, x.audit) for i, x in found.items()} == {i: plain_repair(talk) for i, talk in talks.items() if talk}
    pieces = repaired.orderBy("conv_id", "part", "piece").collect()
    for i in found:
        roles = "".join(turn.role[0] for x in pieces if x.conv_id == i for turn in x.turns)
        assert not roles or roles.removeprefix("s") == "ua" * (len(roles) // 2)
    assert (max(x.piece for x in pieces) > 70) == (piece_turns == 2)


def test_odd_rows(spark):
    turns = [(1, None, "user", "Hi?"), (1, 4, None, "Hm."), (1, 4, "assistant", None), (1, 7, "user", "Hi?"),  # null turn, role and text
             (2, 3, "user", "One."), (2, 3, "user", "One."), (None, 1, "user", "Nobody."), (3, 1, "assistant", "x" * 300_000 + ".")]
    found = repair.repair_report(repair.repair_conversations(spark.createDataFrame([(*x, None, None) for x in turns], SCHEMA)))
    found = {x.conv_id: x for x in found.collect()}
    assert set(found) == {1, 2, 3}
    assert found[1][1:8] == (2, 1, 1, 0, 2, 8, "KRDD")
    assert found[2][1:8] == (0, 0, 1, 0, 1, 5, "KDI") and found[3].audit == "IK"
    assert repair.repair_report(repair.repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0


def test_first_difference_decides_even_where_hashes_collide(monkeypatch):
    def edits(text: str) -> repair.Edit:
        node = repair.Edit()
        for op in text:
            node = repair.Edit(op, node)
        return node

    texts = ["", "K", "KD", "KDKKR", "KDKKK", "KDKKKI", "D" * 40, "D" * 39 + "K", "D" * 39 + "KK", "RKI", "RKK"]
    for prime in (repair._PRIME, 3):  # with so small a prime, most hashes collide
        monkeypatch.setattr(repair, "_PRIME", prime)
        for a in texts:
            for b in texts:
                order = repair.compare(edits(a), edits(b))
                assert (order > 0) - (order < 0) == (a > b) - (a < b), (a, b, prime)
