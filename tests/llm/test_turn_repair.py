"""Repaired conversations against a search through all edits. The turns are made
up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from jobsight.llm.turn_repair import audit_turns, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, row string, place int, fault string"
SPACES = " \t\n\x0b\x0c\r"


def cheapest(rows):
    """(cost, audit, messages) of one conversation by search in order of cost,
    then letters."""
    seen, forced, cut = set(), [], []
    for role, text in rows:
        bare = text.strip(SPACES)
        forced.append(not bare or (role, text) in seen)
        cut.append(bool(bare) and (role, text) not in seen and bare[-1] not in ".!?")
        seen.add((role, text))
    queue, closed = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, out
        if (at, last) in closed:
            continue
        closed.add((at, last))
        due = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 5, audit + "I", at, due[0], (*out, (due, ""))))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, last, out))
            if not forced[at]:
                more = 5 * cut[at]
                heapq.heappush(queue, (cost + 1 + more, audit + "R", at + 1, due[0], (*out, (due, text))))
                if role[:1] == due[0] or role[:1] == "s" and last == "":
                    heapq.heappush(queue, (cost + more, audit + "K", at + 1, role[:1], (*out, (role, text))))


@pytest.fixture(scope="module")
def turns():
    draw = random.Random(3)
    rows = []
    for conv in range(60):
        for turn in range(draw.choice([1, 2, 3, 5, 8, 13])):
            role = draw.choice(["user", "assistant"]) if draw.random() < 0.4 else ["user", "assistant"][turn % 2]
            role = "system" if turn == 0 and draw.random() < 0.5 else draw.choice([role] * 12 + ["tool", "", None])
            text = draw.choice(["", " \n", None, "Yes.", "no", f"Text {turn}.", f"Why {turn}? \n", f"cut {turn}", f"é{turn}!"])
            rows.append((conv if conv else None, turn * 2 if conv % 5 else turn, role, text, "r", 1, "f"))
    rows += [(7, None, "user", "first.", "r", 1, "f"), (8, None, None, None, "r", 1, "f")]
    rows += [(99, t, "user", f"Only users {t}.", "r", 1, "f") for t in range(41)]
    return rows


@pytest.mark.parametrize("size", [4, 1 << 14])
def test_repairs_are_the_cheapest(spark, turns, size):
    found = {r["conv_id"]: r for r in audit_turns(spark.createDataFrame(turns, SCHEMA).repartition(4), size).collect()}
    convs = {}
    for conv, turn, role, text, *_ in turns:
        convs.setdefault(conv, []).append((-1 if turn is None else turn, role or ("" if role == "" else " "),
                                           " " if text is None else text))
    assert set(found) == set(convs)
    for conv, rows in convs.items():
        cost, audit, out = cheapest([(role, text) for _, role, text in sorted(rows, key=lambda r: r[0])])
        row = found[conv]
        assert (row["cost"], row["audit"]) == (cost, audit), conv
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        roles = [r[1][:1] for r in sorted(rows, key=lambda r: r[0])]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def test_counts_of_faults(spark):
    rows = [(1, 0, "user", "Hi."), (1, 3, "assistant", "Yes"), (1, 3, "assistant", "Yes"), (1, 4, "user", " "), (1, None, "user", "Hi.")]
    row = audit_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert (row["gaps"], row["blank"], row["duplicate"], row["truncated"], row["illegal"]) == (2, 1, 2, 1, 2)


def test_rows_are_kept_with_their_edits(spark):
    rows = [(1, 0, "user", "Hi.", "x", 5, None), (1, 1, "user", "Fine.", "y", 6, None)]
    edits = repair_turns(spark.createDataFrame(rows, SCHEMA)).orderBy("place", "step").collect()
    assert [(e["edit"], e["role"], e["row"]["row"]) for e in edits] == [("K", "user", "x"), ("R", "assistant", "y")]
    assert repair_turns(spark.createDataFrame([], SCHEMA)).count() == 0
    assert audit_turns(spark.createDataFrame([], SCHEMA)).count() == 0
