"""Conversation repair against a search over all edits. The messages are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from candlekit.llm import dialogue


def plain_repair(messages):
    """The least cost, and of its edits the ASCII-least initials, with the repaired messages.

    ``messages`` are (role, text, must go, cut short).
    """
    waiting = [(0, "", 0, ())]
    while waiting:
        cost, audit, at, kept = heapq.heappop(waiting)
        initials = "".join(role[:1] for role, _ in kept)
        if at == len(messages) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, kept
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        for new in ("user", "assistant"):
            heapq.heappush(waiting, (cost + 2, audit + "I", at, (*kept, (new, ""))))
        if at < len(messages):
            role, text, must_go, cut = messages[at]
            heapq.heappush(waiting, (cost + 3, audit + "D", at + 1, kept))
            if not must_go:
                heapq.heappush(waiting, (cost + cut, audit + "K", at + 1, (*kept, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(waiting, (cost + cut + 2, audit + "R", at + 1, (*kept, (new, text))))


def plain_report(rows):
    """What ``repair_reports`` says of one conversation's (turn, role, text)."""
    rows = sorted(((turn, role or " ", text or " ") for turn, role, text in rows), key=lambda x: (x[0] is not None, x[0] or 0, *x[1:]))
    seen, messages, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        messages.append((role if role in ("system", "user", "assistant") else "other", text, fault in ("blank", "duplicate"), fault == "truncated"))
    turns = {turn for turn, *_ in rows if turn is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, kept = plain_repair(messages)
    return gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()


def test_reports_match_a_search_over_all_edits(spark):
    draw = random.Random(3)
    texts = ["Hi.", "Hi.", "Well!", "so", "é? \n", "", " \t", None, "x" * 40 + "a.", "x" * 40 + "b."]
    rows = []
    for conv in range(150):
        for _ in range(draw.randrange(1, 7)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", None, "tool"])
            rows.append((conv, draw.choice([None, *range(6)]), role, draw.choice(texts), "own"))
    rows += [(None, 1, "user", "A null id is one too.", "own")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string")
    found = {r.conv_id: tuple(r)[1:] for r in dialogue.repair_reports(table.repartition(5)).collect()}
    assert found == {conv: plain_report([x[1:4] for x in rows if x[0] == conv]) for conv in {x[0] for x in rows}}


def test_repaired_messages_come_in_order(spark):
    rows = [(1, 3, "user", "Go on."), (1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello!"), (1, 2, "assistant", "Hello!")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    reports = dialogue.diagnose(table)
    assert [r.audit for r in reports.collect()] == ["KIKDKI"]
    found = [tuple(r)[1:] for r in dialogue.repair(table, reports).collect()]
    assert found == [(0, "system", "Be kind."), (1, "user", ""), (2, "assistant", "Hello!"), (3, "user", "Go on."), (4, "assistant", "")]


def test_named_conversations_without_messages_are_reported(spark):
    table = spark.createDataFrame([(1, 0, "user", "Hi.")], "conv_id long, turn int, role string, text string")
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert dialogue.repair_reports(table.limit(0)).count() == 0
    assert [tuple(r) for r in dialogue.repair_reports(table.limit(0), table).collect()] == [(1, *nothing)]


@pytest.mark.parametrize("size", [1, 200_000])
def test_equal_endings_are_solved_once(size, monkeypatch):
    made = []
    solve = dialogue.Ending.__init__
    monkeypatch.setattr(dialogue.Ending, "__init__", lambda self, *given: (made.append(1), solve(self, *given))[1])
    repairs = dialogue.Repairs()
    found = [repairs.cheapest(x) for x in ("a" + "ua" * size, "ua" + "ua" * size, "ua" + "ua" * size)]
    assert len(made) == 1 + 4 * size + 3 and found[1] == found[2] and len(found[0][1]) >= 2 * size
