"""Repaired conversations against a search through all edits; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from salesmart.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"
COST = {"K": 0, "R": 2, "D": 3, "I": 2}
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults(turns):
    """Each turn's role, text and first fault."""
    seen, found = set(), []
    for _, role, text in turns:
        end = text.rstrip(" \t\n\x0b\f\r")
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append((role, text, fault))
    return found


def cheapest(turns):
    """Cost, edits and lines of the cheapest repair, the first in alphabetical order among equals."""
    ways, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, last, lines = heapq.heappop(ways)
        if i == len(turns) and last in ("", "a"):
            return cost, edits, lines
        if (i, last) in done:
            continue
        done.add((i, last))
        fit = "assistant" if last == "u" else "user"
        heapq.heappush(ways, (cost + 2, edits + "I", i, fit[0], (*lines, f"{fit}:")))
        if i == len(turns):
            continue
        role, text, fault = turns[i]
        more = cost + (fault == "truncated")
        heapq.heappush(ways, (cost + 3, edits + "D", i + 1, last, lines))
        if fault in ("blank", "duplicate"):
            continue
        heapq.heappush(ways, (more + 2, edits + "R", i + 1, fit[0], (*lines, f"{fit}:{text}")))
        if role and role[0] in NEXT[last]:
            heapq.heappush(ways, (more, edits + "K", i + 1, role[0], (*lines, f"{role}:{text}")))


def expected(turns):
    turns = sorted(((n, r or "", t or "") for n, r, t in turns), key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
    judged = faults(turns)
    numbers = {n for n, *_ in turns if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    counts = [sum(f == kind for *_, f in judged) for kind in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
    cost, edits, lines = cheapest(judged)
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, *counts, illegal, cost, edits, digest


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why", "", " \n", "And then?", None, "cut off,"]
    roles = ["user", "assistant", "system", "tool", "", None]
    found = []
    for conv_id in range(400):
        for turn in range(rng.randint(1, 9)):
            number = None if rng.random() < 0.1 else turn + rng.randint(0, 2)
            role = rng.choice(roles) if rng.random() < 0.4 else roles[turn % 2]
            found.append((conv_id if conv_id else None, number, role, rng.choice(texts)))
    return found


@pytest.fixture(scope="module")
def turns(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).selectExpr("*", "'x' as fault", "1 as step", "2 as cost")


def test_summary_matches_a_search_through_all_edits(turns, rows):
    by_conversation = {}
    for conv_id, *turn in rows:
        by_conversation.setdefault(conv_id, []).append(tuple(turn))
    found = {r[0]: tuple(r)[1:] for r in conversations.summarize_repairs(turns).collect()}
    assert found == {conv_id: expected(t) for conv_id, t in by_conversation.items()}


def test_repaired_turns_carry_the_edits_of_the_summary(turns):
    log = sorted(conversations.repair_conversations(turns).collect(), key=lambda r: (r.conv_id or 0, r.step))
    for summary in conversations.summarize_repairs(turns).collect():
        own = [r for r in log if r.conv_id == summary.conv_id]
        assert "".join(r.edit for r in own) == summary.audit
        kept = "\n".join(f"{r.role}:{r.text}" for r in own if r.edit != "D")
        assert hashlib.sha256(kept.encode()).hexdigest() == summary.repaired_sha256


def test_a_giant_conversation_goes_to_disk_and_comes_back_whole(spark, monkeypatch):
    monkeypatch.setattr(conversations, "SPILL_BYTES", 1000)
    turns = [(n, "user" if n % 2 else "assistant", f"{n} " + "long " * (20_000 if n == 7 else 1) + ".") for n in range(3000)]
    cost, edited = conversations._repair((*t, None) for t in turns)
    edited = list(edited)
    assert cost == expected(turns)[5] == 4
    assert [e[4] for e in edited if e[0] != "I"] == [t[2] for t in turns]
    frame = spark.createDataFrame([(1, *t) for t in turns], SCHEMA)
    assert tuple(conversations.summarize_repairs(frame).first())[1:] == expected(turns)


def test_an_empty_table_gives_an_empty_result(turns):
    assert conversations.summarize_repairs(turns.limit(0)).count() == 0
    assert conversations.repair_conversations(turns.limit(0)).count() == 0
