"""Repairs of conversations against a search of all lists of edits; all turns are made up."""

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import turn_repair


def searched(turns):
    """Cheapest edits of (fault, role) turns, first by cost, then by letters, and the repaired turns."""
    waiting = [(0, "", 0, "", ())]  # cost, edits, turns done, roles written, where they came from
    done = set()
    while True:
        cost, edits, at, written, origin = heapq.heappop(waiting)
        pairs = written.removeprefix("s")
        if at == len(turns) and (not written or pairs and len(pairs) % 2 == 0):
            return cost, edits, [(role, source) for role, source in zip(written, origin)]
        state = (at, written[-1:])
        if state in done:
            continue
        done.add(state)
        follows = {"": "u", "s": "u", "u": "a", "a": "u"}[written[-1:]]
        heapq.heappush(waiting, (cost + 2, edits + "I", at, written + follows, (*origin, None)))
        if at < len(turns):
            fault, role = turns[at]
            heapq.heappush(waiting, (cost + 3, edits + "D", at + 1, written, origin))
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                if role[:1] == follows or role[:1] == "s" and not written:
                    heapq.heappush(waiting, (cost + cut, edits + "K", at + 1, written + role[0], (*origin, at)))
                heapq.heappush(waiting, (cost + 2 + cut, edits + "R", at + 1, written + follows, (*origin, at)))


def expected(turns):
    turns = sorted(turns, key=lambda t: tuple((x is not None, x) for x in t))
    seen, faults = set(), []
    for _, role, text in turns:
        words = (text or "").strip(" \t\n\r\x0b\x0c")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    initials = [(role or "?")[0] for _, role, _ in turns]
    cost, edits, written = searched(list(zip(faults, initials)))
    lines, consumed = [], [e for e in edits if e != "I"]
    for role, source in written:
        kept = source is not None and consumed[source] == "K"
        name = turns[source][1] if kept else {"u": "user", "a": "assistant"}[role]
        lines.append(f"{name}:{'' if source is None else turns[source][2]}")
    numbers = {n for n, *_ in turns if n is not None}
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(rng, length):
    roles, texts = ["user", "assistant", "system", "tool", None, ""], ["Yes.", "No!", "Why", "", None, " \t", "Is it?"]
    return [(rng.choice([None, rng.randrange(12), rng.randrange(12)]), rng.choice(roles[:rng.choice([2, 3, 6])]),
             rng.choice([f"{rng.random()}.", rng.choice(texts)])) for _ in range(length)]


@pytest.mark.parametrize("piece", [3, 4096])
def test_repairs_are_the_cheapest_with_the_least_edits(spark, monkeypatch, piece):
    monkeypatch.setattr(turn_repair, "PIECE_TURNS", piece)
    rng = random.Random(piece)
    talks = {i: made_up(rng, rng.randint(1, 9)) for i in range(250)} | {None: made_up(rng, 6), 999: made_up(rng, 120)}
    rows = [(i, *turn, "x") for i, talk in talks.items() for turn in talk]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id string")
    found = {r.id: tuple(r)[1:] for r in turn_repair.report(turn_repair.repair(turns)).collect()}
    assert found == {i: expected(talk) for i, talk in talks.items()}


def test_a_conversation_that_fills_all_ranges(spark):
    rng = random.Random(3)
    talk = [(i, rng.choice(["user", "assistant"]), f"{rng.randrange(4000)}" + rng.choice([".", "!", ""])) for i in range(5000)]
    turns = spark.createDataFrame([(1, *turn) for turn in talk], "conv_id int, turn int, role string, text string")
    pieces = turn_repair.repair(turns)
    assert pieces.count() > 1
    row = turn_repair.report(pieces).collect()
    assert [tuple(r)[1:] for r in row] == [expected(talk)]
    assert pieces.select(F.sum(F.size("new_texts"))).first()[0] == sum(row[0].edits.count(e) for e in "KRI")
    assert turn_repair.repair(turns.limit(0)).collect() == []
