"""Cheapest repairs of conversations whose turns are missing, damaged, repeated or under the wrong role.

A repaired conversation is empty, or an optional system turn and then pairs of
a user's and an assistant's turn. Turns are kept, deleted, given another role or
inserted. After each turn a repair is in one of four states: nothing written
yet, or a system, user or assistant turn written last. The costs to reach these
states from the start and to finish from them meet in the middle of the
conversation; the cheapest crossing is chosen, of equals the one whose list of
edits comes first, and both halves are solved the same way. So only the costs at
the two ends of a part are ever held.

Turns are sorted in ranges. A conversation that lies inside a range is solved
where it is. The others are cut into pieces; a piece is summed up by the costs
from each state to each other, the crossings between pieces are chosen from
these sums, and then each piece is solved on its own.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.shared import saved

BLANKS = " \t\n\r\x0b\x0c"
ENDS = ".!?"
# Turns and characters in a piece.
PIECE_TURNS, PIECE_CHARS = 4096, 1 << 23
# What was written last: nothing, or a turn of this role.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# The state after any written turn that is not a system turn.
FOLLOWS = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
LEGAL = {"su", "ua", "au"}

# From each state to each state that can follow: the cost and what orders the ways of equal cost.
Step = dict[int, dict[int, tuple[int, object]]]


@lru_cache(None)
def turn_step(kind: str) -> Step:
    """Edits that deal with one turn, turns inserted before it included.

    ``kind`` is the initial of the role, in capitals if the text is cut off, ``-`` if
    the turn has to go, or ``$`` for the end of the conversation.
    """
    step: Step = {}
    for state in range(4):
        ways: dict[int, tuple[int, str]] = {}

        def add(to: int, cost: int, edits: str) -> None:
            ways[to] = min(ways.get(to, (cost, edits)), (cost, edits))

        at, cost, edits = state, 0, ""
        for _ in range(3):
            if kind == "$":
                if at in (NOTHING, ASSISTANT):
                    add(ASSISTANT, cost, edits)
            else:
                add(at, cost + DELETE, edits + "D")
                if kind != "-":
                    cut = int(kind.isupper())
                    if at in NEXT.get(kind.lower(), {}):
                        add(NEXT[kind.lower()][at], cost + KEEP + cut, edits + "K")
                    add(FOLLOWS[at], cost + REROLE + cut, edits + "R")
            at, cost, edits = FOLLOWS[at], cost + INSERT, edits + "I"
        step[state] = ways
    return step


def forward(steps: list[Step], start: int) -> dict[int, tuple[int, int]]:
    """For each state that can be reached: its cost, and the place of its edits among those of the others."""
    front = {start: (0, 0)}
    for step in steps:
        best: dict[int, tuple] = {}
        for state, (cost, place) in front.items():
            for to, (more, edits) in step.get(state, {}).items():
                way = (cost + more, place, edits)
                if to not in best or way < best[to]:
                    best[to] = way
        # No list of edits for the same turns starts with another one, so the first difference decides.
        order = sorted(best, key=lambda to: best[to][1:])
        front = {to: (best[to][0], place) for place, to in enumerate(order)}
    return front


def backward(steps: list[Step], end: int) -> dict[int, int]:
    """For each state the cost to get from it to ``end``."""
    left = {end: 0}
    for step in reversed(steps):
        left = {state: min(costs) for state, ways in step.items() if (costs := [cost + left[to] for to, (cost, _) in ways.items() if to in left])}
    return left


def crossings(steps: list[Step], start: int, end: int) -> list[int]:
    """States before, between and after the steps of the cheapest way, of equals the one with the least edits."""
    if len(steps) < 2:
        return [start, end][:len(steps) + 1]
    middle = len(steps) // 2
    front, left = forward(steps[:middle], start), backward(steps[middle:], end)
    state = min((cost + left[at], place, at) for at, (cost, place) in front.items() if at in left)[2]
    return crossings(steps[:middle], start, state) + crossings(steps[middle:], state, end)[1:]


@lru_cache(1 << 16)
def edits(kinds: str, start: int, end: int) -> tuple[int, tuple[str, ...]]:
    """Cost, and the edits for each turn, of the cheapest way from ``start`` to ``end``."""
    steps = [turn_step(kind) for kind in kinds]
    states = crossings(steps, start, end)
    ways = [step[a][b] for step, a, b in zip(steps, states, states[1:])]
    return sum(cost for cost, _ in ways), tuple(found for _, found in ways)


def summary(kinds: str) -> Step:
    """A piece as one step: from each state the cost and order of the ways to all others."""
    return {start: dict(forward([turn_step(kind) for kind in kinds], start)) for start in range(4)}


def initial(role: str | None) -> str:
    return (role or "?")[0]


def kind(fault: str | None, role: str | None) -> str:
    """The sign of a turn for ``turn_step``."""
    letter = initial(role) if initial(role) in NEXT else "o"
    return "-" if fault in ("blank", "duplicate") else letter.upper() if fault == "truncated" else letter


def repaired(faults: list, roles: list, texts: list, start: int, end: int, last: bool) -> dict:
    """The turns of a piece after its edits; ``last`` if the conversation ends with it."""
    kinds = "".join(map(kind, faults, roles)) + "$" * last
    # Short conversations are much alike.
    cost, found = (edits if len(kinds) <= 32 else edits.__wrapped__)(kinds, start, end)
    new_roles, new_texts, state = [], [], start
    for place, signs in enumerate(found):
        for sign in signs:
            if sign == "D":
                continue
            if sign == "K":
                role, text = roles[place], texts[place]
                state = NEXT[initial(role)][state]
            else:
                state = FOLLOWS[state]
                role, text = ROLES[state], texts[place] if sign == "R" else ""
            new_roles.append(role)
            new_texts.append(text)
    return {"cost": cost, "edits": "".join(found), "new_roles": new_roles, "new_texts": new_texts}


def judged(conversation: object, turns: list[tuple]) -> dict:
    """Faults of the turns (number, role, text) of a piece, and a digest of each turn that needn't go."""
    faults, digests, seen = [], [], set()
    for _, role, text in turns:
        words = (text or "").strip(BLANKS)
        own = hashlib.blake2b(f"{conversation!r}:{role!r}:{text}".encode(), digest_size=16).digest()
        faults.append("blank" if not words else "duplicate" if own in seen else "truncated" if words[-1] not in ENDS else None)
        if words and own not in seen:
            digests.append(own)
        seen.add(own)
    numbers, roles, texts = map(list, zip(*turns))
    return {"numbers": numbers, "roles": roles, "texts": texts, "faults": faults, "digests": digests}


_PIECE = [("part", pa.int64(), "long"), ("whole", pa.bool_(), "boolean"), ("numbers", pa.list_(pa.int64()), "array<long>"),
          ("roles", pa.list_(pa.string()), "array<string>"), ("texts", pa.list_(pa.string()), "array<string>"), ("faults", pa.list_(pa.string()), "array<string>"),
          ("digests", pa.list_(pa.binary()), "array<binary>"), ("cost", pa.int64(), "long"), ("edits", pa.string(), "string"),
          ("new_roles", pa.list_(pa.string()), "array<string>"), ("new_texts", pa.list_(pa.string()), "array<string>")]
_STEP = ("step", pa.string(), "string")
_REPORT = [("gaps", pa.int64(), "long"), ("blank", pa.int64(), "long"), ("duplicate", pa.int64(), "long"), ("truncated", pa.int64(), "long"),
           ("illegal", pa.int64(), "long"), ("cost", pa.int64(), "long"), ("edits", pa.string(), "string"), ("repaired_sha256", pa.string(), "string")]


def _schema(fields: list[tuple], id_type: str) -> str:
    return ", ".join([f"id {id_type}", *(f"{name} {kind_}" for name, _, kind_ in fields)])


def _table(rows: list[dict], fields: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema([("id", id_type), *((name, kind_) for name, kind_, _ in fields)]))


def _sorted_pieces(turns: DataFrame) -> DataFrame:
    """Pieces of all conversations; those that lie inside a range of the sorted turns are repaired already."""
    order = ["id", "number", "role", "text"]
    ranged = turns.repartitionByRange(*order).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        current, held, chars, inside = None, [], 0, False  # the first conversation may have begun in an earlier range
        rows: list[dict] = []

        def piece(whole: bool) -> dict:
            nonlocal part, held, chars
            found = judged(current, held)
            if whole:
                found |= repaired(found["faults"], found["roles"], found["texts"], NOTHING, ASSISTANT, True) | {"digests": None, "texts": None}
            found |= {"id": current, "part": part, "whole": whole}
            part, held, chars = part + 1, [], 0
            return found

        for batch in batches:
            for conversation, number, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if held and conversation != current:
                    rows.append(piece(inside))
                    inside = True
                elif held and (len(held) == PIECE_TURNS or chars > PIECE_CHARS):
                    rows.append(piece(False))
                    inside = False
                current = conversation
                held.append((number, role, text))
                chars += len(text or "")
                if len(rows) == 1000:
                    yield _table(rows, _PIECE, batch.schema[0].type)
                    rows = []
            if rows:
                yield _table(rows, _PIECE, batch.schema[0].type)
                rows = []
            kind_ = batch.schema[0].type
        if held:  # the last conversation may go on in the next range
            yield _table([piece(False)], _PIECE, kind_)

    return ranged.mapInArrow(run, _schema(_PIECE, turns.schema["id"].dataType.simpleString()))


def _joined_pieces(pieces: DataFrame, id_type: str) -> DataFrame:
    """Repairs of conversations that lie in several pieces or at the end of a range."""
    turns = pieces.select("part", F.explode("digests").alias("digest"))
    first = F.min("part").over(Window.partitionBy("digest"))
    again = turns.withColumn("first", first).where("part > first").groupBy("part").agg(F.collect_set("digest").alias("again"))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                known, digests = set(row.pop("again") or ()), iter(row["digests"])
                row["faults"] = ["duplicate" if f in (None, "truncated") and next(digests) in known else f for f in row["faults"]]
                steps = summary("".join(map(kind, row["faults"], row["roles"])))
                row["step"] = json.dumps([list(steps[start].items()) for start in range(4)])
            yield _table(rows, [*_PIECE, _STEP], batch.schema.field("id").type)

    marked = saved(pieces.join(again, "part", "left").select(*pieces.columns, "again").mapInArrow(summed, _schema([*_PIECE, _STEP], id_type)), "marked-pieces")

    def chosen(table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(table.column(c).to_pylist() for c in ("part", "step"))))
        steps = [{start: {to: tuple(way) for to, way in ways} for start, ways in enumerate(json.loads(step))} for _, step in rows]
        states = crossings([*steps, turn_step("$")], NOTHING, ASSISTANT)
        ends = [*states[1:-2], ASSISTANT]
        return pa.table({"part": [part for part, _ in rows], "start": pa.array(states[:len(rows)], pa.int32()),
                         "end": pa.array(ends, pa.int32()), "last": [False] * (len(rows) - 1) + [True]})

    # One short row for each piece; a list of edits that fits one value has half a million pieces at most.
    states = marked.select("id", "part", "step").groupBy("id").applyInArrow(chosen, "part long, start int, end int, last boolean")

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                row |= repaired(row["faults"], row["roles"], row["texts"], row["start"], row["end"], row["last"]) | {"digests": None, "texts": None}
            yield _table(rows, _PIECE, batch.schema.field("id").type)

    return marked.join(states, "part").select(*pieces.columns, "start", "end", "last").mapInArrow(solved, _schema(_PIECE, id_type))


def repair(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired conversations in pieces of some thousand turns, most of them in one.

    ``part`` orders the pieces of a conversation ``id``; ``whole`` says that
    there is just one. ``numbers``, ``roles`` and ``faults`` describe the turns as they came,
    by number, NULLs first, equal numbers by role and text. ``edits`` has a letter
    for each: kept, rerolled or deleted, and ``I`` for each turn inserted, at their
    ``cost``. ``new_roles`` and ``new_texts`` are the repaired turns.

    A turn without text is blank; one that repeats role and text of an earlier one is
    a duplicate; one whose text ends without ``.``, ``!`` or ``?`` is truncated. A NULL text is
    blank, a NULL role has to be replaced, and rows with a NULL id make up one
    conversation. An empty table gives no rows; other columns are never read.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("number"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    pieces = saved(_sorted_pieces(rows), "pieces")
    return pieces.where("whole").unionByName(_joined_pieces(pieces.where("not whole"), rows.schema["id"].dataType.simpleString()))


def report(pieces: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair``: its faults, cost and edits, and a digest of its repaired turns.

    ``gaps`` counts the turn numbers missing between the least and the greatest,
    ``illegal`` the neighbours whose roles can't follow each other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, state, text = [], None, None

        def closed() -> dict:
            first, last, distinct = state.pop("numbers")
            del state["role"], state["begun"]
            return state | {"gaps": last - first + 1 - distinct if distinct else 0, "edits": "".join(state["edits"]), "repaired_sha256": text.hexdigest()}

        for batch in batches:
            for row in batch.to_pylist():
                if state is None or row["whole"] or row["id"] != state["id"]:
                    if state is not None:
                        rows.append(closed())
                    state = {"id": row["id"], "numbers": (None, None, 0), "role": None, "begun": False, "edits": [],
                             **dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)}
                    text = hashlib.sha256()
                first, last, distinct = state["numbers"]
                for number in row["numbers"]:
                    if number is not None and number != last:
                        first, last, distinct = number if first is None else first, number, distinct + 1
                state["numbers"] = first, last, distinct
                letters = ([] if state["role"] is None else [state["role"]]) + [initial(role) for role in row["roles"]]
                state["illegal"] += sum(a + b not in LEGAL for a, b in zip(letters, letters[1:]))
                state["role"] = letters[-1]
                for fault in row["faults"]:
                    if fault:
                        state[fault] += 1
                state["cost"] += row["cost"]
                state["edits"].append(row["edits"])
                for role, words in zip(row["new_roles"], row["new_texts"]):
                    text.update(f"{chr(10) * state['begun']}{role}:{words}".encode())
                    state["begun"] = True
            if rows:
                yield _table(rows, _REPORT, batch.schema.field("id").type)
                rows = []
            id_type = batch.schema.field("id").type
        if state is not None:
            yield _table([closed()], _REPORT, id_type)

    columns = ["id", "part", "whole", "numbers", "roles", "faults", "cost", "edits", "new_roles", "new_texts"]
    pieces = pieces.select(*columns)
    # A digest has to read a conversation from its start to its end, a piece at a time.
    joined = pieces.where("not whole").repartition("id").sortWithinPartitions("id", "part")
    schema = _schema(_REPORT, pieces.schema["id"].dataType.simpleString())
    return pieces.where("whole").mapInArrow(run, schema).unionByName(joined.mapInArrow(run, schema))
