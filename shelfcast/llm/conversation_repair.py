"""Cheapest repair of chat transcripts whose turns break the order of roles.

A good transcript is an optional system turn and then pairs of user and assistant turns,
``(s?(ua)+)?`` in role initials. Edits have costs: keep a turn (0), give it the role of user
or assistant (3), delete it (4), insert an empty user or assistant turn (3). Blank turns and
repeats of an earlier turn must be deleted; a turn cut off in mid-sentence costs 3 if it stays.

Every path of edits has one integer as its weight. Its high digits are the cost. Its low
digits, one for each edit at a fixed place, are the letters D, I, K, R in ASCII order, with
zeros after the last. So the smaller integer is the cheaper path and, of equally cheap ones, the
first in ASCII order, and a plain minimum over the graph of (turn, what the roles so far
allow) decides everything. At most one turn is inserted between two others: a second one
could only lead back to where the path was.

Turns stream through the tasks in order, so a conversation may have any number of them;
a task holds eight weights, whose length grows with the edits of one conversation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(1, 5)
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
CUT_OFF_COST = 3

# what the roles so far allow: nothing yet, after system, after user, after assistant
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (USER, "a"): ASSISTANT} | {(s, "u"): USER for s in (START, SYSTEM, ASSISTANT)}
ROLES = {USER: "user", ASSISTANT: "assistant"}
GOOD_PAIRS = {"su", "ua", "au"}

WHITE_SPACE = " \t\n\x0b\f\r"
PLANS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


class RepairPath:
    """The cheapest edits of the turns seen so far, for each state of the roles."""

    def __init__(self) -> None:
        self.width = 0  # places for letters
        self.best = {START: (0, 0)}  # weight, and letters used

    def _edited(self, path: tuple[int, int], edit: int, extra: int = 0) -> tuple[int, int]:
        weight, used = path
        return weight + (COSTS[edit] + extra << 3 * self.width) + (edit << 3 * (self.width - 1 - used)), used + 1

    def _widen(self) -> None:
        self.width += 1
        self.best = {state: (weight << 3, used) for state, (weight, used) in self.best.items()}

    def _insert(self) -> None:
        self._widen()
        made = [(NEXT[state, role], self._edited(path, INSERT)) for state, path in self.best.items() for role in "ua" if (state, role) in NEXT]
        self._keep_best([*self.best.items(), *made])

    def _keep_best(self, paths: list[tuple[int, tuple[int, int]]]) -> None:
        self.best = {}
        for state, path in paths:
            self.best[state] = min(path, self.best.get(state, path))

    def turn(self, initial: str, fault: str) -> None:
        """Add a turn, given its role's initial and its fault (blank, duplicate, truncated or none)."""
        self._insert()
        self._widen()
        paths = [(state, self._edited(path, DELETE)) for state, path in self.best.items()]
        if fault not in ("blank", "duplicate"):
            extra = CUT_OFF_COST if fault == "truncated" else 0
            for state, path in self.best.items():
                if (state, initial) in NEXT:
                    paths.append((NEXT[state, initial], self._edited(path, KEEP, extra)))
                paths += [(NEXT[state, role], self._edited(path, REROLE, extra)) for role in "ua" if (state, role) in NEXT]
        self._keep_best(paths)

    def result(self) -> tuple[int, str]:
        """The least cost, and the edits' letters."""
        self._insert()
        weight = min(self.best[state][0] for state in (START, ASSISTANT) if state in self.best)
        letters = weight & (1 << 3 * self.width) - 1
        digits = f"{letters:0{self.width}o}".rstrip("0")
        return weight >> 3 * self.width, digits.translate(str.maketrans("1234", EDITS))


class _Conversation:
    """What is counted while the turns of one conversation pass."""

    def __init__(self) -> None:
        self.path = RepairPath()
        self.faults = dict.fromkeys(["blank", "duplicate", "truncated"], 0)
        self.illegal = self.distinct = 0
        self.first = self.last = self.before = None

    def add(self, turn: int | None, initial: str, fault: str) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.distinct += 1
        self.illegal += self.before is not None and self.before + initial not in GOOD_PAIRS
        self.before = initial
        if fault:
            self.faults[fault] += 1
        self.path.turn(initial, fault)

    def result(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return gaps, *self.faults.values(), self.illegal, *self.path.result()


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns with texts for nulls, the rest of their order, and the last character that isn't white space."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    same = F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text"))
    return rows.withColumns({"same": same, "end": F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)})


def _sorted(rows: DataFrame, *order: str | Column) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """For each ``conv_id`` of ``turns`` (``conv_id, turn, role, text``) its faults and cheapest repair.

    ``gaps`` counts turn numbers missing between the first and the last (0 if all are null),
    ``blank``, ``duplicate`` and ``truncated`` the turns by their first fault, ``illegal`` the
    neighbours whose roles can't follow each other; ``cost`` and ``audit`` are the repair.
    Turns are taken by number, null first; those that share a number in the order of a digest of
    role and text. A null role or text is empty. Other columns are ignored.
    """
    rows = _in_order(turns).drop("text").repartition("conv_id")
    order = "row_number() OVER (PARTITION BY conv_id, same ORDER BY turn NULLS FIRST)"
    fault = f"CASE WHEN end = '' THEN 'blank' WHEN {order} > 1 THEN 'duplicate' WHEN end NOT IN ('.', '!', '?') THEN 'truncated' ELSE '' END"
    faults = rows.select("conv_id", "turn", "same", F.substring("role", 1, 1).alias("initial"), F.expr(order).alias("copy"), F.expr(fault).alias("fault"))
    key = turns.schema["conv_id"].dataType.simpleString()

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, conversation = None, None
        for batch in batches:
            done = []
            for conv_id, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if conversation is None or conv_id != current:
                    if conversation:
                        done.append((current, *conversation.result()))
                    current, conversation = conv_id, _Conversation()
                conversation.add(turn, initial, fault)
            yield made(done)
        if conversation:
            yield made([(current, *conversation.result())])

    names = ["conv_id", *(part.split()[0] for part in PLANS.split(", "))]

    def made(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * len(names)
        kinds = [None if done else pa.int64()] + [pa.int64()] * 6 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names)

    ordered = faults.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "same", "copy")
    return ordered.select("conv_id", "turn", "initial", "fault").mapInArrow(plan, f"conv_id {key}, {PLANS}")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that are left or new after the edits of ``plan_repairs``: ``conv_id, position, role, text, edit``.

    ``position`` counts from 0 without gaps, and ``edit`` is the letter K, R or I. Conversations
    that lose all turns have no rows.
    """
    # each conversation's edits come first, then its turns
    edits = plans.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("same"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = _in_order(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "same", "role", "text")
    key = turns.schema["conv_id"].dataType.simpleString()

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, audit, at, position, state = None, "", 0, 0, START
        done: list[tuple] = []

        def add(role: str | None, text: str, letter: str) -> None:
            nonlocal position, state
            state = NEXT[state, role[0]] if role else ASSISTANT if state == USER else USER
            done.append((conv_id, position, role or ROLES[state], text, letter))
            position += 1

        def insert() -> None:
            nonlocal at
            while audit[at : at + 1] == "I":
                add(None, "", "I")
                at += 1

        for batch in batches:
            for key, kind, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if kind == 0:
                    insert()
                    conv_id, audit, at, position, state = key, text, 0, 0, START
                    continue
                insert()
                letter = audit[at]
                at += 1
                if letter != "D":
                    add(role if letter == "K" else None, text, letter)
            yield made(done)
            done.clear()
        insert()
        yield made(done)

    names = ["conv_id", "position", "role", "text", "edit"]

    def made(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * len(names)
        kinds = [None if done else pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names)

    ordered = _sorted(edits.unionByName(rows), "kind", F.asc_nulls_first("turn"), "same")
    return ordered.select("conv_id", "kind", "role", "text").mapInArrow(edit, f"conv_id {key}, position long, role string, text string, edit string")
