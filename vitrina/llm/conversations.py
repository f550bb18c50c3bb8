"""Repairing the structure of conversations at the least cost.

A good conversation has an optional system turn, then user and assistant turns
that alternate and end with the assistant.  Turns without text and repeated
turns must go, and turns that break off are better dropped.  Each turn can be
kept, get another role or be deleted, and empty turns can be inserted; every
edit has a cost.  The cheapest edits follow from dynamic programming over four
states: what the last turn so far was.

A conversation can be far longer than one task should take, so turns are dealt
into blocks that are solved in parallel, each from a guess of the costs behind
it.  From most guesses a block arrives at the same costs but for a constant,
which changes no choice (Maleki, Musuvathi and Mytkowicz, 2014).  So blocks are
solved again only where their neighbour's costs differ from the guess by more
than a constant, until none does.  The costs to the end that have been stitched
together so then guide the choice of edits from the beginning on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.tables import stored

BLOCK_BITS = 12  # a block has 4,096 turns
DELETE, INSERT, RENAME, BROKEN_OFF = 2, 5, 1, 5
FAULTS = ["blank", "duplicate", "truncated"]
NAMES = {"u": "user", "a": "assistant"}
START, SYSTEM, USER, ASSISTANT = range(4)
END = (0, 2 * INSERT, INSERT, 0)  # what is missing at the end, by state

Costs = tuple[int, ...]


def _next_role(state: int) -> str:
    """The role that a user or assistant turn has after ``state``."""
    return "a" if state == USER else "u"


def _after(state: int, role: str | None) -> int | None:
    """The state after a turn of ``role``, or None if it can't stand there."""
    if role == "s" and state == START:
        return SYSTEM
    return {"u": USER, "a": ASSISTANT}[role] if role == _next_role(state) else None


def _moves(behind: Costs, role: str | None, fault: str | None, state: int) -> list[tuple[int, str, int]]:
    """Costs to the end, letters and next states of the edits that use up a turn."""
    found = [(DELETE + behind[state], "D", state)]
    if fault in ("blank", "duplicate"):
        return found
    extra = BROKEN_OFF * (fault == "truncated")
    if (kept := _after(state, role)) is not None:
        found.append((extra + behind[kept], "K", kept))
    renamed = _after(state, _next_role(state))
    return [*found, (extra + RENAME + behind[renamed], "R", renamed)]


@cache
def _costs(behind: Costs, role: str | None, fault: str | None) -> Costs:
    """Costs to the end by state before a turn, given those behind it."""
    found = [min(_moves(behind, role, fault, state))[0] for state in range(4)]
    for state in (USER, ASSISTANT, START, SYSTEM):
        found[state] = min(found[state], INSERT + found[_after(state, _next_role(state))])
    return tuple(found)


@cache
def costs_before(behind: Costs, role: str | None, fault: str | None) -> Costs:
    """Costs to the end by state before a turn, less their minimum."""
    found = _costs(behind, role, fault)
    return tuple(c - min(found) for c in found)


@cache
def best_edits(behind: Costs, role: str | None, fault: str | None, state: int) -> tuple[str, str, int]:
    """The cheapest edits at one turn, by letter where equal: letters, roles (``-`` if deleted) and next state."""
    here, letters, roles = _costs(behind, role, fault), "", ""
    while not letters or letters[-1] == "I":
        inserted = _after(state, _next_role(state))
        choices = [*_moves(behind, role, fault, state), (INSERT + here[inserted], "I", inserted)]
        letter, after = min(choice[1:] for choice in choices if choice[0] == here[state])
        letters += letter
        roles += {"D": "-", "K": role}.get(letter) or _next_role(state)
        state = after
    return letters, roles, state


def _solve(turns: list[tuple[str | None, str | None]], behind: Costs, state: int) -> tuple[Costs, int, list[tuple[str, str]]]:
    """Costs before, the state after, and the edits of consecutive turns (role initial and fault)."""
    costs = [behind]
    for turn in reversed(turns):
        costs.append(costs_before(costs[-1], *turn))
    edits = []
    for turn, own in zip(turns, reversed(costs[:-1])):
        *edit, state = best_edits(own, *turn, state)
        edits.append(tuple(edit))
    return costs[-1], state, edits


def _parts(table: pa.Table) -> Iterator[tuple[list[dict], Costs, int]]:
    """The turns of each conversation in a block, the costs behind them and the state before them."""
    rows, start = table.sort_by("pos").to_pylist(), 0
    for i in range(1, len(rows) + 1):
        if i == len(rows) or rows[i]["conv"] != rows[start]["conv"]:
            own, start = rows[start:i], i
            yield own, tuple(own[0]["behind"] or END), own[0]["state"] or START


def _solve_ends(table: pa.Table) -> pa.Table:
    """What the blocks beside a part of a conversation need to know of it."""
    found = []
    for rows, behind, state in _parts(table):
        before, after, _ = _solve([(r["role"], r["fault"]) for r in rows], behind, state)
        found.append({"conv": rows[0]["conv"], "block": rows[0]["block"], "costs": before, "leaves": after})
    return pa.Table.from_pylist(found, pa.schema({"conv": pa.int64(), "block": pa.int64(), "costs": pa.list_(pa.int32()), "leaves": pa.int32()}))


def _solve_turns(table: pa.Table) -> pa.Table:
    """``pos``, ``fault``, ``edits``, ``roles`` and ``legal`` of every turn in a block."""
    found = []
    for rows, behind, state in _parts(table):
        _, state, edits = _solve([(r["role"], r["fault"]) for r in rows], behind, state)
        if rows[0]["last"]:
            while state not in (START, ASSISTANT):
                edits[-1] = edits[-1][0] + "I", edits[-1][1] + _next_role(state)
                state = _after(state, _next_role(state))
        earlier = rows[0]["earlier"]
        for row, (letters, roles) in zip(rows, edits):
            legal = earlier is None or (earlier + row["initial"]) in ("su", "ua", "au")
            found.append({"pos": row["pos"], "fault": row["fault"], "edits": letters, "roles": roles, "legal": legal})
            earlier = row["initial"]
    return pa.Table.from_pylist(found, pa.schema([
        ("pos", pa.int64()), *((c, pa.string()) for c in ("fault", "edits", "roles")), ("legal", pa.bool_())]))


def _stitched(turns: DataFrame) -> DataFrame:
    """For each part of a conversation that spans blocks: the costs ``behind`` it, the ``state`` before it, and its neighbours."""
    order = Window.partitionBy("conv").orderBy("block")  # one row for each block
    parts = turns.groupBy("conv", "block").agg(F.max_by("initial", "pos").alias("initial")).select(
        "conv", "block", F.lag("block").over(order).alias("left"), F.lead("block").over(order).alias("right"),
        F.lag("initial").over(order).alias("earlier"))
    end = F.array(*map(F.lit, END))
    guess = F.when(F.col("left").isNull(), START).otherwise(ASSISTANT)
    open_parts = stored(parts.where("left is not null or right is not null").select("*", end.alias("behind"), guess.alias("state")), "parts")
    keys = ["conv", "block"]
    solved, wrong = None, open_parts
    while not wrong.isEmpty():
        new = turns.join(wrong.select(*keys, "behind", "state"), keys).groupBy("block").applyInArrow(
            _solve_ends, "conv long, block long, costs array<int>, leaves int")
        new = wrong.join(new, keys)
        solved = stored(new if solved is None else new.unionByName(solved.join(wrong, keys, "left_anti")), "solved")
        right = solved.select("conv", F.col("block").alias("right"), F.col("costs").alias("true_behind"))
        left = solved.select("conv", F.col("block").alias("left"), F.col("leaves").alias("true_state"))
        wrong = solved.join(right, ["conv", "right"], "left").join(left, ["conv", "left"], "left").select(
            *keys, "left", "right", "earlier", "behind", "state",
            F.coalesce("true_behind", end).alias("new_behind"), F.coalesce("true_state", F.lit(START)).alias("new_state"))
        wrong = stored(wrong.where("behind != new_behind or state != new_state").select(
            *keys, "left", "right", "earlier", F.col("new_behind").alias("behind"), F.col("new_state").alias("state")), "wrong")
    return open_parts if solved is None else solved


def find_edits(turns: DataFrame) -> DataFrame:
    """Every row of ``turns`` with its fault and the edits that repair its conversation at the least cost.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or
    text counts as a space, and rows without ``conv_id`` are one conversation.
    Other columns are not read.  Rows are taken by ``turn`` (null first), then
    by role and text.  Added are ``pos``, which gives that order; ``fault``
    (``blank``, ``duplicate`` of an earlier turn, ``truncated`` or null);
    ``legal``, whether the role may follow the one before; ``edits``, a letter
    for each edit: I inserts an empty turn, D deletes, K keeps and R renames this
    one; and ``roles``, the initials that result (``-`` if deleted).  Of equally
    cheap edits, the first in the alphabet are taken.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    order = ["conv_id", "turn", "role", F.left("text", F.lit(50)), F.xxhash64("text")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(rows.select(F.monotonically_increasing_id().alias("pos"), "*"), "turns")
    same = [F.xxhash64("conv_id").alias("conv"), F.xxhash64("role", "text").alias("said"), F.xxhash64(F.lit(1), "text").alias("check")]
    keys = ["conv", "said", "check"]
    ends = F.regexp_extract("text", r"([^ \t-\r])[ \t-\r]*\z", 1)
    short = rows.select("pos", *same, F.left("role", F.lit(1)).alias("initial"), ends.alias("ends"))
    first = stored(short.groupBy(keys).agg(F.min("pos").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated")
    fault = F.when(F.col("ends") == "", "blank").when(F.col("pos") > F.col("first"), "duplicate").when(
        ~F.col("ends").isin(".", "!", "?"), "truncated")
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial"))
    short = stored(short.join(first, keys, "left").select(
        "conv", F.shiftright("pos", BLOCK_BITS).alias("block"), "pos", "initial", role.alias("role"), fault.alias("fault")), "faults")
    parts = _stitched(short).select("conv", "block", "behind", "state", "earlier", F.col("right").alias("next"))
    whole = short.join(parts, ["conv", "block"], "left").withColumn("last", F.col("next").isNull()).drop("next")
    edits = whole.groupBy("block").applyInArrow(_solve_turns, "pos long, fault string, edits string, roles string, legal boolean")
    return rows.join(edits, "pos")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``pos`` and ``step`` (their order), ``role`` and ``text``.

    See :func:`find_edits` for the input and for how it is repaired.
    """
    letters, roles = (F.split(F.col(c), "") for c in ("edits", "roles"))
    rows = find_edits(turns).select("*", F.posexplode(F.arrays_zip(letters.alias("edit"), roles.alias("initial"))).alias("step", "new"))
    role = F.when(F.col("new.edit") == "K", F.col("role")).when(F.col("new.initial") == "u", NAMES["u"]).otherwise(NAMES["a"])
    text = F.when(F.col("new.edit") == "I", "").otherwise(F.col("text"))
    return rows.where("new.edit in ('I', 'K', 'R')").select("conv_id", "pos", "step", role.alias("role"), text.alias("text"))


class _Report:
    """Adds up the turns of one conversation, taken in order."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.gaps, self.illegal, self.cost = conv_id, None, 0, 0, 0
        self.faults, self.audit, self.hash, self.line = dict.fromkeys(FAULTS, 0), [], sha256(), b""

    def add(self, row: dict) -> None:
        turn, fault = row["turn"], row["fault"]
        if turn is not None:
            self.gaps += max(0, turn - self.turns - 1) if self.turns is not None else 0
            self.turns = turn
        self.illegal += not row["legal"]
        if fault:
            self.faults[fault] += 1
        self.audit.append(row["edits"])
        for edit, role in zip(row["edits"], row["roles"]):
            self.cost += {"D": DELETE, "I": INSERT, "R": RENAME, "K": 0}[edit] + BROKEN_OFF * (edit in "KR" and fault == "truncated")
            if edit != "D":
                name, text = row["role"] if edit == "K" else NAMES[role], "" if edit == "I" else row["text"]
                self.hash.update(self.line + f"{name}:{text}".encode())
                self.line = b"\n"

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "gaps": self.gaps, **self.faults, "illegal": self.illegal, "cost": self.cost,
                "audit": "".join(self.audit), "repaired_sha256": self.hash.hexdigest()}


def repair_report(edits: DataFrame) -> DataFrame:
    """One row for each conversation in a result of :func:`find_edits`.

    ``gaps`` (missing turn numbers), the number of ``blank``, ``duplicate`` and
    ``truncated`` turns, ``illegal`` successions of roles, the ``cost`` and letters
    (``audit``) of the edits, and the SHA-256 of the repaired turns, a line
    ``role:text`` each.  Turns are added up as they come, so a conversation needs
    little memory however long it is.
    """
    counts = ("gaps", *FAULTS, "illegal", "cost")
    id_type = edits.schema["conv_id"].dataType.simpleString()
    schema = ", ".join([f"conv_id {id_type}", *(f"{c} long" for c in counts), "audit string, repaired_sha256 string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report, types = None, None
        for batch in batches:
            types = pa.schema([batch.schema.field("conv_id"), *((c, pa.int64()) for c in counts),
                               ("audit", pa.string()), ("repaired_sha256", pa.string())])
            done = []
            for row in batch.to_pylist():
                if report is None or row["conv_id"] != report.conv_id:
                    done += [report.row()] if report else []
                    report = _Report(row["conv_id"])
                report.add(row)
            yield pa.RecordBatch.from_pylist(done, types)
        if report:
            yield pa.RecordBatch.from_pylist([report.row()], types)

    columns = ["conv_id", F.col("turn").cast("long").alias("turn"), "role", "text", "fault", "legal", "edits", "roles"]
    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "pos").select(*columns).mapInArrow(run, schema)
