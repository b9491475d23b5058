"""Repair of broken conversations by generalised LR parsing over the order of roles.

A conversation must read: nothing at all, or an optional system turn and then
pairs of a user and an assistant turn.  The parser takes each turn in every way
that an edit allows: keep it, give it another role, delete it, or insert a turn
before or after it.  Every way has its stack; stacks that share a top are
merged into the cheapest one, so their number stays small however long the
conversation is.  Of equally cheap repairs the one whose edits come first in
ASCII order wins, so the result never depends on chance.

Blank and repeated turns must go.  Cut-off turns may stay, at a price.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

#: LR automaton of ``talk -> nothing | chat``, ``chat -> u a | s u a | chat u a`` by role initials.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 3, (4, "u"): 5, (2, "a"): 6, (3, "a"): 7, (5, "a"): 7}
#: States at the end of a rule, with the number of symbols that ``chat`` then replaces.
REDUCE = {6: 2, 7: 3}
CHAT = 4
COMPLETE = (0, CHAT)

ROLES = {"u": "user", "a": "assistant"}
WHITE_SPACE = " \t\n\x0b\f\r"
#: A turn that has to be deleted.
UNUSABLE = "x"
#: A role that the grammar does not know.
OTHER = "o"

SCHEMA = """conv_id {}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint,
    cost bigint, audit string, repaired array<struct<role: string, text: string>>"""


class Parse(NamedTuple):
    """A stack of LR states, with what it took to get there."""

    cost: int
    audit: str
    roles: str
    stack: tuple[int, ...]

    def after(self, role: str, cost: int, edit: str) -> Parse | None:
        """The parse that takes one more turn of ``role``; None if the grammar has no place for it."""
        state = SHIFT.get((self.stack[-1], role))
        if state is None:
            return None
        stack = (*self.stack, state)
        if state in REDUCE:
            stack = (*stack[: -REDUCE[state]], CHAT)
        return Parse(self.cost + cost, self.audit + edit, self.roles + role, stack)


def _merge(tops: dict[int, Parse], parse: Parse | None) -> bool:
    """Keep ``parse`` if it is the best with its stack top so far."""
    if parse is None or (known := tops.get(parse.stack[-1])) and known[:2] <= parse[:2]:
        return False
    tops[parse.stack[-1]] = parse
    return True


def _insert(tops: dict[int, Parse]) -> dict[int, Parse]:
    """Add the parses that go on with inserted turns."""
    todo = list(tops.values())
    while todo:
        parse = todo.pop()
        todo += [more for role in ROLES if _merge(tops, more := parse.after(role, INSERT, "I"))]
    return tops


@lru_cache(maxsize=1 << 14)
def cheapest_repair(turns: str) -> Parse:
    """The best repair of a conversation given as role initials.

    Upper case marks a cut-off turn, ``x`` one that has to go, and ``o`` one whose
    role the grammar does not know.  ``audit`` has one
    letter for each edit: K(eep), R(elabel), D(elete), I(nsert).
    """
    tops = _insert({0: Parse(0, "", "", (0,))})
    for turn in turns:
        before, tops = tops, {}
        extra = CUT_OFF * turn.isupper()
        for parse in before.values():
            _merge(tops, parse._replace(cost=parse.cost + DELETE, audit=parse.audit + "D"))
            if turn != UNUSABLE:
                _merge(tops, parse.after(turn.lower(), extra, "K"))
                for role in ROLES:
                    _merge(tops, parse.after(role, RELABEL + extra, "R"))
        _insert(tops)
    return min(tops[state] for state in COMPLETE if state in tops)


def _initial(role: str) -> str:
    return role[0] if role[:1] in ("s", "u", "a") else OTHER


def repair(rows: list[tuple[int | None, str, str]]) -> tuple:
    """Faults, cost, edits and repaired turns of one conversation, given as (turn, role, text) in order."""
    faults, kinds, seen = {"blank": 0, "duplicate": 0, "truncated": 0}, [], set()
    for _, role, text in rows:
        solid, kind = text.rstrip(WHITE_SPACE), _initial(role)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
            kind = kind.upper() if fault == "truncated" else UNUSABLE
        kinds.append(kind)
    initials = [_initial(role) for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0

    best = cheapest_repair("".join(kinds))
    left, roles, repaired = iter(rows), iter(best.roles), []
    for edit in best.audit:
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit != "D":
            known = next(roles)
            repaired.append({"role": role if edit == "K" else ROLES[known], "text": text})
    return gaps, *faults.values(), illegal, best.cost, best.audit, repaired


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (conv_id, turn, role, text): faults found, edits made, and the repaired turns.

    * ``blank``, ``duplicate`` and ``truncated`` count turns by their first
      fault: no text, role and text as in an earlier turn, or no ``.``, ``!`` or
      ``?`` at the end; ``gaps`` counts missing turn numbers and ``illegal``
      neighbours whose roles may not follow each other.
    * ``cost`` and ``audit`` describe the cheapest repair (see the module notes),
      ``repaired`` holds its turns as structs of role and text.

    Turns are taken by number, nulls first, and at equal numbers by role and
    text.  A null role or text counts as empty; null conversation ids form one
    conversation.  Other columns are not read.  A conversation is one value,
    as a text is: one task holds it whole.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    row = F.struct(F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.select("conv_id", row.alias("row")).groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                found = [repair([(r["turn"], r["role"], r["text"]) for r in rows]) for rows in part.column(1).to_pylist()]
                columns = [pa.array(c, t.type) for c, t in zip(zip(*found, strict=True), fields, strict=True)]
                yield pa.record_batch([part.column(0), *columns], ["conv_id", *(f.name for f in fields)])

    long, text = pa.int64(), pa.string()
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    turn_type = pa.list_(pa.struct([("role", text), ("text", text)]))
    fields = [*(pa.field(name, long) for name in names), pa.field("audit", text), pa.field("repaired", turn_type)]
    return talks.mapInArrow(repaired, SCHEMA.format(kind))
