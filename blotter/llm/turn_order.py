"""Repair of conversations whose turns are missing, repeated, empty, cut short or in the wrong role.

A sound conversation has the role initials ``(s?(ua)+)?``: perhaps a system
turn, then pairs of a user's and an assistant's turn.  Each conversation is
aligned to the alternating string of each feasible length, and the cheapest
alignment says what to do with each turn.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.textbytes import BLOCK_BYTES, WHITE_SPACE

# What it costs to change a turn's role, delete a turn, insert one, and keep one that is cut short.
REROLE, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3

ROLES = ("user", "assistant")
NEVER = 1 << 40

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPORT = (f"conv_id long, {', '.join(f'{name} long' for name in COUNTS)}, audit string, "
          "repaired array<struct<role: string, text: string>>")


class Turn(NamedTuple):
    """A turn as the alignment sees it: role initial, whether it has to go, whether it is cut short."""

    initial: str
    goes: bool
    cut: bool


class Alignment:
    """Least costs of aligning the rest of some turns to the rest of an alternating string.

    The string ends with ``last``.  How much of it is left is counted from the
    number of turns left that may stay, from ``low`` fewer to ``high`` more, so
    one table serves the strings of all these lengths.
    """

    def __init__(self, turns: Sequence[Turn], last: str, low: int, high: int):
        self.turns, self.last, self.low = turns, last, low
        offsets = np.arange(-low, high + 1)
        inserts = INSERT * np.arange(len(offsets))
        self.staying = [0]
        rows = [np.where(offsets >= 0, INSERT * offsets, NEVER)]
        for turn in reversed(turns):
            below = rows[-1]
            if turn.goes:
                self.staying.append(self.staying[-1])
                rows.append(below + DELETE)
                continue
            self.staying.append(self.staying[-1] + 1)
            left = self.staying[-1] + offsets
            fits = (left % 2 == 1) == (turn.initial == last) if turn.initial in "ua" else np.False_
            put = np.where(left > 0, below + np.where(fits, 0, REROLE) + CUT_SHORT * turn.cut, NEVER)
            deleted = np.append(below[1:], NEVER) + DELETE
            best = np.where(left >= 0, np.minimum(put, deleted), NEVER)
            rows.append(np.minimum.accumulate(best - inserts) + inserts)
        self.staying.reverse()
        self.costs = [row.tolist() for row in reversed(rows)]

    def starts(self, turn: int, first: str, least: int) -> list[tuple[int, int]]:
        """Cost and place in the table of each string that starts with ``first`` and has at least ``least`` letters."""
        odd = first == self.last
        return [(cost, k) for k, cost in enumerate(self.costs[turn])
                if (left := self.staying[turn] + k - self.low) >= least and (left % 2 == 1) == odd]

    def audit(self, turn: int, places: list[int]) -> str:
        """The first in ASCII order of the cheapest edits from ``turn`` on, over the strings at ``places``.

        Strings whose edits agree so far have used the same turns and letters,
        so they are traced together and leave when another has a lower edit.
        """
        edits = []
        while turn < len(self.turns) or self.staying[turn] + places[0] > self.low:
            for edit, cost, below, shift in self.steps(turn, places[0]):
                here, there = self.costs[turn], self.costs[below]
                kept = [k + shift for k in places if 0 <= k + shift < len(there) and here[k] == there[k + shift] + cost]
                if kept:
                    edits.append(edit)
                    turn, places = below, kept
                    break
        return "".join(edits)

    def steps(self, turn: int, place: int) -> Iterator[tuple[str, int, int, int]]:
        """Each edit in ASCII order with its cost, the turn after it and its step in the table.

        All strings traced together have the same next letter, as their lengths differ by even numbers.
        """
        now = self.turns[turn] if turn < len(self.turns) else None
        if now:
            yield "D", DELETE, turn + 1, 0 if now.goes else 1
        yield "I", INSERT, turn, -1
        if now and not now.goes:
            odd = (self.staying[turn] + place - self.low) % 2 == 1
            fits = now.initial in "ua" and odd == (now.initial == self.last)
            yield ("K" if fits else "R"), (0 if fits else REROLE) + CUT_SHORT * now.cut, turn + 1, 0


def cheapest(table: Alignment, first: str, opening: bool) -> tuple[int, list[tuple[str, int, list[int]]]]:
    """Least cost over all strings of a table, and where the alignments of that cost start, with the edits before."""
    options = [("", 0, table.starts(0, first, 0), 0)]
    if opening:  # the system turn that opens the conversation; all turns before it go
        options += [("D" * k + "K", k + 1, table.starts(k + 1, "u", 1), DELETE * k + CUT_SHORT * turn.cut)
                    for k, turn in enumerate(table.turns) if turn.initial == "s" and not turn.goes]
    best = min(cost + before for _, _, starts, before in options for cost, _ in starts)
    return best, [(edits, turn, places) for edits, turn, starts, before in options
                  if (places := [k for cost, k in starts if cost + before == best])]


def aligned(turns: Sequence[Turn], first: str, last: str, opening: bool) -> tuple[int, str]:
    """Least cost and edits that turn ``turns`` into an alternating string from ``first`` to ``last``.

    A narrow band around equal lengths gives a cost to beat.  No alignment of
    that cost strays further than its surplus pays for: 3 for each letter
    inserted, and for each turn deleted 4, or 1 if it is cut short and costs 3 anyway.
    """
    low = high = 1
    table = Alignment(turns, last, low, high)
    cost, found = cheapest(table, first, opening)
    cut = sum(turn.cut for turn in turns if not turn.goes)
    surplus = cost - DELETE * sum(turn.goes for turn in turns) - CUT_SHORT * cut
    low = min(surplus, cut) + max(surplus - cut, 0) // DELETE
    high = surplus // INSERT
    if max(low, high) > 1:
        table = Alignment(turns, last, max(low, 1), max(high, 1))
        cost, found = cheapest(table, first, opening)
    return cost, min(edits + table.audit(turn, places) for edits, turn, places in found)


def repair(turns: Sequence[Turn]) -> tuple[int, str]:
    """Least cost and edits (Delete, Insert, Keep, Rerole, by initial) that make a conversation sound.

    Of equally cheap edits, the first in ASCII order.  The third of three sound
    turns in turn is kept by every cheapest repair: edits that put it out of
    step cost more than an insertion after it.  So the conversation is cut
    there, and the time for a long one grows with its length.
    """
    cost, edits, begin, first = 0, [], 0, "u"
    sound = 0
    for k, turn in enumerate(turns):
        if turn.goes or turn.cut or turn.initial not in "ua":
            sound = 0
            continue
        sound = sound + 1 if sound and turns[k - 1].initial != turn.initial else 1
        if sound >= 3:
            if begin == k:
                edits.append("K")
            else:
                more, audit = aligned(turns[begin:k + 1], first, turn.initial, begin == 0)
                cost += more
                edits.append(audit)
            begin, first = k + 1, "a" if turn.initial == "u" else "u"
    if begin < len(turns) or first == "a":
        more, audit = aligned(turns[begin:], first, "a", begin == 0)
        cost += more
        edits.append(audit)
    return cost, "".join(edits)


def applied(audit: str, rows: list[tuple[str, str]]) -> list[dict[str, str]]:
    """The repaired turns, from the edits and the role and text of each turn."""
    left, out, users = iter(rows), [], True
    for edit in audit:
        role, text = next(left) if edit != "I" else ("", "")
        if edit == "D":
            continue
        out.append({"role": role if edit == "K" else ROLES[0 if users else 1], "text": text})
        users = not users if edit != "K" else role[0] != "u"
    return out


def report(conv_id: int | None, rows: list[tuple]) -> dict:
    """The result for one conversation from its (turn, role, text, blank, cut short) in order."""
    seen, turns = set(), []
    counts = dict.fromkeys(COUNTS, 0)
    for _, role, text, blank, cut in rows:
        repeated = (role, text) in seen
        seen.add((role, text))
        fault = "blank" if blank else "duplicate" if repeated else "truncated" if cut else None
        if fault:
            counts[fault] += 1
        # A role without an initial can only be changed.
        turns.append(Turn(role[:1] or " ", fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {row[0] for row in rows} - {None}
    if numbers:
        counts["gaps"] = max(numbers) - min(numbers) + 1 - len(numbers)
    counts["illegal"] = sum(a.initial + b.initial not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    counts["cost"], audit = repair(turns)
    return {"conv_id": conv_id, **counts, "audit": audit, "repaired": applied(audit, [row[1:3] for row in rows])}


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    done, size = [], 0
    for conv_id, group in itertools.groupby(rows, key=lambda row: row[0]):
        done.append(report(conv_id, [row[1:] for row in group]))
        size += sum(len(turn["text"]) + 64 for turn in done[-1]["repaired"])
        if size > BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(done, _SCHEMA)
            done, size = [], 0
    if done:
        yield pa.RecordBatch.from_pylist(done, _SCHEMA)


_SCHEMA = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in COUNTS), ("audit", pa.string()),
                     ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Repair every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns a row per ``conv_id``, a null one included:

    - ``gaps``: turn numbers missing between the first and the last;
    - ``blank``, ``duplicate`` (role and text of an earlier turn) and ``truncated`` (not ending in ``.``, ``!`` or
      ``?``): turns by their first fault;
    - ``illegal``: adjacent turns whose roles do not follow each other;
    - ``cost``, ``audit``: the cheapest repair and its edits (D delete, I insert, K keep, R change the role), the
      first in ASCII order of equally cheap ones.  Blank and duplicate turns are always deleted;
    - ``repaired``: role and text of each turn after it; inserted turns are empty.

    Turns are taken by number, nulls first, and equal numbers by role and text.
    A null role or text is one space.  Other columns are ignored, and an empty
    table gives no rows.  A conversation is one row of the result, so it has to
    fit in a task's memory; its costs are computed piece by piece.
    """
    spaces = WHITE_SPACE.decode()
    shown = F.rtrim("text", F.lit(spaces))
    known = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"))
    ordered = (known.withColumns({"blank": shown == "", "cut": ~F.right(shown, F.lit(1)).isin(".", "!", "?")})
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(_reports, REPORT)
