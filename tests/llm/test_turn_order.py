"""Conversation repair against a search over all edits, and on invented turns."""

import functools
import random

from blotter.llm.turn_order import Turn, repair, repaired_conversations

# What may follow each state of (s?(ua)+)?, and where it leads.
NEXT = {"start": {"s": "opened", "u": "asked"}, "opened": {"u": "asked"}, "asked": {"a": "answered"},
        "answered": {"u": "asked"}}


def searched(turns):
    """Least cost and first edits by trying every edit in every state."""
    @functools.cache
    def rest(k, state, inserted):
        options = [(0, "")] if k == len(turns) and state in ("start", "answered") else []
        if inserted < 6:
            for initial, after in NEXT[state].items():
                if initial != "s":
                    cost, edits = rest(k, after, inserted + 1)
                    options.append((cost + 3, "I" + edits))
        if k < len(turns):
            cost, edits = rest(k + 1, state, 0)
            options.append((cost + 4, "D" + edits))
            for initial, after in NEXT[state].items() if not turns[k].goes else ():
                cost, edits = rest(k + 1, after, 0)
                if initial == turns[k].initial:
                    options.append((cost + 3 * turns[k].cut, "K" + edits))
                elif initial != "s":
                    options.append((cost + 3 + 3 * turns[k].cut, "R" + edits))
        return min(options, default=(1 << 30, ""))
    return rest(0, "start", 0)


def test_repair_equals_a_search_over_all_edits():
    pick = random.Random(3)
    for case in range(6000):
        faults = pick.choice((0.1, 0.3, 0.6))
        regular = pick.random() < 0.6
        turns = []
        for k in range(pick.randrange(14)):
            goes = pick.random() < faults / 2
            initial = "ua"[k % 2] if regular and pick.random() > faults else pick.choice("uuaas x")
            turns.append(Turn(initial, goes, not goes and pick.random() < faults))
        assert repair(turns) == searched(tuple(turns)), turns


def test_long_conversations():
    pick = random.Random(4)
    wild = [Turn(pick.choice("ua"), pick.random() < 0.1, False) for _ in range(3000)]
    cost, audit = repair(wild)
    assert cost > 0 and len(audit) - audit.count("I") == 3000
    calm = [Turn("ua"[k % 2], False, False) for k in range(200_000)]
    assert repair(calm) == (0, "K" * 200_000)
    assert repair(calm[1:]) == (3, "I" + "K" * 199_999)


def test_conversations_of_a_table(spark):
    # Turns made up for the test; conversation 5 has nulls, a repeated row and turns without a number.
    rows = [(1, 1, "system", "Be kind."), (1, 2, "user", "Hi!"), (1, 3, "assistant", "Hello."),
            (2, 1, "user", "One?"), (2, 3, "user", "Two?"), (2, 4, "assistant", "Three"), (2, 9, "assistant", " \n"),
            (5, None, None, "A."), (5, None, "user", None), (5, 2, "assistant", "B. "), (5, 2, "assistant", "B. "),
            (None, 1, "user", "x" * 300_000 + "."), (7, 1, "", "No role.")]
    table = spark.createDataFrame([(*row, "other") for row in rows],
                                  "conv_id long, turn long, role string, text string, audit string")
    found = {r.conv_id: r for r in repaired_conversations(table).collect()}
    assert set(found) == {1, 2, 5, None, 7}

    def numbers(r):
        return r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit
    assert numbers(found[1]) == (0, 0, 0, 0, 0, 0, "KKK")
    # The second question goes without an answer; the third turn lacks its full stop, the last is empty.
    assert numbers(found[2]) == (5, 1, 0, 1, 2, 10, "KIKKD")
    assert [tuple(t) for t in found[2].repaired] == [("user", "One?"), ("assistant", ""), ("user", "Two?"),
                                                     ("assistant", "Three")]
    assert numbers(found[5]) == (0, 1, 1, 0, 2, 11, "RDKD")
    assert [tuple(t) for t in found[5].repaired] == [("user", "A."), ("assistant", "B. ")]
    assert numbers(found[None])[5:] == (3, "KI")
    assert numbers(found[7])[5:] == (4, "D") and found[7].repaired == []
    assert repaired_conversations(table.limit(0)).count() == 0
