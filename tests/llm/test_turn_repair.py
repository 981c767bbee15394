"""The cheapest edits of conversations against all possible ones."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import product

import pytest

from seasonlens.llm.turn_repair import CheapestEdits, repair_reports, repaired_turns

LEGAL = re.compile("(s?(ua)+)?")


def all_edits(rows):
    """(cost, letters) of the cheapest legal way, out of every way with up to two inserted turns in each gap."""
    gaps = ["", "u", "a", "ua", "au"]
    own = []
    for initial, must_go, truncated in rows:
        kinds = [(4, "D", "")]
        if not must_go:
            kinds += [(3 * truncated, "K", initial or "?"), *((3 + 3 * truncated, "R", r) for r in "ua")]
        own.append(kinds)
    found = []
    for inserted in product(gaps, repeat=len(rows) + 1):
        for chosen in product(*own):
            cost, letters, roles = 3 * len(inserted[0]), "I" * len(inserted[0]), inserted[0]
            for (c, letter, role), more in zip(chosen, inserted[1:], strict=True):
                cost, letters, roles = cost + c + 3 * len(more), letters + letter + "I" * len(more), roles + role + more
            if LEGAL.fullmatch(roles):
                found.append((cost, letters))
    return min(found)


def cheapest(rows, room=64):
    edits = CheapestEdits(room)
    return "".join([*(edits.add(*row) for row in rows), edits.finish()])


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_edits_are_the_cheapest_and_first_in_the_alphabet(length):
    turns = [("s", False, False), ("u", False, False), ("a", False, True), ("x", False, False), ("u", True, False), ("a", False, False), ("", False, True)]
    for rows in product(turns[: 7 if length < 3 else 4], repeat=length):
        assert cheapest(rows) == all_edits(rows)[1]


def test_long_conversations_are_settled_in_parts():
    rows = [("s", False, False), *[("u", False, False), ("a", False, True), ("a", False, False), ("u", True, False), ("x", False, False)] * 300]
    whole = cheapest(rows, 10_000)
    assert cheapest(rows, 8) == cheapest(rows, 16) == whole
    strange = [("x", False, False)] * 501  # no two paths agree before the end
    assert cheapest(strange, 8) == cheapest(strange, 10_000) == "D" + "R" * 500


def _turns(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, id string")


def test_reports_of_odd_conversations(spark):
    # Made-up chats with missing numbers, repeated rows, nulls and blank texts.
    rows = [
        (1, 0, "user", "Hello there.", "x"), (1, 1, "assistant", "Good day.", "x"),
        (2, 3, "assistant", "Cut off", None), (2, 0, "user", "Why?", None), (2, 0, "user", "Why?", None), (2, 5, "user", " \n", None),
        (3, None, None, None, None),
        (None, 0, "user", "Lost.", None),
    ]
    turns = _turns(spark, rows)
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_reports(turns, _turns(spark, [*rows, (4, 0, "user", "Gone.", None)])).collect()}
    assert found[1] == (0, 0, 0, 0, 0, 0, "KK", sha256(b"user:Hello there.\nassistant:Good day.").hexdigest())
    assert found[2] == (3, 1, 1, 1, 1, 11, "KDKD", sha256(b"user:Why?\nassistant:Cut off").hexdigest())
    assert found[3] == (0, 1, 0, 0, 0, 4, "D", sha256(b"").hexdigest())
    assert found[4] == (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())
    assert set(found) == {1, 2, 3, 4}
    assert repair_reports(turns.limit(0)).count() == 0


def test_repaired_turns_hold_the_texts(spark):
    long = "word " * 200_000 + "end."
    rows = [(7, 0, "assistant", long, ""), (7, 1, "tool", "Found it.", ""), (7, 2, "assistant", "Done.", "")]
    found = [(r["edit"], r["role"], r["text"]) for r in repaired_turns(_turns(spark, rows)).orderBy("step").collect()]
    assert found == [("I", "user", ""), ("K", "assistant", long), ("R", "user", "Found it."), ("K", "assistant", "Done.")]
