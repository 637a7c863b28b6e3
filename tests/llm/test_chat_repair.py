from __future__ import annotations

import random
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import chat_repair
from tallyhouse.llm.chat_repair import repair_conversations
from tallyhouse.llm.queries import repair_report



def legal(roles: str) -> bool:
    pairs = roles.removeprefix("s")
    return roles == "" or (pairs != "" and pairs == "ua" * (len(pairs) // 2))


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """The cheapest edits by trying all of them, with up to two insertions at each place."""
    seen, options = set(), [[(5 * k, "I" * k, made) for k in range(3) for made in map("".join, product("ua", repeat=k))]]
    for role, text in rows:
        said = text.strip(" \t\n\x0b\x0c\r")
        edits = [(2, "D", "")]
        if said and (role, text) not in seen:
            cut = 0 if said[-1] in ".!?" else 5
            edits += [(cut, "K", role[:1] or "?"), (cut + 1, "R", "u"), (cut + 1, "R", "a")]
        seen.add((role, text))
        options += [edits, options[0]]
    best = None
    for choice in product(*options):
        if legal("".join(c[2] for c in choice)):
            found = sum(c[0] for c in choice), "".join(c[1] for c in choice)
            best = found if best is None or found < best else best
    return best


# All conversations here are made up for the tests.
def test_edits_are_the_cheapest_of_all(spark):
    pick = random.Random(3)
    talks = [[(pick.choice(["user", "assistant", "system", "u", "", "Robot"]), pick.choice(["Hi.", "Ho!", "cut", " ", "Why? "]))
              for _ in range(pick.randrange(4))] for _ in range(60)]
    rows = [(n, turn, role, text) for n, talk in enumerate(talks) for turn, (role, text) in enumerate(talk)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.cost, r.audit) for r in repair_report(frame, spark.range(60).select(F.col("id").alias("conv_id"))).collect()}
    assert got == {n: cheapest(talk) for n, talk in enumerate(talks)}


@pytest.mark.parametrize("held", [1, 300, 1 << 22])
def test_repaired_messages_of_long_conversations(spark, monkeypatch, held):
    """Whatever is spilled, the result is the same, and legal."""
    pick = random.Random(5)
    rows = [(turn, pick.choice(["user", "assistant", "system"]), f"{turn % 700} ok" + pick.choice([".", ""]), False) for turn in range(2_000)]
    whole = list(chat_repair._repaired(rows))
    monkeypatch.setattr(chat_repair._Spill.__init__, "__defaults__", (held,))
    assert list(chat_repair._repaired(rows)) == whole
    assert legal("".join(role[0] for _, _, role, _, edit, _ in whole if edit != "D"))
    assert [turn for turn, *_, edit, _ in whole if edit != "I"] == list(range(2_000))


def test_nulls_repeats_and_clashing_columns(spark):
    rows = [(None, None, None, None), (None, 1, "user", "Hi."), (1, 4, "user", "Hi."), (1, 4, "user", "Hi."), (1, None, "system", "Be."),
            (1, 9, "assistant", "Yes."), (2, None, "user", None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns(
        {"key": F.lit(1), "seen": F.lit(True), "place": F.lit("x"), "edit": F.lit("x")})
    told = {}
    for r in repair_conversations(frame).collect():
        told.setdefault(r.conv_id, []).append((r.position, r.turn, r.role, r.text, r.edit, r.fault))
    assert told[None] == [(0, None, " ", " ", "D", "blank"), (1, 1, "user", "Hi.", "D", None)]
    assert told[1] == [(0, None, "system", "Be.", "K", None), (1, 4, "user", "Hi.", "K", None), (2, 4, "user", "Hi.", "D", "duplicate"),
                       (3, 9, "assistant", "Yes.", "K", None)]
    ids = spark.createDataFrame([(1,), (2,), (3,)], "conv_id long")
    report = {r.conv_id: r.asDict() for r in repair_report(frame, ids).collect()}
    assert report[1]["gaps"] == 4 and report[1]["duplicate"] == 1 and report[1]["illegal"] == 1 and report[1]["audit"] == "KKDK"
    assert report[1]["repaired_sha256"] == sha256(b"system:Be.\nuser:Hi.\nassistant:Yes.").hexdigest()
    assert report[2]["audit"] == "D" and report[2]["gaps"] == 0 and report[2]["repaired_sha256"] == sha256(b"").hexdigest()
    assert report[3] == {"conv_id": 3, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": "",
                         "repaired_sha256": sha256(b"").hexdigest()}
    assert repair_conversations(frame.limit(0)).count() == 0
