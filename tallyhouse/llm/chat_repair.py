"""Repairing the structure of conversations with the fewest and least edits.

A repaired conversation is empty, or holds an optional system message and then
user and assistant messages in turn, ending with the assistant. Messages are
kept, given another role, deleted, or empty ones inserted. The cheapest way is
found by dynamic programming over each conversation in its order: all that
matters of the messages so far is the last role, what each way to it has cost
and which of these ways comes first by its letters.

Rows are shuffled once, by conversation, and sorted by turn. Python then reads
them as a stream and carries the state from batch to batch, so that memory
doesn't grow with a conversation. Messages and backpointers of long ones wait
in Spark's local folders of the task, like other data that a task spills.
"""

from __future__ import annotations

import os
import pickle
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby, islice
from operator import itemgetter
from tempfile import TemporaryFile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
#: The initials of roles that may follow each last role; "" is the start.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
#: What may be said after each last role by an inserted or relabelled message.
SPEAKER = {"": "user", "s": "user", "u": "assistant", "a": "user"}
#: Empty messages that complete a conversation after each last role.
MISSING = {"": 0, "s": 2, "u": 1, "a": 0}
KEEP, RELABEL, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
#: No way that costs this much more than the best can still win, as one
#: deleted and two inserted messages lead from any last role to any other.
HOPELESS = DELETE + 2 * INSERT + 1
HELD = 1 << 22  # characters of messages that are held in memory
ROWS = 2_000  # messages in a batch of results


class _Spill:
    """A list of any length: full blocks move to a file of the task."""

    def __init__(self, room: int = HELD):
        self.room, self.block, self.size, self.file, self.starts = room, [], 0, None, []

    def append(self, item, size: int = 1) -> None:
        self.block.append(item)
        self.size += size
        if self.size >= self.room:
            if self.file is None:
                self.file = TemporaryFile(dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None)
            self.starts.append(self.file.seek(0, os.SEEK_END))
            pickle.dump(self.block, self.file)
            self.block, self.size = [], 0

    def _load(self, start: int) -> list:
        self.file.seek(start)
        return pickle.load(self.file)

    def __iter__(self) -> Iterator:
        for start in self.starts:
            yield from self._load(start)
        yield from self.block

    def __reversed__(self) -> Iterator:
        yield from reversed(self.block)
        for start in reversed(self.starts):
            yield from reversed(self._load(start))


def fault_of(text: str, seen: bool) -> str | None:
    """The first fault of a message; ``seen`` says whether it repeats an earlier one."""
    said = text.rstrip(SPACE)
    if not said:
        return "blank"
    if seen:
        return "duplicate"
    return None if said[-1] in ".!?" else "truncated"


@cache
def _advance(ways: tuple[tuple[str, int], ...], initial: str, fault: str | None) -> tuple[tuple, tuple]:
    """Extend the best way to each last role by one message.

    ``ways`` holds (last role, cost beyond the cheapest way) in the order of
    the ways' letters. Returns the new ways, and for each the place of the one
    it extends and the letters added. No way's letters begin with another's, as
    all end with this message's edit, so their order stays whatever follows.
    """
    found: dict[str, tuple[int, int, str]] = {}

    def offer(last: str, cost: int, way: int, letters: str) -> None:
        found[last] = min(found.get(last, (cost, way, letters)), (cost, way, letters))

    for way, (last, cost) in enumerate(ways):
        offer(last, cost + DELETE, way, "D")
        if fault in ("blank", "duplicate"):
            continue
        cost += CUT_OFF if fault else 0
        for inserted in range(3):
            if initial and initial in FOLLOWING[last]:
                offer(initial, cost + KEEP, way, "I" * inserted + "K")
            last_now = SPEAKER[last][0]
            offer(last_now, cost + RELABEL, way, "I" * inserted + "R")
            last, cost = last_now, cost + INSERT
    least = min(found.values())[0]
    kept = sorted((f for f in found.items() if f[1][0] - least < HOPELESS), key=lambda f: f[1][1:])
    return tuple((last, cost - least) for last, (cost, _, _) in kept), tuple(f[1:] for _, f in kept)


def _repaired(messages: Iterable[tuple]) -> Iterator[tuple]:
    """One conversation's rows of (turn, role, text, seen) with their edits, inserted messages among them."""
    ways, held, steps = (("", 0),), _Spill(), _Spill()
    for turn, role, text, seen in messages:
        fault = fault_of(text, seen)
        held.append((turn, role, text, fault), len(text) + 50)
        ways, backpointers = _advance(ways, role[:1], fault)
        steps.append(backpointers)  # one of a few shared tuples, so a reference a message
    way, letters = min((cost + INSERT * MISSING[last], way) for way, (last, cost) in enumerate(ways))[1], _Spill()
    for backpointers in reversed(steps):
        way, added = backpointers[way]
        letters.append(added)
    last = ""
    for (turn, role, text, fault), edits in zip(held, reversed(letters)):
        for edit in edits:
            now = role if edit in "KD" else SPEAKER[last]
            yield (turn, role, now, text, edit, fault) if edit != "I" else (None, None, now, "", edit, None)
            last = last if edit == "D" else now[:1]
    for _ in range(MISSING[last]):
        yield None, None, SPEAKER[last], "", "I", None
        last = SPEAKER[last][0]


def repair_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The messages of every conversation with the edits that repair it.

    Returns ``conversation``, ``position`` (from 0), ``turn``, ``sent_role``,
    ``role``, ``text``, ``edit`` and ``fault``. ``edit`` is K for a kept
    message, R for one with a new role, D for a deleted one, which stays
    listed, and I for an inserted one. ``fault`` is blank, duplicate (role and
    text were seen earlier in the conversation) or truncated (it doesn't end
    with ``.``, ``!`` or ``?``). Deleting costs 2, another role 1, inserting 5
    and keeping a truncated message 5; blank and duplicate ones must go. Of
    equally cheap ways the one with the least letters in ASCII order is taken.

    Messages are ordered by turn (a whole number; NULL first), then by role and
    text, so repeated turns have a defined order. A NULL role or text counts as
    one space. A NULL conversation is one of its own. Other columns are not
    read. Rows of one conversation are next to each other, in order.
    """
    kind, turns = rows.schema[conversation].dataType, rows.schema[turn].dataType
    # As text, keys and turns pass through pandas unchanged, NULL or not.
    told = rows.select(F.col(conversation).cast("string").alias("key"), F.col(turn).cast("long").alias("place"),
                       *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))])
    # Windows and sorting keep the partitions by key, so texts are shuffled once.
    same = "PARTITION BY key, xxhash64(role, text), role, text ORDER BY place NULLS FIRST"
    told = told.repartition("key").withColumn("seen", F.expr(f"row_number() OVER ({same})") > 1)
    told = told.sortWithinPartitions("key", F.asc_nulls_first("place"), "role", "text", "seen")
    told = told.select("key", F.col("place").cast("string").alias("turn"), "role", "text", "seen")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        messages = (row for batch in batches for row in zip(*(batch[c] for c in batch.columns)))
        edited = ((key, position, *row) for key, group in groupby(messages, itemgetter(0))
                  for position, row in enumerate(_repaired(message[1:] for message in group)))
        yield from batched(edited, ["key", "position", "turn", "sent_role", "role", "text", "edit", "fault"])

    out = told.mapInPandas(run, "key string, position long, turn string, sent_role string, role string, text string, "
                                "edit string, fault string")
    return out.select(F.col("key").cast(kind).alias(conversation), "position", F.col("turn").cast(turns).alias("turn"),
                      "sent_role", "role", "text", "edit", "fault")


def batched(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """A stream of rows as frames of bounded length."""
    while chunk := list(islice(rows, ROWS)):
        yield pd.DataFrame(chunk, columns=columns, dtype=object)
