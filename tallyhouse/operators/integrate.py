"""Joins between sources: left lookups on normalised keys. The planner and
adaptive execution choose what to broadcast by its size in bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import join_by_hash


def lookup(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column,
           *, how: str = "left", broadcast: bool | None = None) -> DataFrame:
    """Join ``right`` to ``left`` on ``left_key == right_key``.

    Unmatched left rows are kept with NULLs, NULL keys never match, and a
    repeated right key multiplies left rows, as a SQL left join does.
    ``broadcast=True`` ships the right side to every task and is only for
    sides with a proven size bound; ``None`` leaves the choice to the planner
    and to adaptive execution, which also splits a hot key's partition of the
    left side across several tasks. Where nothing is broadcast, tasks look up
    their rows by hash and needn't sort them.
    """
    join_by_hash(left.sparkSession)
    r = F.broadcast(right) if broadcast else right
    return left.join(r, left_key == right_key, how)
