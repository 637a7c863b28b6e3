"""Interleaving sources so that every stretch of the result holds them in their
target weights.

Each source is dealt a few rows at a time. With a share w of all slots, its
turn number k has to be placed by (k+1)/w (deadline). Two sources share slots
by earliest deadline first, and then each turn stands right before its own
deadline, so its slot follows from k by arithmetic. More sources are paired
like the leaves of a Huffman tree: the two lightest share slots as if they were
one source, which is paired in turn. A row's slot is found by going up the tree
from its source.

In one pair a source is never off its share by a whole turn. No group has over
two thirds of its pair, so up the tree this adds up to under three turns, and
under four within a turn, however long the result. A turn is a quarter of a
block, so every source has had its share to within less than one block.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Weights are rounded to whole numbers that add up to about this, so that slots are exact.
WHOLE = 1 << 30
#: The slot in the pair of a turn in ``slot``, both counted from 0. The first of the pair goes first where both would meet.
UP = """aggregate(pairs, turn, (slot, p) -> (slot + 1) div p.part * p.whole
        + ((slot + 1) % p.part * p.whole + p.first * (p.part - 1)) div p.part - 1 - p.first)"""


def tempered_weights(docs: DataFrame, source_col: str = "source", exponent: float = 0.5) -> DataFrame:
    """(source, weight): each source's number of rows to the power
    ``exponent``. Below 1, small sources get more than their share."""
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("rows"))
    return sizes.select("source", F.pow("rows", F.lit(exponent)).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, source_col: str = "source", block_rows: int = 16,
                piece_rows: int = 10_000, position_col: str = "mix_position") -> DataFrame:
    """``docs`` with ``position_col``: sorted by it, sources interleave in
    their target weights.

    ``weights`` holds (source, weight) for any number of sources, a NULL
    source included. At any place a source is off its weight by less than
    ``block_rows`` rows (4 at least). Every row gets one position. A source that has no
    row left leaves its slots empty, so the others go on in proportion and
    positions have gaps. A source without a positive weight comes after all
    others. Within a source, rows are in a random order that depends on their
    content alone. An empty table stays empty; a column of ``docs`` named like
    ``position_col`` is replaced.
    """
    docs = docs.drop(position_col)
    content = [name for name, kind in docs.dtypes if "map<" not in kind]
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), F.xxhash64(*content).alias("deal"))
    # Rows are numbered within pieces of a source, so a large source spreads over tasks.
    sizes = rows.groupBy("source").agg(F.count("*").alias("n")).select(
        F.col("source").alias("of"), F.ceil(F.col("n") / piece_rows).alias("pieces"))
    pieced = rows.join(sizes, F.col("source").eqNullSafe(F.col("of"))).withColumn("piece", F.pmod("deal", "pieces"))
    pieced = pieced.drop("of", "pieces")
    earlier = Window.partitionBy("of").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieced.groupBy(F.col("source").alias("of"), F.col("piece").alias("at")).agg(F.count("*").alias("n")).select(
        "of", "at", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source", "piece").orderBy("deal")
    numbered = (pieced.withColumn("number", F.row_number().over(inside) - 1)
                .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("piece") == F.col("at")))
                .withColumn("number", F.col("number") + F.col("before")).drop("of", "at", "before"))
    turn_rows = max(1, block_rows // 4)
    dealt = (numbered.join(F.broadcast(source_pairs(weights)), F.col("source").eqNullSafe(F.col("of")), "left")
             .withColumn("turn", F.floor(F.col("number") / turn_rows)))
    last = F.lit(1 << 62) + F.col("number")
    return dealt.select("row.*", F.coalesce(F.expr(UP) * turn_rows + F.col("number") % turn_rows, last).alias(position_col))


def source_pairs(weights: DataFrame) -> DataFrame:
    """(of, pairs): for each source with a positive weight the pairs from its
    own up to that of all sources. ``part`` of the ``whole`` weight of a pair
    is that of the source or group; ``first`` is 1 for one of the two."""
    shares = weights.where("weight > 0").select(F.col("source").alias("of"), F.col("weight").cast("double").alias("weight"))
    rows = sorted(shares.collect(), key=lambda row: (row.weight, str(row.of)))
    total = math.fsum(row.weight for row in rows)
    groups = [(max(1, round(row.weight / total * WHOLE)), k) for k, row in enumerate(rows)]
    heapq.heapify(groups)
    above: list[tuple[int, tuple[int, int, int]] | None] = [None] * max(0, 2 * len(rows) - 1)
    for group in range(len(rows), len(above)):
        (light, i), (heavy, j) = heapq.heappop(groups), heapq.heappop(groups)
        above[i], above[j] = (group, (light, light + heavy, 0)), (group, (heavy, light + heavy, 1))
        heapq.heappush(groups, (light + heavy, group))

    def pairs(k: int) -> list[tuple[int, int, int]]:
        found = []
        while above[k]:
            k, pair = above[k]
            found.append(pair)
        return found

    kind = shares.schema["of"].dataType.simpleString()
    return weights.sparkSession.createDataFrame([(row.of, pairs(k)) for k, row in enumerate(rows)],
                                                f"of {kind}, pairs array<struct<part: bigint, whole: bigint, first: bigint>>")
