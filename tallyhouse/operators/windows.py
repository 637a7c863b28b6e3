"""Ordered operators: newest row per key, validity intervals, dense keys and
ranks. Every one of them spreads a hot key, group or value over many tasks:
group limits are applied before the shuffle, keys are numbered from a global
sort, and intervals and ranks are computed in value-range pieces."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.session import checkpoint_dir


def tie_order(df: DataFrame, first: Sequence[Column], skip: Sequence[str]) -> list[Column]:
    """``first`` followed by every other column of ``df`` in schema order,
    ascending with NULLs first, so that the order is total and results never
    depend on input order or partitioning."""
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in set(skip)]
    return list(first) + rest


def latest_per_key(df: DataFrame, keys: Sequence, order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (a total order).

    Filtering on ``row_number() == 1`` lets Spark insert a partial group
    limit before the shuffle, so a key with many versions ships one row per
    map task rather than all of them.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def close_intervals(df: DataFrame, keys: Sequence, start: str, order: Sequence[Column],
                    end: str, buckets: int | None = None) -> DataFrame:
    """Set ``end`` to the day before the next version's ``start`` within each
    key, NULL for the last version. ``order`` is a total order whose first
    sort key is ``start`` ascending, NULLs first.

    A key's versions are cut into pieces by global ranges of ``start``: the
    next version is found inside the piece, or, for a piece's last version,
    is the first start of the key's next piece. A key with most of the
    versions is therefore spread over many tasks.
    """
    key_cols = [k.alias(f"__key{i}") if isinstance(k, Column) else F.col(k).alias(f"__key{i}")
                for i, k in enumerate(keys)]
    key_names = [f"__key{i}" for i in range(len(keys))]
    days = "__start_days"
    src = df.select("*", *key_cols, F.datediff(F.col(start), F.lit("1970-01-01")).alias(days))
    src = _materialise(src)
    with_bucket = _range_buckets(src, days, buckets, 0.001)
    piece = [*key_names, "__bucket"]
    inside = Window.partitionBy(*piece).orderBy(*order)
    nxt = with_bucket.withColumn("__next", F.lead(F.col(start)).over(inside)).withColumn(
        "__is_last", F.lead(F.lit(1)).over(inside).isNull())
    # First start of each piece (its rows are ordered by start, NULLs first).
    firsts = with_bucket.groupBy(*piece).agg(
        F.when(F.count(F.lit(1)) > F.count(start), F.lit(None).cast("date"))
        .otherwise(F.min(start)).alias("__first"))
    following = Window.partitionBy(*key_names).orderBy("__bucket")
    firsts = firsts.select(*[F.col(c).alias(f"__f{c}") for c in piece],
                           F.lead("__first").over(following).alias("__next_piece"))
    j = nxt.join(firsts, _null_safe(piece, "__f"), "left")
    next_start = F.when(F.col("__is_last"), F.col("__next_piece")).otherwise(F.col("__next"))
    return j.select(*[F.col(c) for c in df.columns if c != end], F.date_sub(next_start, 1).alias(end)) \
        .select(*df.columns if end in df.columns else [*df.columns, end])


def with_range_bucket(df: DataFrame, lead: str, splits: list[float], name: str) -> DataFrame:
    """Add ``name``: the range bucket 1..len(splits)+1 of the numeric column
    ``lead`` under sorted split points (a binary search per row, on the
    JVM side), with NULL in bucket 0 so that NULLs number first. Equal values
    always share a bucket."""
    if not splits:
        return df.withColumn(name, F.when(F.col(lead).isNull(), 0).otherwise(1))
    edges = [float("-inf")] + splits + [float("inf")]
    tmp_in, tmp_out = f"{name}__in", f"{name}__out"
    b = Bucketizer(splits=edges, inputCol=tmp_in, outputCol=tmp_out, handleInvalid="keep")
    out = b.transform(df.withColumn(tmp_in, F.col(lead).cast("double")))
    bucket = F.when(F.col(lead).isNull(), 0).otherwise(F.col(tmp_out).cast("int") + 1)
    return out.withColumn(name, bucket).drop(tmp_in, tmp_out)


def _materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder: the operators
    read their input more than once (counts, split points, the main pass),
    and the reads must see the same rows without recomputing them."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Rows per range piece: a piece is sorted by one task, so this bounds the
# work of any task; more rows give more pieces, up to MAX_PIECES.
ROWS_PER_PIECE = 2_000_000
MAX_PIECES = 4096


def _range_buckets(df: DataFrame, lead: str, buckets: int | None,
                   relative_error: float) -> DataFrame:
    """Assign each row of ``df`` (already materialised) a range bucket of the
    numeric column ``lead``. Without an explicit count, one bucket per
    ROWS_PER_PIECE rows. Split points come from one ``approxQuantile`` pass
    and are fixed as literals; equal values always share a bucket."""
    if buckets is None:
        rows = df.count()
        buckets = min(MAX_PIECES, max(1, -(-rows // ROWS_PER_PIECE)))
    buckets = max(1, buckets)
    splits: list[float] = []
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        qs = df.approxQuantile(lead, probs, relative_error)
        splits = sorted(set(q for q in qs if q is not None))
    return with_range_bucket(df, lead, splits, "__bucket")


def dense_key(df: DataFrame, name: str, order: Sequence[Column]) -> DataFrame:
    """Number rows 1..n in the total order ``order``, with no gaps.

    A ``row_number()`` over an unpartitioned window moves every row into one
    task. Instead the rows are sorted globally: Spark range-partitions them
    on the whole sort key (equal leading values split by the later columns),
    each row takes an increasing id inside its sorted partition, and the
    sorted rows are checkpointed so the ids are read back, never recomputed.
    A row's key is the number of rows in earlier partitions plus its place
    in its own; the per-partition counts are one row per partition.
    """
    ordered = _materialise(df.orderBy(*order).withColumn("__id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("__id"), 33)
    counts = ordered.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"),
                                                      F.min("__id").alias("__first"))
    # One row per partition: a single-partition window here is bounded.
    offsets = counts.select("__part", "__first", F.coalesce(F.sum("__n").over(
        Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("__offset"))
    out = ordered.withColumn("__part", part).join(F.broadcast(offsets), "__part")
    key = (F.col("__offset") + F.col("__id") - F.col("__first") + 1).cast(T.LongType())
    return out.select(key.alias(name), *[F.col(c) for c in df.columns])


def count_strictly_below(df: DataFrame, value: str, name: str, *, descending: bool = False,
                         groups: Sequence[str] = (), buckets: int | None = None,
                         relative_error: float = 0.001, weight: str | None = None) -> DataFrame:
    """Add ``name``: how many rows of the same group (all rows when
    ``groups`` is empty) have a strictly smaller ``value`` (strictly larger
    with ``descending``). ``value`` must not be NULL; NULL groups are a group.
    A row counts as many times as its ``weight``, if there is one.

    Rows are first collapsed to (group, value, count) map-side, so a value
    shared by most rows is one row from then on. The distinct values are
    split by global value range into pieces that are summed in parallel,
    offset by the counts of lower pieces of the same group, and joined back.
    """
    key = "__rank_value"
    keyed = df.withColumn(key, (-F.col(value)) if descending else F.col(value))
    distinct = _materialise(keyed.groupBy(*groups, key).agg(
        (F.count(F.lit(1)) if weight is None else F.sum(weight)).alias("__n")))
    with_bucket = _range_buckets(distinct, key, buckets, relative_error)
    parts = [*groups, "__bucket"]
    counts = with_bucket.groupBy(*parts).agg(F.sum("__n").alias("__bn"))
    lower = Window.partitionBy(*groups).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(c).alias(f"__o_{c}") for c in parts],
                            F.coalesce(F.sum("__bn").over(lower), F.lit(0)).alias("__offset"))
    # Without groups there is one offset row per bucket: bounded by construction.
    offsets = offsets if groups else F.broadcast(offsets)
    # Distinct values are one row each, so the rows before a value are exactly
    # the smaller values of its piece.
    inside = Window.partitionBy(*parts).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    within = with_bucket.withColumn("__in", F.coalesce(F.sum("__n").over(inside), F.lit(0)))
    below = _materialise(within.join(offsets, _null_safe(parts, "__o_"), "inner").select(
        *[F.col(c).alias(f"__b_{c}") for c in [*groups, key]],
        (F.col("__offset") + F.col("__in")).cast(T.LongType()).alias(name)))
    out = keyed.join(below, _null_safe([*groups, key], "__b_"), "inner")
    return out.select(*[F.col(c) for c in df.columns], name)


def _null_safe(cols: Sequence[str], prefix: str) -> Column:
    cond = None
    for c in cols:
        eq = F.col(c).eqNullSafe(F.col(prefix + c))
        cond = eq if cond is None else cond & eq
    return cond
