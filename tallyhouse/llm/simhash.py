"""Near-duplicate groups by SimHash: 64-bit fingerprints of word shingles,
linked when they differ in a few bits.

Fingerprints are compared by a self-join of a binary trie, in which each level
is one bit: pairs of nodes are followed downwards together, the bits in which
they differ are added up, and a pair is given up as soon as it differs in more
bits than allowed.

To spread the join, the 64 bits are cut into one part more than the allowed
difference. Two fingerprints within the limit agree in at least one part
entirely, so each fingerprint is sent to one subtrie per part, that of the
values it shares there, and every subtrie is joined with itself alone. A
subtrie with very many fingerprints is cut again by its remaining bits in the
same way, so no task has to hold a crowded region, and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import component_labels
from tallyhouse.session import stored

BITS = 64
#: Shingles hashed at a time, so that memory does not grow with a text.
SHINGLES_AT_A_TIME = 65_536
#: Node pairs followed at a time within a task.
PAIRS_AT_A_TIME = 500_000


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 3, max_bits: int = 3,
                   subtrie_rows: int = 20_000) -> DataFrame:
    """One row per input row: ``id_col``, ``fingerprint`` (long) and
    ``component_id``, the smallest id that can be reached over links between
    fingerprints with at most ``max_bits`` differing bits.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. A text with fewer words than a shingle is one shingle; a NULL,
    empty or blank text has fingerprint 0 and links like any other. Repeated
    rows give repeated results. A row with a NULL id gets a component too, but
    never names one; a component of such rows only is NULL. Other columns are
    not read. ``subtrie_rows`` bounds how many fingerprints of one subtrie
    meet in a task and doesn't affect the result.
    """
    marks = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(marks.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    labels = component_labels(fingerprint_links(distinct.select("fingerprint"), max_bits, subtrie_rows))
    linked = distinct.join(labels, F.col("fingerprint") == F.col("node"))
    firsts = linked.groupBy("label").agg(F.min("first_id").alias("component_id"))
    components = linked.join(firsts, "label").select(F.col("fingerprint").alias("linked"), "component_id")
    by_fingerprint = stored(
        distinct.join(components, F.col("fingerprint") == F.col("linked"), "left")
        .select(F.col("fingerprint").alias("mark"), F.coalesce("component_id", "first_id").alias("component_id")),
        "fingerprint-components")
    return (marks.join(by_fingerprint, F.col("fingerprint") == F.col("mark"))
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, fingerprint) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [text_fingerprint(text.as_py() or b"", shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(marks, np.uint64).view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """A bit is set if it is set in over half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, SHINGLES_AT_A_TIME):
        if len(words) < shingle_words:
            shingles = [b" ".join(words)]
        else:
            end = min(start + SHINGLES_AT_A_TIME, count)
            shingles = map(b" ".join, zip(*(words[start + k:end + k] for k in range(shingle_words)), strict=True))
        hashes = np.array([xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprint_links(distinct: DataFrame, max_bits: int, subtrie_rows: int = 20_000) -> DataFrame:
    """(a, b) links between distinct fingerprints that connect exactly those
    within ``max_bits`` differing bits of each other, directly or through
    others. Each subtrie gives at most one link a fingerprint."""
    masks = [0]
    rows, links = distinct.select("fingerprint", F.lit(0).cast("long").alias("mask")), None
    while True:
        # Every subtrie is cut by one more part of the bits that its values don't share yet.
        cut = F.create_map(*[x for mask in masks for x in (
            F.lit(_signed(mask)), F.array(*[F.lit(_signed(part)) for part in _finer(mask, max_bits + 1)]))])
        keyed = rows.select("fingerprint", F.explode(cut[F.col("mask")]).alias("mask")).withColumn(
            "shared", F.col("fingerprint").bitwiseAND(F.col("mask")))
        if links is not None:  # parts cut in another order can meet in the same mask
            keyed = keyed.distinct()
        sizes = keyed.groupBy(F.col("mask").alias("m"), F.col("shared").alias("s")).agg(F.count("*").alias("size"))
        sized = stored(keyed.join(sizes.where("size > 1"), (F.col("mask") == F.col("m")) & (F.col("shared") == F.col("s")))
                       .select("fingerprint", "mask", "shared", "size"), "subtries")
        found = _join_subtries(sized.where(F.col("size") <= subtrie_rows), max_bits, subtrie_rows)
        links = found if links is None else links.unionByName(found)
        rows = sized.where(F.col("size") > subtrie_rows).select("fingerprint", "mask")
        if rows.isEmpty():
            return links
        masks = list(dict.fromkeys(finer for mask in masks for finer in _finer(mask, max_bits + 1)))


def _finer(mask: int, parts: int) -> list[int]:
    """``mask`` with each part, in turn, of the bits that it leaves out."""
    free = [bit for bit in range(BITS - 1, -1, -1) if not mask >> bit & 1]
    cuts = [len(free) * k // parts for k in range(parts + 1)]
    return list(dict.fromkeys(mask | sum(1 << bit for bit in free[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _join_subtries(sized: DataFrame, max_bits: int, subtrie_rows: int) -> DataFrame:
    """Join each subtrie with itself. Small ones share a task's call."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        values = group["fingerprint"].to_numpy().view(np.uint64)
        mask, shared = group["mask"].to_numpy(), group["shared"].to_numpy()
        order = np.lexsort((values, shared, mask))
        values, mask, shared = values[order], mask[order], shared[order]
        new = np.flatnonzero((np.diff(mask) != 0) | (np.diff(shared) != 0)) + 1
        roots = trie_components(values, np.concatenate(([0], new, [len(values)])), max_bits)
        moved = roots != np.arange(len(values))
        return pd.DataFrame({"a": values[moved].view(np.int64), "b": values[roots[moved]].view(np.int64)})

    rows = sized.count()
    calls = max(1, -(-rows // (2 * subtrie_rows)))
    return (sized.withColumn("call", F.pmod(F.xxhash64("mask", "shared"), F.lit(calls)))
            .groupBy("call").applyInPandas(run, "a long, b long"))


def trie_components(values: np.ndarray, bounds: np.ndarray, max_bits: int) -> np.ndarray:
    """For each value the position of the first one in its component. Tries
    are the slices of ``values`` between ``bounds``, each sorted.

    A trie node is a range of the sorted values. ``node pairs`` holds the
    ranges [a0, a1) and [b0, b1) of each pair and the bits in which they
    differ so far.
    """
    roots = np.arange(len(values))
    starts, ends = bounds[:-1], bounds[1:]
    stack = [(BITS - 1, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    zeros: dict[int, np.ndarray] = {}
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_AT_A_TIME:
            stack += [(bit, part) for part in np.array_split(pairs, -(-pairs.shape[1] // PAIRS_AT_A_TIME), axis=1)]
            continue
        a0, a1, b0, b1, differ = pairs
        leaves = (a1 - a0 == 1) & (b1 - b0 == 1)
        left, right = a0[leaves], b0[leaves]
        near = (left != right) & (np.bitwise_count(values[left] ^ values[right]) <= max_bits)
        _merge(roots, left[near], right[near])
        a0, a1, b0, b1, differ = pairs = pairs[:, ~leaves]
        if not pairs.shape[1]:
            continue
        if bit not in zeros:
            unset = (values >> np.uint64(bit) & np.uint64(1)) == 0
            zeros[bit] = np.concatenate(([0], np.cumsum(unset)))
        below = zeros[bit]
        a, b = a0 + below[a1] - below[a0], b0 + below[b1] - below[b0]
        other = a0 != b0  # a node paired with itself gives its mixed children once
        children = np.concatenate([
            np.stack([a0, a, b0, b, differ]), np.stack([a, a1, b, b1, differ]),
            np.stack([a0, a, b, b1, differ + 1]), np.stack([a, a1, b0, b, differ + 1])[:, other]], axis=1)
        children = children[:, (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= max_bits)]
        stack.append((bit - 1, children))
    return roots


def _merge(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the components of each pair; ``roots`` keeps pointing at first members."""
    while len(left):
        a, b = roots[left], roots[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while True:
            further = roots[roots]
            if np.array_equal(further, roots):
                break
            roots[:] = further
