"""Connected components on DataFrames, in a number of rounds that grows with
the logarithm of the longest chain.

Each round rewires every node to the smallest node it can see: first the
larger neighbours of each node move to the smallest node around it ("large
star"), then each node and its smaller neighbours do ("small star"). Chains
shrink by a constant factor a round until every component is a star around
its smallest node. The method is that of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). Minima are combined before the shuffle, so a
node with very many neighbours never gathers them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import stored


def component_labels(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, label) for every node with a link to another node; ``label`` is
    the smallest node of its component. Links with a NULL end and links of a
    node to itself are ignored."""
    edges = stored(links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
                   .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") > F.col("v")))
                   .distinct(), "links")
    seen = _fingerprint(edges)
    while seen[0]:
        edges = stored(_small_star(_large_star(edges)), "links")
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("label")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    around = edges.select(F.col("v").alias("node"), F.col("v").alias("low")).unionByName(
        edges.select(F.col("u").alias("node"), F.col("v").alias("low")))
    lowest = around.groupBy("node").agg(F.min("low").alias("low"))
    return (edges.join(lowest, edges["v"] == lowest["node"])
            .select("u", F.col("low").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("low")).select(F.col("u").alias("node"), "low")
    moved = (edges.join(lowest, edges["u"] == lowest["node"])
             .where(F.col("v") > F.col("low")).select(F.col("v").alias("u"), F.col("low").alias("v")))
    return moved.unionByName(lowest.select(F.col("node").alias("u"), F.col("low").alias("v"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def min_label_components(edges: DataFrame, id_col: str = "id", key_col: str = "key",
                         ids: DataFrame | None = None) -> DataFrame:
    """(id, label): label is the smallest id among those linked, directly or
    through chains, by shared keys. ``edges`` holds (id, key) pairs with
    non-NULL keys; ``ids`` adds ids without keys."""
    pairs = stored(edges.select(F.col(id_col).alias("id"), F.col(key_col).alias("key")).distinct(), "id-keys")
    first = pairs.groupBy("key").agg(F.min("id").alias("first"))
    labels = component_labels(pairs.join(first, "key"), "id", "first")
    everyone = pairs.select("id")
    if ids is not None:
        everyone = everyone.unionByName(ids.select(F.col(id_col).alias("id")))
    return (everyone.distinct().join(labels, F.col("id") == F.col("node"), "left")
            .select("id", F.coalesce("label", "id").alias("label")))
