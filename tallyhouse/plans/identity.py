"""Customer identity: which CRM customer records belong to the same person.

Two records are linked when they share a customer id or a customer number
(upper-cased, outer spaces removed). Clusters are the connected groups under
these links, to any chain length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import min_label_components


def customer_identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """Per distinct ``cst_id``: the smallest id of its cluster and how many
    distinct ids and normalised customer numbers the cluster holds."""
    rows = raw_customers.where(F.col("cst_id").isNotNull()).select(
        F.col("cst_id").alias("id"), F.upper(F.trim("cst_key")).alias("key"))
    edges = rows.where(F.col("key").isNotNull())
    labels = min_label_components(edges, ids=rows.select("id"))
    ids_per = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_ids"))
    keys_per = (edges.select("id", "key").distinct().join(labels, "id")
                .groupBy("label").agg(F.count_distinct("key").alias("cluster_keys")))
    out = labels.join(ids_per, "label").join(keys_per, "label", "left")
    return out.select(F.col("id").alias("cst_id"), F.col("label").alias("cluster_id"),
                      "cluster_ids",
                      F.coalesce(F.col("cluster_keys"), F.lit(0)).cast("bigint").alias("cluster_keys"))
