"""Streaming customer upserts: each micro-batch of arriving customer rows is
merged by ``cst_id`` into the stored cleaned customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.merge import merge_customers
from tallyhouse.sources.warehouse import Warehouse


def upsert_customers(stream: DataFrame, warehouse: Warehouse, as_of: dt.datetime,
                     checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Apply arriving raw customer rows as upserts. A replayed micro-batch
    merges the same rows again, which changes nothing, so a restart after a
    stop never loses or doubles a version."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_customers(warehouse.within(batch.sparkSession), batch, as_of, f"{checkpoint} batch {batch_id}")

    w = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()
