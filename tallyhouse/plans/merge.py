"""Merging new customer versions into the stored cleaned customers.

The table is stored in ranges of ids. A merge reads only the ranges that the
batch touches, picks the winner per id among the stored winner and the new rows
under the same rule as the cleaned build, and writes only ranges with a new
winner, all of which become visible together. As ids are counted up, new
customers fill new ranges, however many are stored. Each row keeps its raw
values next to the cleaned ones, so later merges compare raw to raw. A row stays
as it is, load date included, until a newer version wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.meanings import MEANINGS
from tallyhouse.plans.refresh import customer_part
from tallyhouse.plans.silver import RAW_CUSTOMER_COLUMNS, clean_customers, customer_winners
from tallyhouse.schemas import CRM_CUST_INFO
from tallyhouse.session import stored
from tallyhouse.sources.warehouse import Warehouse

TABLE = "merged_customers"
SOURCE_COLUMNS = {f"src_{c}": c for c in RAW_CUSTOMER_COLUMNS}


def _cleaned(winners: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Cleaned columns, the raw values they came from, and the range of the id."""
    raw = winners.select("*", *[F.col(c).alias(source) for source, c in SOURCE_COLUMNS.items()])
    return clean_customers(raw, as_of, keep=tuple(SOURCE_COLUMNS))


def prepare_customers(warehouse: Warehouse) -> None:
    """Create the table of cleaned customers that merges update, unless it exists."""
    meanings = MEANINGS["silver"] | {source: f"{MEANINGS['bronze'][c]}, as sent" for source, c in SOURCE_COLUMNS.items()}
    rows = _cleaned(warehouse.spark.createDataFrame([], CRM_CUST_INFO.struct), dt.datetime(2000, 1, 1))
    warehouse.declare("silver", TABLE, rows.schema, meanings)


def merge_customers(warehouse: Warehouse, batch: DataFrame, as_of: dt.datetime, label: str) -> int:
    """Merge raw customer rows into the stored table by ``cst_id``: an arriving
    version replaces the stored one only if it wins. Rows without an id are left
    out. Returns how many customers changed; with none, nothing is written, so a
    repeated merge does no harm. ``label`` names the merge among the warehouse's runs."""
    part = customer_part("cst_id").alias("part")
    new = stored(batch.select(*RAW_CUSTOMER_COLUMNS).where("cst_id IS NOT NULL"), "arrived-customers")
    run = warehouse.begin(label, as_of)
    held = run.read("silver", TABLE, [r["part"] for r in new.select(part).distinct().collect()])
    before = held.select(*[F.col(source).alias(c) for source, c in SOURCE_COLUMNS.items()])
    changes = stored(customer_winners(before.unionByName(new)).exceptAll(before), "changed-customers")
    sizes = {r["part"]: r["count"] for r in changes.groupBy(part).count().collect()}
    if not sizes:
        return 0
    rows = _cleaned(changes, as_of).withColumn("part", part)
    kept = run.read("silver", TABLE, list(sizes)).join(changes.select("cst_id"), "cst_id", "left_anti")
    run.write("silver", TABLE, stored(kept.select(rows.columns).unionByName(rows), "merged-customers"), part="part")
    run.publish()
    return sum(sizes.values())


def read_customers(warehouse: Warehouse) -> DataFrame:
    """The stored cleaned customers, as the cleaned build defines them."""
    return warehouse.read("silver", TABLE).drop(*SOURCE_COLUMNS)
