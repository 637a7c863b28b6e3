"""The stored warehouse: what runs publish, keep and leave alone."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from tallyhouse import jobs
from tallyhouse.schemas import RAW_TABLES
from tests.conftest import AS_OF


def part_files(root: str) -> set[str]:
    return {os.path.join(folder, file) for folder, _, files in os.walk(root) for file in files if file.endswith(".parquet")}


def ids(df) -> list[int]:
    return sorted(r.id for r in df.select("id").collect())


def rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), "id long, part_of string")


def test_versions_of_the_cleaned_tables(spark, sf001):
    out = jobs.retain_table_versions(spark, sf001, keep=2, runs=3).collect()
    assert len(out) == 12 and {(r.age, r.load_date) for r in out} == {(k, AS_OF.date() - dt.timedelta(days=k)) for k in (0, 1)}
    assert len({(r.table_name, r.rows) for r in out}) == 6


def test_lasting_views_and_catalog(spark, sf001):
    seen = {r.view_name: r for r in jobs.lasting_gold_views(spark, sf001).collect()}
    assert seen["fact_sales"].rows_first < seen["fact_sales"].rows_now and seen["dim_products"].sales_now is None
    columns = jobs.data_catalog(spark, sf001).collect()
    assert len(columns) == 101 and all(r.description for r in columns)
    counts = {(r.layer, r.table_name): r.rows for r in columns}
    assert len(counts) == 15 and counts["gold", "fact_sales"] == seen["fact_sales"].rows_now
    for spec in RAW_TABLES:
        kinds = [(r.column_name, r.data_type) for r in sorted(columns, key=lambda r: r.position) if (r.layer, r.table_name) == ("bronze", spec.name)]
        assert kinds == [(c.name, c.dtype.simpleString()) for c in spec.columns]
