"""Physical plans keep the properties the design relies on at scale."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import gold as G
from tallyhouse.plans import lines as LN
from tallyhouse.plans import quality as Q
from tallyhouse.plans import reports as R
from tallyhouse.plans import silver as S
from tallyhouse.schemas import RAW_BY_NAME, conform, read_raw
from tests.conftest import AS_OF
from tests.test_reports import gold_of

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("table", ["crm_sales_details", "erp_cust_az12", "erp_loc_a101",
                                   "erp_px_cat_g1v2"])
def test_row_wise_builds_do_not_shuffle(spark, odd, capsys, table):
    raw = conform(spark.read.parquet(f"{odd}/{table}.parquet"), RAW_BY_NAME[table])
    plan = plan_text(S.BUILDERS[table](raw, AS_OF), capsys)
    assert "Exchange" not in plan
    assert not any(n in plan for n in PYTHON_NODES)


def test_cleaning_scan_prunes_and_pushes(spark, odd, capsys):
    plan = plan_text(S.silver_customers(spark.read.parquet(f"{odd}/crm_cust_info.parquet"), AS_OF),
                     capsys)
    assert "PushedFilters: [IsNotNull(cst_id)]" in plan
    assert "WindowGroupLimit" in plan


def test_fact_looks_up_dimensions_by_broadcast(spark, odd, capsys):
    g = gold_of(spark, odd)
    s = S.build_silver({t: read_raw(spark, odd, t) for t in S.BUILDERS}, AS_OF)
    # Dimensions as the gold load stores them before the fact looks them up.
    dp, dc = G.checkpoint_df(g["dim_products"]), G.checkpoint_df(g["dim_customers"])
    fact = G.fact_sales(s["crm_sales_details"], dp, dc)
    plan = plan_text(fact, capsys)
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", plan, re.M)) == 2
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
    assert "SinglePartition" not in plan
    assert not any(n in plan for n in PYTHON_NODES)


def test_reports_aggregate_partially_and_limit_groups_early(spark, odd, capsys):
    g = gold_of(spark, odd)
    f, dc, dp = g["fact_sales"], g["dim_customers"], g["dim_products"]
    for df in (R.customer_behavior(f, dc, AS_OF), R.product_performance(f, dp), R.order_summary(f),
               R.sales_by_country_category(f, dc, dp), Q.check_relationships(
                   S.build_silver({t: read_raw(spark, odd, t) for t in S.BUILDERS}, AS_OF), g)):
        plan = plan_text(df, capsys)
        assert "partial_" in plan
        assert not any(n in plan for n in PYTHON_NODES)
    for df in (R.top_customers_by_country(f, dc), R.top_products_by_category(f, dp)):
        plan = plan_text(df, capsys)
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_lines_are_not_repeated_to_count_several_columns(spark, capsys):
    lines = spark.createDataFrame([(1, "a", 7, 2), (1, "a", 8, None), (1, "b", None, 3), (2, None, None, None), (None, "c", 7, 1), (None, "c", 7, 1)],
                                  "k long, order string, customer long, quantity int")
    totals = R.totals_by(lines, "k", {"orders": "order", "customers": "customer"}, {"units": (F.sum, "quantity"), "most": (F.max, "quantity")})
    assert {tuple(r) for r in totals.collect()} == {(1, 2, 2, 5, 3), (2, 0, 0, None, None), (None, 1, 1, 2, 1)}
    facts = spark.createDataFrame([], "order_number string, product_key long, customer_key long, order_date date, sales_amount decimal(12,2), quantity int")
    customers = spark.createDataFrame([], "customer_key long, customer_number string, country string")
    assert "Expand" not in plan_text(R.customer_behavior(facts, customers, AS_OF), capsys)


def test_order_lines_are_not_sorted_to_look_up_their_keys(spark, capsys):
    day = dt.date(2020, 1, 2)
    lines = [("o1", "P1", 1, day, day, day, 5, 1, 5), ("o2", "p1 ", 2, day, day, day, 7, 1, 7), ("o3", None, None, day, day, day, 9, 1, 9)]
    sales = spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_order_dt date, sls_ship_dt date, "
                                         "sls_due_dt date, sls_sales int, sls_quantity int, sls_price int")
    products = spark.createDataFrame([("P1", 10), ("P2", 20)], "product_number string, product_key long")
    customers = spark.createDataFrame([(1, 100)], "customer_id int, customer_key long")
    versions = spark.createDataFrame([("P1", 3, 4, day, day)], "prd_key string, prd_id int, prd_cost int, prd_start_dt date, prd_end_dt date")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact, at_version = G.fact_sales(sales, products, customers), LN.sales_at_product_version(sales, versions)
        assert {(r.order_number, r.product_key, r.customer_key) for r in fact.collect()} == {("o1", 10, 100), ("o2", 10, None), ("o3", None, None)}
        assert {(r.order_number, r.prd_id) for r in at_version.collect()} == {("o1", 3), ("o2", 3), ("o3", None)}
        for df in (fact, at_version):
            final = plan_text(df, capsys).split("== Initial Plan ==")[0]
            assert "ShuffledHashJoin" in final and "SortMergeJoin" not in final
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
