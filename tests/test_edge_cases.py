"""Hand-derived cases for each cleansing rule, window and join."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.dates import bound_date, yyyymmdd_to_date
from tallyhouse.functions.money import clamp_floor, reconciled_price, reconciled_sales
from tallyhouse.functions.text import decode, remove_chars, strip_prefix, substring_from, trim_spaces
from tallyhouse.plans import gold as G
from tallyhouse.plans import silver as S
from tallyhouse.schemas import (CRM_CUST_INFO, CRM_PRD_INFO, CRM_SALES_DETAILS, ERP_CUST_AZ12,
                                ERP_LOC_A101, ERP_PX_CAT_G1V2)
from tests.conftest import AS_OF


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_trim_keeps_inner_text_and_other_whitespace(spark):
    got = one_col(spark, ["  Ann Lee ", None, "x\r", " y "], "string", trim_spaces)
    assert got == ["Ann Lee", None, "x\r", " y"]


def test_decodes(spark):
    assert one_col(spark, ["m", "S", "X", None, " s "], "string",
                   lambda c: decode(c, S.MARITAL_STATUS, S.CRM_UNKNOWN)) == \
        ["Married", "Single", "N/a", "N/a", "Single"]
    assert one_col(spark, ["M", "f", " ", None], "string",
                   lambda c: decode(c, S.CRM_GENDER, S.CRM_UNKNOWN)) == ["Male", "Female", "N/a", "N/a"]
    assert one_col(spark, ["m ", "R", "S", " t", "Z", None], "string",
                   lambda c: decode(c, S.PRODUCT_LINE, S.CRM_UNKNOWN)) == \
        ["Mountain", "Road", "Other Sales", "Touring", "N/a", "N/a"]
    assert one_col(spark, [" male ", "M", "FEMALE", "", None], "string",
                   lambda c: decode(c, S.ERP_GENDER, S.ERP_UNKNOWN, fold="lower")) == \
        ["Male", "Male", "Female", "n/a", "n/a"]
    assert one_col(spark, ["DE", "de", " US", "USA", "  ", None, " france ", "France\r"], "string",
                   lambda c: decode(c, S.COUNTRY, S.ERP_UNKNOWN, passthrough=True)) == \
        ["Germany", "Germany", "United States", "United States", "n/a", "n/a", "france", "France\r"]


def test_split_product_key(spark):
    df = spark.createDataFrame([("AB-CD-P-01",), ("AB",), (None,)], "k string")
    got = df.select(F.replace(F.substring("k", 1, 5), F.lit("-"), F.lit("_")),
                    substring_from("k", 7)).collect()
    assert [tuple(r) for r in got] == [("AB_CD", "P-01"), ("AB", ""), (None, None)]


def test_repair_cost(spark):
    got = one_col(spark, [Decimal("-5.00"), None, Decimal("12.34")], "decimal(10,2)",
                  lambda c: clamp_floor(c, 0, "decimal(10,2)"))
    assert got == [Decimal("0.00"), Decimal("0.00"), Decimal("12.34")]


def test_int_dates(spark):
    vals = [20240229, 20230229, 0, 32154, 202401011, None, 5489, 240229, 2024011]
    got = one_col(spark, vals, "int", yyyymmdd_to_date)
    assert got == [dt.date(2024, 2, 29)] + [None] * 8


@pytest.mark.parametrize("sales,qty,price,want_sales,want_price", [
    ("99.00", 2, "10.25", "20.50", "10.25"),
    (None, 2, "-10.00", "20.00", "10.00"),
    ("50.00", 2, "0.00", "0.00", "0.00"),
    ("50.00", None, "10.00", None, "10.00"),
    ("50.00", -2, "10.00", "-20.00", "10.00"),
    ("10.00", 3, None, "10.00", "3.00"),
    ("7.49", 3, None, "7.49", "3.00"),
    ("-10.00", 4, None, "-10.00", "-3.00"),
    ("10.00", 0, None, "10.00", None),
    (None, 2, None, None, None),
])
def test_sales_and_price(spark, sales, qty, price, want_sales, want_price):
    def d(x):
        return None if x is None else Decimal(x)
    df = spark.createDataFrame([(d(sales), qty, d(price))], "s decimal(12,2), q int, p decimal(12,2)")
    r = df.select(reconciled_sales("s", "q", "p"), reconciled_price("s", "q", "p")).first()
    assert (r[0], r[1]) == (d(want_sales), d(want_price))


def test_strip_prefix_and_separators(spark):
    assert one_col(spark, ["NASCU1", "nasCU1", "CU1", "NASNAS1", None], "string",
                   lambda c: strip_prefix(c, "NAS")) == ["CU1", "CU1", "CU1", "NAS1", None]
    assert one_col(spark, ["CU-00-1", None], "string", lambda c: remove_chars(c, "-")) == ["CU001", None]


def test_birthdate_bounds(spark):
    vals = [dt.date(2025, 6, 15), dt.date(1905, 6, 16), dt.date(2025, 6, 16), dt.date(1905, 6, 15), None]
    got = one_col(spark, vals, "date", lambda c: bound_date(c, AS_OF, 120))
    assert got == [dt.date(2025, 6, 15), dt.date(1905, 6, 16), None, None, None]


def cust(spark, rows):
    return spark.createDataFrame(rows, CRM_CUST_INFO.struct)


def test_newest_customer_version_wins(spark):
    d = dt.date
    rows = [(1, "CU1", "a", "x", "M", "M", d(2024, 1, 1)), (1, "CU1", "b", "x", "M", "M", d(2024, 3, 1)),
            (1, "CU1", "c", "x", "M", "M", None), (2, "CU2", "d", "y", "S", "F", None),
            (None, "CU3", "e", "z", "S", "F", d(2024, 5, 1))]
    got = {r.cst_id: (r.cst_firstname, r.cst_create_date)
           for r in S.silver_customers(cust(spark, rows), AS_OF).collect()}
    assert got == {1: ("b", d(2024, 3, 1)), 2: ("d", None)}


def test_equal_dates_pick_the_same_row_under_any_partitioning(spark):
    d = dt.date(2024, 1, 1)
    rows = [(1, "CU1", "Zed", "x", "M", "M", d), (1, "CU1", "Amy", "x", "M", "M", d),
            (1, "CU1", None, "x", "M", "M", d)]
    for n in (1, 3, 7):
        df = cust(spark, rows).repartition(n)
        r = S.silver_customers(df, AS_OF).first()
        assert r.cst_firstname is None


def prd(spark, rows):
    return spark.createDataFrame(rows, CRM_PRD_INFO.struct)


def test_validity_periods(spark):
    d = dt.date
    rows = [(1, "AA-AA-P1", "n", Decimal("1"), "M", d(2023, 1, 1), d(1999, 1, 1)),
            (2, "aa-aa-P1 ", "n", Decimal("1"), "M", d(2024, 3, 1), None),
            (3, "BB-BB-P2", "n", Decimal("1"), "M", d(2024, 1, 1), None),
            (4, "BB-BB-P2", "n", Decimal("1"), "M", d(2024, 1, 1), None)]
    got = {r.prd_id: r.prd_end_dt for r in S.silver_products(prd(spark, rows), AS_OF).collect()}
    assert got == {1: d(2024, 2, 29), 2: None, 3: d(2023, 12, 31), 4: None}


def test_product_under_two_prefixes_gives_two_fact_rows(spark):
    d = dt.date
    products = S.silver_products(prd(spark, [
        (1, "AA-AA-P1", "a", Decimal("1"), "M", d(2020, 1, 1), None),
        (2, "BB-BB-P1", "b", Decimal("1"), "M", d(2020, 1, 1), None),
        (10, "CC-CC-P9", "old", Decimal("1"), "M", d(2019, 1, 1), None),
        (20, "CC-CC-P9", "new", Decimal("1"), "M", d(2021, 1, 1), None),
        (30, "CC-CC-P8", "x", Decimal("1"), "M", d(2021, 1, 1), None)]), AS_OF)
    cats = S.silver_categories(spark.createDataFrame([], ERP_PX_CAT_G1V2.struct), AS_OF)
    dp = G.dim_products(products, cats)
    keys = {r.product_id: r.product_key for r in dp.collect()}
    assert keys == {1: 1, 2: 2, 20: 3, 30: 4}
    sales = S.silver_sales(spark.createDataFrame(
        [("SO1", "P1", 1, 20240101, None, None, Decimal("1"), 1, Decimal("1")),
         ("SO2", "ZZ", 99, 20240101, None, None, Decimal("1"), 1, Decimal("1"))],
        CRM_SALES_DETAILS.struct), AS_OF)
    dc = spark.createDataFrame([(7, 1)], "customer_key long, customer_id long")
    fact = G.fact_sales(sales, dp, dc).collect()
    assert sorted((r.order_number, r.product_key, r.customer_key) for r in fact) == \
        [("SO1", 1, 7), ("SO1", 2, 7), ("SO2", None, None)]


def test_gender_fallback_and_key_matching(spark):
    d = dt.date(2020, 1, 1)
    customers = S.silver_customers(cust(spark, [
        (1, "CU1", "a", "b", "M", "M", d), (2, "CU2", "a", "b", "M", None, d),
        (3, "CU3", "a", "b", "M", "X", d), (4, " CU4", "a", "b", "M", "F", d)]), AS_OF)
    demo = S.silver_demographics(spark.createDataFrame(
        [("NASCU1", None, "F"), ("cu2 ", None, "female")], ERP_CUST_AZ12.struct), AS_OF)
    loc = S.silver_locations(spark.createDataFrame(
        [("CU-1", "DE"), ("CU-1", "US"), ("CU4", "FR")], ERP_LOC_A101.struct), AS_OF)
    got = sorted((r.customer_id, r.gender, r.country)
                 for r in G.dim_customers(customers, demo, loc).collect())
    # CU1 has two location rows, so it appears twice; CU3 has no ERP row;
    # ' CU4' keeps its leading space and matches nothing.
    assert got == [(1, "Male", "Germany"), (1, "Male", "United States"), (2, "Female", None),
                   (3, "n/a", None), (4, "Female", None)]
    keys = sorted(r.customer_key for r in G.dim_customers(customers, demo, loc).collect())
    assert keys == [1, 2, 3, 4, 5]


def test_quarantine_reasons(spark):
    from tallyhouse.plans.quality import with_reasons
    d = dt.date
    # Fact rows made up for the test.
    rows = [
        ("SO1", 1, 1, d(2020, 1, 2), d(2020, 1, 1), d(2020, 1, 3), Decimal("10.00"), 1, Decimal("10.00")),
        ("SO2", None, 1, None, None, None, Decimal("10.00"), None, None),
        ("SO3", 1, None, d(2020, 1, 1), d(2020, 1, 5), d(2019, 12, 1), None, 2, Decimal("5.00")),
        ("SO4", 1, 1, d(2020, 1, 1), d(2020, 1, 5), d(2020, 1, 9), Decimal("10.00"), 2, Decimal("5.00")),
    ]
    schema = ("order_number string, product_key long, customer_key long, order_date date, "
              "shipping_date date, due_date date, sales_amount decimal(12,2), quantity int, "
              "price decimal(12,2)")
    got = {r.order_number: r.reasons for r in with_reasons(spark.createDataFrame(rows, schema)).collect()}
    assert got["SO1"] == ["ship_before_order"]
    # Without quantity and price the product cannot be compared, so no mismatch.
    assert got["SO2"] == ["bad_price", "bad_quantity", "missing_order_date", "unknown_product"]
    assert got["SO3"] == ["due_before_order", "sales_mismatch", "unknown_customer"]
    assert got["SO4"] == []
