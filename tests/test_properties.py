"""Properties: rules agree with plain-Python statements of them on generated
values; builds ignore input order and partitioning; loads keep row counts."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions.dates import yyyymmdd_to_date
from tallyhouse.functions.money import reconciled_price, reconciled_sales
from tallyhouse.plans import gold as G
from tallyhouse.plans.silver import build_silver
from tallyhouse.schemas import RAW_TABLES, read_raw
from tests.conftest import AS_OF


def py_date(v):
    if v is None or not 10_000_000 <= v <= 99_999_999:
        return None
    try:
        return dt.date(v // 10000, v // 100 % 100, v % 100)
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-2 ** 31, 2 ** 31 - 1),
                          st.integers(10_000_101, 99_991_231)), min_size=1, max_size=300))
def test_int_dates_match_python(spark, vals):
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    got = [r[0] for r in df.select(yyyymmdd_to_date("v")).collect()]
    assert got == [py_date(v) for v in vals]


def py_price(sales, qty, price):
    if price is not None:
        return abs(price)
    if sales is None or not qty:
        return None
    two = (sales / Decimal(qty)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return two.quantize(Decimal("1"), rounding=ROUND_HALF_UP).quantize(Decimal("0.01"))


def py_sales(sales, qty, price):
    if price is not None:
        return None if qty is None else (abs(price) * qty).quantize(Decimal("0.01"))
    return sales


money = st.one_of(st.none(), st.decimals(min_value=Decimal("-99999.99"), max_value=Decimal("99999.99"),
                                         places=2, allow_nan=False, allow_infinity=False))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(money, st.one_of(st.none(), st.integers(-1000, 1000)), money),
                min_size=1, max_size=300))
def test_amount_rules_match_python(spark, rows):
    df = spark.createDataFrame(rows, "s decimal(12,2), q int, p decimal(12,2)")
    got = [(r[0], r[1]) for r in df.select(reconciled_sales("s", "q", "p"),
                                          reconciled_price("s", "q", "p")).collect()]
    assert got == [(py_sales(*r), py_price(*r)) for r in rows]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_builds_ignore_order_and_partitioning(spark, odd):
    raw = {t.name: read_raw(spark, odd, t.name) for t in RAW_TABLES}
    shuffled = {n: df.orderBy(F.rand(11)).repartition(7) for n, df in raw.items()}
    a, b = build_silver(raw, AS_OF), build_silver(shuffled, AS_OF)
    for name in a:
        assert _rows(a[name]) == _rows(b[name]), name
    ga, gb = G.build_gold(a), G.build_gold(b)
    for name in ga:
        assert _rows(ga[name]) == _rows(gb[name]), name


def test_row_counts_and_fact_size(spark, odd):
    raw = {t.name: read_raw(spark, odd, t.name) for t in RAW_TABLES}
    s = build_silver(raw, AS_OF)
    for name in ("crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"):
        assert s[name].count() == raw[name].count(), name
    assert s["crm_cust_info"].count() == raw["crm_cust_info"].select("cst_id").dropna().distinct().count()
    g = G.build_gold(s)
    assert g["fact_sales"].count() >= raw["crm_sales_details"].count()
