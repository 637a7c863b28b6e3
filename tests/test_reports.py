from __future__ import annotations

import pytest

from tallyhouse.plans import gold as G
from tallyhouse.plans import reports as R
from tallyhouse.plans.silver import build_silver
from tallyhouse.schemas import RAW_TABLES, read_raw
from tests.conftest import AS_OF
from tests.helpers import assert_same

_cache = {}


def gold_of(spark, raw_dir):
    if raw_dir not in _cache:
        raw = {t.name: read_raw(spark, raw_dir, t.name) for t in RAW_TABLES}
        g = G.build_gold(build_silver(raw, AS_OF))
        g["fact_sales"] = G.checkpoint_df(g["fact_sales"])
        _cache[raw_dir] = g
    return _cache[raw_dir]


REPORTS = {
    "customer_behavior": (lambda g: R.customer_behavior(g["fact_sales"], g["dim_customers"], AS_OF),
                          R.CUSTOMER_BEHAVIOR_SQL),
    "customer_segments": (lambda g: R.customer_segments(g["fact_sales"]), R.CUSTOMER_SEGMENTS_SQL),
    "rfm_scores": (lambda g: R.rfm_scores(g["fact_sales"], AS_OF), R.RFM_SCORES_SQL),
    "cohort_retention": (lambda g: R.cohort_retention(g["fact_sales"]), R.COHORT_RETENTION_SQL),
    "top_customers_by_country": (
        lambda g: R.top_customers_by_country(g["fact_sales"], g["dim_customers"]),
        R.TOP_CUSTOMERS_BY_COUNTRY_SQL),
    "dormant_customers": (lambda g: R.dormant_customers(g["fact_sales"], g["dim_customers"], AS_OF),
                          R.DORMANT_CUSTOMERS_SQL),
    "repeat_purchase_interval": (lambda g: R.repeat_purchase_interval(g["fact_sales"]),
                                 R.REPEAT_PURCHASE_INTERVAL_SQL),
    "new_vs_returning_customers": (lambda g: R.new_vs_returning_customers(g["fact_sales"]),
                                   R.NEW_VS_RETURNING_CUSTOMERS_SQL),
    "demographic_sales": (lambda g: R.demographic_sales(g["fact_sales"], g["dim_customers"], AS_OF),
                          R.DEMOGRAPHIC_SALES_SQL),
    "customer_growth": (lambda g: R.customer_growth(g["dim_customers"]), R.CUSTOMER_GROWTH_SQL),
    "product_performance": (lambda g: R.product_performance(g["fact_sales"], g["dim_products"]),
                            R.PRODUCT_PERFORMANCE_SQL),
    "top_products_by_category": (
        lambda g: R.top_products_by_category(g["fact_sales"], g["dim_products"]),
        R.TOP_PRODUCTS_BY_CATEGORY_SQL),
    "category_share": (lambda g: R.category_share(g["fact_sales"], g["dim_products"]),
                       R.CATEGORY_SHARE_SQL),
    "yoy_product_sales": (lambda g: R.yoy_product_sales(g["fact_sales"]), R.YOY_PRODUCT_SALES_SQL),
    "margin_by_category": (lambda g: R.margin_by_category(g["fact_sales"], g["dim_products"]),
                           R.MARGIN_BY_CATEGORY_SQL),
    "yoy_category_sales": (lambda g: R.yoy_category_sales(g["fact_sales"], g["dim_products"]),
                           R.YOY_CATEGORY_SALES_SQL),
    "product_line_trends": (lambda g: R.product_line_trends(g["fact_sales"], g["dim_products"]),
                            R.PRODUCT_LINE_TRENDS_SQL),
    "category_moving_average": (
        lambda g: R.category_moving_average(g["fact_sales"], g["dim_products"]),
        R.CATEGORY_MOVING_AVERAGE_SQL),
    "sales_trends": (lambda g: R.sales_trends(g["fact_sales"]), R.SALES_TRENDS_SQL),
    "shipping_performance": (lambda g: R.shipping_performance(g["fact_sales"]),
                             R.SHIPPING_PERFORMANCE_SQL),
    "sales_by_country_category": (
        lambda g: R.sales_by_country_category(g["fact_sales"], g["dim_customers"], g["dim_products"]),
        R.SALES_BY_COUNTRY_CATEGORY_SQL),
    "sales_rollup_country_category": (
        lambda g: R.sales_rollup_country_category(g["fact_sales"], g["dim_customers"],
                                                  g["dim_products"]),
        R.SALES_ROLLUP_COUNTRY_CATEGORY_SQL),
    "sales_pivot_by_year": (lambda g: R.sales_pivot_by_year(g["fact_sales"], g["dim_products"]),
                            R.SALES_PIVOT_BY_YEAR_SQL),
    "order_summary": (lambda g: R.order_summary(g["fact_sales"]), R.ORDER_SUMMARY_SQL),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_report_matches_equivalent_sql(spark, request, folder, name):
    raw_dir = request.getfixturevalue(folder)
    build, sql = REPORTS[name]
    assert_same(build(gold_of(spark, raw_dir)), raw_dir, sql, AS_OF)


def test_report_totals_equal_fact_total(spark, odd):
    g = gold_of(spark, odd)
    from pyspark.sql import functions as F
    fact_total = g["fact_sales"].agg(F.sum("sales_amount")).first()[0]
    for df, col in [(R.customer_behavior(g["fact_sales"], g["dim_customers"], AS_OF), "total_sales"),
                    (R.product_performance(g["fact_sales"], g["dim_products"]), "total_sales"),
                    (R.sales_trends(g["fact_sales"]), "total_sales"),
                    (R.category_share(g["fact_sales"], g["dim_products"]), "total_sales")]:
        assert df.agg(F.sum(col)).first()[0] == fact_total
