from __future__ import annotations

import pytest

from tallyhouse.plans import silver
from tallyhouse.schemas import read_raw
from tests.conftest import AS_OF
from tests.helpers import assert_same

CASES = [
    ("crm_cust_info", silver.silver_customers, silver.SILVER_CUSTOMERS_SQL),
    ("crm_prd_info", silver.silver_products, silver.SILVER_PRODUCTS_SQL),
    ("crm_sales_details", silver.silver_sales, silver.SILVER_SALES_SQL),
    ("erp_cust_az12", silver.silver_demographics, silver.SILVER_DEMOGRAPHICS_SQL),
    ("erp_loc_a101", silver.silver_locations, silver.SILVER_LOCATIONS_SQL),
    ("erp_px_cat_g1v2", silver.silver_categories, silver.SILVER_CATEGORIES_SQL),
]


@pytest.mark.parametrize("table,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_silver_matches_equivalent_sql(spark, request, folder, table, build, sql):
    raw_dir = request.getfixturevalue(folder)
    df = build(read_raw(spark, raw_dir, table), AS_OF)
    assert_same(df, raw_dir, sql, AS_OF)
