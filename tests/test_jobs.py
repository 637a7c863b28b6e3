"""Jobs over a folder of raw tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tallyhouse import jobs
from tallyhouse.schemas import RAW_BY_NAME


def test_a_report_on_few_columns_does_not_store_the_fact(spark, workdir):
    day, price = dt.date(2015, 1, 1), Decimal("2.00")
    rows = {  # made up for the test
        "crm_cust_info": [(1, "CU1", "Ann", "Lee", "M", "F", day), (2, "CU2", "Bo", "Ray", "S", "M", day)],
        "crm_prd_info": [(1, "AA-BB-P1", "Bolt", price, "M", day, None), (2, "AA-BB-P2", "Nut", price, "M", day, None)],
        "crm_sales_details": [("o1", "P1", 1, 20200105, 20200106, 20200107, Decimal("6.00"), 3, price),
                              ("o2", "P2", 1, 20200205, 20200206, 20200207, Decimal("10.00"), 5, price),
                              ("o3", "P2", 2, 20200206, 20200207, 20200208, Decimal("2.00"), 1, price)],
        "erp_cust_az12": [("CU1", day, "F")], "erp_loc_a101": [("CU-1", "DE")], "erp_px_cat_g1v2": [("AA_BB", "Parts", "Small", "No")]}
    for name, some in rows.items():
        spark.createDataFrame(some, RAW_BY_NAME[name].struct).write.parquet(f"{workdir}/{name}.parquet")

    def reports():
        best = jobs.top_products_by_category(spark, workdir).select("category", "product_number", "total_quantity").collect()
        months = jobs.new_vs_returning_customers(spark, workdir).select("order_month", "new_customers", "returning_customers").collect()
        return sorted(map(tuple, best)), sorted(map(tuple, months))

    expected = ([("Parts", "P1", 3), ("Parts", "P2", 6)], [(dt.date(2020, 1, 1), 1, 0), (dt.date(2020, 2, 1), 1, 1)])
    assert reports() == expected
    assert "stored" not in jobs.dimensions(spark, workdir)
    jobs.fact_sales(spark, workdir)
    assert reports() == expected  # now from the stored fact
