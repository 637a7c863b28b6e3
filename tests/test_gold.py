from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import gold
from tallyhouse.plans.silver import build_silver
from tallyhouse.schemas import RAW_TABLES, read_raw
from tests.conftest import AS_OF
from tests.helpers import assert_same


def silver_of(spark, raw_dir):
    raw = {t.name: read_raw(spark, raw_dir, t.name) for t in RAW_TABLES}
    return build_silver(raw, AS_OF)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_gold_matches_equivalent_sql(spark, request, folder):
    raw_dir = request.getfixturevalue(folder)
    g = gold.build_gold(silver_of(spark, raw_dir))
    assert_same(g["dim_customers"], raw_dir, gold.DIM_CUSTOMERS_SQL, AS_OF)
    assert_same(g["dim_products"], raw_dir, gold.DIM_PRODUCTS_SQL, AS_OF)
    assert_same(g["fact_sales"], raw_dir, gold.FACT_SALES_SQL, AS_OF)


def test_history_matches_equivalent_sql(spark, odd):
    s = silver_of(spark, odd)
    df = gold.dim_products_history(s["crm_prd_info"], s["erp_px_cat_g1v2"])
    assert_same(df, odd, gold.DIM_PRODUCTS_HISTORY_SQL, AS_OF)


def test_dense_keys_are_one_to_n_with_many_buckets(spark, odd):
    s = silver_of(spark, odd)
    from tallyhouse.operators.windows import dense_key, tie_order
    rows = gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]).drop(
        "customer_key")
    order = tie_order(rows, [F.col("customer_id").asc_nulls_first()], skip=["customer_id"])
    # One customer id repeated on many rows (a hot leading value).
    hot = (rows.limit(1).withColumn("__n", F.explode(F.sequence(F.lit(0), F.lit(499))))
           .select("customer_id", F.concat("customer_number", F.col("__n").cast("string"))
                   .alias("customer_number"), *rows.columns[2:]))
    rows = rows.unionByName(hot)
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        many = sorted(tuple(r) for r in dense_key(rows.repartition(5), "k", order).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [r[0] for r in many] == list(range(1, len(many) + 1))
    # The same numbering as one ordered pass over all rows.
    ordered = sorted((tuple(r) for r in rows.collect()),
                     key=lambda t: tuple((v is not None, v) for v in t))
    assert [r[1:] for r in many] == ordered
