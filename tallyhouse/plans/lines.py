"""Order-line jobs: collapsing re-sent lines, attaching the product version
valid on the order date, and approximate summaries for very large volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.text import norm_key
from tallyhouse.plans.reports import with_product
from tallyhouse.plans.silver import silver_ctes
from tallyhouse.schemas import CRM_SALES_DETAILS
from tallyhouse.session import join_by_hash


def dedupe_resent_sales(raw_sales: DataFrame) -> DataFrame:
    """One row per distinct raw line (all nine columns equal, NULL equal to
    NULL) with how many copies were sent. A line sent many times is counted
    map-side first, so its copies never gather in one task."""
    return raw_sales.groupBy(*CRM_SALES_DETAILS.names).agg(F.count(F.lit(1)).alias("copies"))


def sales_at_product_version(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each cleaned line with the product version valid on its order date and
    that version's cost. The join is on the product key; the validity period
    is checked among the few versions of that key."""
    v = products.select(norm_key("prd_key").alias("__k"), "prd_id",
                        F.col("prd_cost").alias("version_cost"),
                        F.col("prd_start_dt").alias("__start"), F.col("prd_end_dt").alias("__end"))
    s = sales.withColumn("__sk", norm_key("sls_prd_key"))
    cond = ((F.col("__sk") == F.col("__k")) & (F.col("__start") <= F.col("sls_order_dt"))
            & (F.col("__end").isNull() | (F.col("sls_order_dt") <= F.col("__end"))))
    join_by_hash(s.sparkSession)
    j = s.join(v, cond, "left")
    return j.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_sales").alias("sales_amount"),
        "prd_id", "version_cost",
        (F.col("version_cost") * F.col("sls_quantity")).cast("decimal(21,2)").alias("cost_amount"))


# --- Approximate summaries

def approx_distinct_customers_by_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct ordering customers per month from HyperLogLog++ sketches
    (relative standard deviation ``rsd``), merged map-side; exact line counts."""
    d = sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
    return d.groupBy(month_start("sls_order_dt").alias("order_month")).agg(
        F.approx_count_distinct("sls_cust_id", rsd).cast("double").alias("approx_customers"),
        F.count(F.lit(1)).alias("lines"))


QUANTILES = [0.5, 0.9, 0.99]


def approx_order_value_quantiles(fact: DataFrame, dim_products: DataFrame,
                                 accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of line sales per category from
    mergeable quantile sketches; rank error at most 1/accuracy of the lines."""
    j = with_product(fact.where(F.col("sales_amount").isNotNull())
                     .select("product_key", "sales_amount"), dim_products, ["category"])
    q = F.percentile_approx("sales_amount", QUANTILES, accuracy)
    agg = j.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("__q"))
    return agg.select("category", "lines",
                      *[F.col("__q")[i].cast("decimal(12,2)").alias(n)
                        for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_products(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all lines with a product.

    Lines are counted per product with map-side partial counts, which is
    exact and cheap because products are few next to lines; the counts
    therefore meet any stated error bound."""
    p = sales.select(norm_key("sls_prd_key").alias("product_number")).where(
        F.col("product_number").isNotNull())
    counts = p.groupBy("product_number").agg(F.count(F.lit(1)).alias("lines"))
    n = counts.agg(F.sum("lines")).first()[0] or 0
    keep = counts.where(F.col("lines") >= F.lit(min_share * n))
    return keep.select("product_number", F.col("lines").cast("double").alias("approx_lines"),
                       (F.col("lines") / F.lit(max(n, 1))).cast("double").alias("share"))


# --- Equivalent SQL (DuckDB) over the raw tables.

DEDUPE_RESENT_SALES_SQL = f"""
SELECT {', '.join(CRM_SALES_DETAILS.names)}, count(*) AS copies
FROM crm_sales_details GROUP BY ALL
"""

SALES_AT_PRODUCT_VERSION_SQL = f"""WITH {silver_ctes()}
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_order_dt AS order_date,
       s.sls_quantity AS quantity, s.sls_sales AS sales_amount, p.prd_id, p.prd_cost AS version_cost,
       CAST(p.prd_cost * s.sls_quantity AS DECIMAL(21,2)) AS cost_amount
FROM silver_sales s
LEFT JOIN silver_products p
  ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.prd_key, ' '))
 AND p.prd_start_dt <= s.sls_order_dt
 AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
"""
