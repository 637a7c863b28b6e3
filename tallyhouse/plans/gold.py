"""Star schema (gold): customer and product dimensions and the sales fact.

The dimensions are small next to the fact. They are stored once as Parquet, so
the planner knows their size in bytes and broadcasts their key maps into the
fact's lookups when they fit; otherwise the fact takes shuffle joins, where
adaptive execution splits a hot product or customer key across tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import norm_key
from tallyhouse.operators.integrate import lookup
from tallyhouse.operators.windows import dense_key, tie_order
from tallyhouse.plans.silver import CRM_UNKNOWN, ERP_UNKNOWN, silver_ctes
from tallyhouse.session import stored

DIM_CUSTOMER_COLUMNS = ["customer_id", "customer_number", "first_name", "last_name", "gender",
                        "country", "marital_status", "birthdate", "create_date"]
DIM_PRODUCT_COLUMNS = ["product_id", "product_number", "product_name", "category_id", "category",
                       "subcategory", "maintenance", "cost", "product_line", "start_date"]
FACT_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "shipping_date",
                "due_date", "sales_amount", "quantity", "price"]


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Store ``df`` as Parquet in the shared checkpoint folder and cut its lineage."""
    return stored(df, "gold")


def resolved_gender(crm, erp) -> F.Column:
    """CRM gender unless it is unknown (compared ignoring case), then the ERP
    gender, then unknown."""
    crm, erp = F.col(crm), F.col(erp)
    return F.when(F.lower(crm) != F.lit(CRM_UNKNOWN.lower()), crm).otherwise(
        F.coalesce(erp, F.lit(ERP_UNKNOWN)))


def customers_enriched(customers: DataFrame, demographics: DataFrame,
                       locations: DataFrame) -> DataFrame:
    """Cleaned customers left-joined to every ERP demographics and location
    row with the same customer number (ignoring case and trailing spaces)."""
    d = demographics.select(F.col("cid").alias("__d_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("__l_cid"), "cntry")
    key = norm_key("cst_key")
    j = lookup(customers, d, key, norm_key("__d_cid"))
    return lookup(j, loc, key, norm_key("__l_cid"))


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension numbered 1..n by customer id (ties by the other
    columns, NULLs first)."""
    rows = customer_columns(customers_enriched(customers, demographics, locations))
    order = tie_order(rows, [F.col("customer_id").asc_nulls_first()], skip=["customer_id"])
    return dense_key(rows, "customer_key", order)


def customer_columns(enriched: DataFrame) -> DataFrame:
    """The dimension's columns, but for the surrogate key, of ``customers_enriched``."""
    return enriched.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        resolved_gender("cst_gndr", "gen").alias("gender"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def products_with_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product versions left-joined to every category row with the same id
    (ignoring case and trailing spaces). The category list is tiny and
    counted before it is broadcast."""
    c = categories.select(F.col("id").alias("__c_id"), "cat", "subcat", "maintenance")
    return lookup(products, c, norm_key("cat_id"), norm_key("__c_id"))


def product_columns(j: DataFrame) -> DataFrame:
    """The dimension's columns, but for the surrogate key, and the end date, of ``products_with_category``."""
    return j.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
        F.col("prd_end_dt").alias("end_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (no end date) with their category, numbered
    1..n by product id (ties by the other columns, NULLs first)."""
    current = products.where(F.col("prd_end_dt").isNull())
    rows = product_columns(products_with_category(current, categories)).drop("end_date")
    order = tie_order(rows, [F.col("product_id").asc_nulls_first()], skip=["product_id"])
    return dense_key(rows, "product_key", order)


def dim_products_history(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product version with its validity period, current flag and
    category, numbered 1..n by product id."""
    rows = product_columns(products_with_category(products, categories))
    rows = rows.withColumn("is_current", F.col("end_date").isNull())
    order = tie_order(rows, [F.col("product_id").asc_nulls_first()], skip=["product_id"])
    return dense_key(rows, "version_key", order)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned order lines with the surrogate keys of their current product and
    their customer. Repeated dimension keys multiply lines, as the source's
    left joins do; unmatched lines keep NULL keys. Columns of ``sales`` in
    ``keep`` are carried through after the fact's own."""
    pk = products.select(F.col("product_number").alias("__pn"), "product_key")
    ck = customers.select(F.col("customer_id").alias("__cid"), "customer_key")
    j = lookup(sales, pk, norm_key("sls_prd_key"), norm_key("__pn"))
    j = lookup(j, ck, F.col("sls_cust_id"), F.col("__cid"))
    return j.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *keep,
    )


def build_gold(silver: dict[str, DataFrame],
               persist: Callable[[str, DataFrame], DataFrame] | None = None) -> dict[str, DataFrame]:
    """The three gold tables from the six cleaned tables.

    Numbering already materialises each dimension's sorted rows, so its
    surrogate keys are computed once and the fact's keys refer to exactly
    those rows. ``persist(name, df)`` may store each dimension before the
    fact looks it up (the gold load writes them to the table store).
    """
    persist = persist or (lambda name, df: df)

    def customers():
        return persist("dim_customers", dim_customers(
            silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]))

    def products():
        return persist("dim_products", dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]))

    # The two dimensions are independent: build them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        dc_future, dp_future = pool.submit(customers), pool.submit(products)
        dc, dp = dc_future.result(), dp_future.result()
    fact = fact_sales(silver["crm_sales_details"], dp, dc)
    return {"dim_customers": dc, "dim_products": dp, "fact_sales": fact}


def publish(spark, gold: dict[str, DataFrame]) -> list[str]:
    """Register the gold tables as temporary views for ad-hoc SQL."""
    for name, df in gold.items():
        df.createOrReplaceTempView(name)
    return sorted(gold)


# --- Equivalent SQL (DuckDB) over the raw tables.

def _asc(cols):
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols)


_DIM_CUSTOMERS_BODY = f"""
SELECT CAST(row_number() OVER (ORDER BY {_asc(DIM_CUSTOMER_COLUMNS)}) AS BIGINT) AS customer_key, *
FROM (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number,
         c.cst_firstname AS first_name, c.cst_lastname AS last_name,
         CASE WHEN lower(c.cst_gndr) <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
         l.cntry AS country, c.cst_marital_status AS marital_status,
         d.bdate AS birthdate, c.cst_create_date AS create_date
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
  LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
)
"""

_PRODUCT_ROWS = """
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
         p.cat_id AS category_id, c.cat AS category, c.subcat AS subcategory, c.maintenance,
         p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date,
         p.prd_end_dt AS end_date
  FROM silver_products p
  LEFT JOIN silver_categories c ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(c.id, ' '))
"""

_DIM_PRODUCTS_BODY = f"""
SELECT CAST(row_number() OVER (ORDER BY {_asc(DIM_PRODUCT_COLUMNS)}) AS BIGINT) AS product_key,
       {', '.join(DIM_PRODUCT_COLUMNS)}
FROM ({_PRODUCT_ROWS}) WHERE end_date IS NULL
"""

_HISTORY_COLUMNS = DIM_PRODUCT_COLUMNS + ["end_date", "is_current"]

_DIM_PRODUCTS_HISTORY_BODY = f"""
SELECT CAST(row_number() OVER (ORDER BY {_asc(_HISTORY_COLUMNS)}) AS BIGINT) AS version_key, *
FROM (SELECT *, end_date IS NULL AS is_current FROM ({_PRODUCT_ROWS}))
"""

_FACT_BODY = """
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
       s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
FROM silver_sales s
LEFT JOIN dim_products p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))
LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
"""


def gold_ctes() -> str:
    """Cleaned and gold tables as SQL common table expressions."""
    return (silver_ctes() + ",\n"
            f"dim_customers AS ({_DIM_CUSTOMERS_BODY}),\n"
            f"dim_products AS ({_DIM_PRODUCTS_BODY}),\n"
            f"fact_sales AS ({_FACT_BODY})")


DIM_CUSTOMERS_SQL = f"WITH {gold_ctes()} SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = f"WITH {gold_ctes()} SELECT * FROM dim_products"
FACT_SALES_SQL = f"WITH {gold_ctes()} SELECT * FROM fact_sales"
DIM_PRODUCTS_HISTORY_SQL = (f"WITH {silver_ctes()}, history AS ({_DIM_PRODUCTS_HISTORY_BODY}) "
                            "SELECT * FROM history")
