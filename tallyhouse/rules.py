"""Each cleansing rule, window and join of the warehouse as a job of its own.

The cleaned and gold builds apply these rules together; here each one runs
alone over its whole raw table, next to the raw values it reads, so a
reviewer can see exactly what a rule does to every row. Each job takes a
Spark session and the folder of raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.functions.dates import bound_date, yyyymmdd_to_date
from tallyhouse.functions.money import clamp_floor, reconciled_price, reconciled_sales
from tallyhouse.functions.text import (decode, norm_key, remove_chars, strip_prefix,
                                       substring_from, trim_spaces)
from tallyhouse.operators.integrate import lookup
from tallyhouse.plans import gold as G
from tallyhouse.plans import silver as S
from tallyhouse.schemas import read_raw
from tallyhouse.session import resolve_as_of


def _raw(spark, raw_dir, name):
    return read_raw(spark, raw_dir, name)


def drop_null_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer rows that have an id."""
    return _raw(spark, raw_dir, "crm_cust_info").where(F.col("cst_id").isNotNull())


def trim_text(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First, last and product names with outer spaces stripped."""
    c = _raw(spark, raw_dir, "crm_cust_info")
    p = _raw(spark, raw_dir, "crm_prd_info")
    parts = [c.select(F.lit("cst_firstname").alias("column_name"), F.col("cst_id").alias("id"),
                      F.col("cst_firstname").alias("value")),
             c.select(F.lit("cst_lastname"), "cst_id", "cst_lastname"),
             p.select(F.lit("prd_nm"), "prd_id", "prd_nm")]
    u = parts[0].unionAll(parts[1]).unionAll(parts[2])
    return u.withColumn("trimmed", trim_spaces("value"))


def decode_marital_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw marital code next to its label (Married, Single or N/a)."""
    c = _raw(spark, raw_dir, "crm_cust_info")
    return c.select("cst_id", "cst_marital_status",
                    decode("cst_marital_status", S.MARITAL_STATUS, S.CRM_UNKNOWN).alias("marital_status"))


def decode_crm_gender(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw CRM gender code next to its label (Male, Female or N/a)."""
    c = _raw(spark, raw_dir, "crm_cust_info")
    return c.select("cst_id", "cst_gndr", decode("cst_gndr", S.CRM_GENDER, S.CRM_UNKNOWN).alias("gender"))


def split_product_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product key split into category id (characters 1-5, '-' as '_') and product number (7 on)."""
    p = _raw(spark, raw_dir, "crm_prd_info")
    return p.select("prd_id", "prd_key",
                    F.replace(F.substring("prd_key", 1, 5), F.lit("-"), F.lit("_")).alias("cat_id"),
                    substring_from("prd_key", 7).alias("product_number"))


def repair_cost(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw cost next to the repaired cost (NULL or negative become 0)."""
    p = _raw(spark, raw_dir, "crm_prd_info")
    return p.select("prd_id", "prd_cost", clamp_floor("prd_cost", 0, "decimal(10,2)").alias("cost"))


def decode_product_line(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw product line code next to its label."""
    p = _raw(spark, raw_dir, "crm_prd_info")
    return p.select("prd_id", "prd_line",
                    decode("prd_line", S.PRODUCT_LINE, S.CRM_UNKNOWN).alias("product_line"))


def parse_int_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The three yyyymmdd integers of each line next to the dates they become."""
    s = _raw(spark, raw_dir, "crm_sales_details")
    return s.select("sls_ord_num", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
                    yyyymmdd_to_date("sls_order_dt").alias("order_date"),
                    yyyymmdd_to_date("sls_ship_dt").alias("ship_date"),
                    yyyymmdd_to_date("sls_due_dt").alias("due_date"))


def recompute_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw amount, quantity and price next to the reconciled amount."""
    s = _raw(spark, raw_dir, "crm_sales_details")
    return s.select("sls_ord_num", "sls_sales", "sls_quantity", "sls_price",
                    reconciled_sales("sls_sales", "sls_quantity", "sls_price").alias("sales"))


def derive_price(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw amount, quantity and price next to the reconciled unit price."""
    s = _raw(spark, raw_dir, "crm_sales_details")
    return s.select("sls_ord_num", "sls_sales", "sls_quantity", "sls_price",
                    reconciled_price("sls_sales", "sls_quantity", "sls_price").alias("price"))


def strip_id_prefix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """ERP demographics id next to the customer number without one NAS prefix."""
    d = _raw(spark, raw_dir, "erp_cust_az12")
    return d.select("cid", strip_prefix("cid", "NAS").alias("customer_number"))


def bound_birthdate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw birth date next to the date kept within 120 years before the run clock."""
    d = _raw(spark, raw_dir, "erp_cust_az12")
    as_of = resolve_as_of(spark)
    return d.select("cid", "bdate", bound_date("bdate", as_of, S.BIRTHDATE_MAX_YEARS).alias("birthdate"))


def decode_erp_gender(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw ERP gender text next to its label (Male, Female or n/a)."""
    d = _raw(spark, raw_dir, "erp_cust_az12")
    return d.select("cid", "gen", decode("gen", S.ERP_GENDER, S.ERP_UNKNOWN, fold="lower").alias("gender"))


def remove_id_separators(spark: SparkSession, raw_dir: str) -> DataFrame:
    """ERP location id next to the customer number without dashes."""
    loc = _raw(spark, raw_dir, "erp_loc_a101")
    return loc.select("cid", remove_chars("cid", "-").alias("customer_number"))


def normalize_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw country value next to the normalised country."""
    loc = _raw(spark, raw_dir, "erp_loc_a101")
    return loc.select("cid", "cntry",
                      decode("cntry", S.COUNTRY, S.ERP_UNKNOWN, passthrough=True).alias("country"))


def resolve_gender(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per dimension row: CRM gender, joined ERP gender and the resolved gender."""
    s = jobs.silver_tables(spark, raw_dir)
    j = G.customers_enriched(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    return j.select("cst_id", F.col("cst_gndr").alias("crm_gender"), F.col("gen").alias("erp_gender"),
                    G.resolved_gender("cst_gndr", "gen").alias("gender"))


def current_versions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned product versions without an end date."""
    return jobs.silver_products(spark, raw_dir).where(F.col("prd_end_dt").isNull())


def latest_per_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The winning raw row per customer id."""
    return S.customer_winners(_raw(spark, raw_dir, "crm_cust_info"))


def validity_end_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every product version with its start and derived end date."""
    p = _raw(spark, raw_dir, "crm_prd_info")
    closed = S.silver_products(p, resolve_as_of(spark))
    return closed.select("prd_id", "cat_id", "prd_key", "prd_start_dt", "prd_end_dt")


def customer_surrogate_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer dimension key against customer id."""
    return jobs.dim_customers(spark, raw_dir).select("customer_key", "customer_id")


def product_surrogate_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product dimension key against product id."""
    return jobs.dim_products(spark, raw_dir).select("product_key", "product_id")


def join_demographics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned customers left-joined to every matching ERP demographics row."""
    s = jobs.silver_tables(spark, raw_dir)
    d = s["erp_cust_az12"].select("cid", "bdate", "gen")
    return lookup(s["crm_cust_info"].select("cst_id", "cst_key"), d, norm_key("cst_key"), norm_key("cid"))


def join_location(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned customers left-joined to every matching ERP location row."""
    s = jobs.silver_tables(spark, raw_dir)
    loc = s["erp_loc_a101"].select("cid", "cntry")
    return lookup(s["crm_cust_info"].select("cst_id", "cst_key"), loc, norm_key("cst_key"), norm_key("cid"))


def join_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned product versions left-joined to every matching category row."""
    s = jobs.silver_tables(spark, raw_dir)
    j = G.products_with_category(s["crm_prd_info"].select("prd_id", "cat_id"), s["erp_px_cat_g1v2"])
    return j.select("prd_id", "cat_id", F.col("__c_id").alias("id"), "cat", "subcat", "maintenance")


def lookup_product_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each fact line's product key."""
    return jobs.fact_sales(spark, raw_dir).select("order_number", "product_key")


def lookup_customer_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each fact line's customer key."""
    return jobs.fact_sales(spark, raw_dir).select("order_number", "customer_key")


def load_date_stamp(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows per cleaned table and load date: every row carries as_of's date."""
    s = jobs.silver_tables(spark, raw_dir)
    parts = [df.groupBy("dwh_create_date").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "dwh_create_date", "rows")
             for name, df in s.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


GOLD_VIEWS_QUERY = """
SELECT c.country, p.category, count(*) AS lines,
       CAST(sum(f.sales_amount) AS DECIMAL(22,2)) AS total_sales
FROM fact_sales f
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY c.country, p.category
"""


def gold_views(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the star as views and answer an ad-hoc SQL question on them."""
    G.publish(spark, jobs.gold_tables(spark, raw_dir))
    return spark.sql(GOLD_VIEWS_QUERY)


# --- Equivalent SQL (DuckDB) over the raw tables.

DROP_NULL_KEYS_SQL = "SELECT * FROM crm_cust_info WHERE cst_id IS NOT NULL"
TRIM_TEXT_SQL = """
SELECT 'cst_firstname' AS column_name, cst_id AS id, cst_firstname AS value,
       trim(cst_firstname, ' ') AS trimmed FROM crm_cust_info
UNION ALL SELECT 'cst_lastname', cst_id, cst_lastname, trim(cst_lastname, ' ') FROM crm_cust_info
UNION ALL SELECT 'prd_nm', prd_id, prd_nm, trim(prd_nm, ' ') FROM crm_prd_info
"""
DECODE_MARITAL_STATUS_SQL = """SELECT cst_id, cst_marital_status,
  CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single'
       ELSE 'N/a' END AS marital_status FROM crm_cust_info"""
DECODE_CRM_GENDER_SQL = """SELECT cst_id, cst_gndr,
  CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'N/a' END AS gender
FROM crm_cust_info"""
SPLIT_PRODUCT_KEY_SQL = """SELECT prd_id, prd_key, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
  substr(prd_key, 7) AS product_number FROM crm_prd_info"""
REPAIR_COST_SQL = """SELECT prd_id, prd_cost,
  CAST(CASE WHEN prd_cost IS NULL OR prd_cost < 0 THEN 0 ELSE prd_cost END AS DECIMAL(10,2)) AS cost
FROM crm_prd_info"""
DECODE_PRODUCT_LINE_SQL = """SELECT prd_id, prd_line,
  CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
       WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'N/a' END AS product_line
FROM crm_prd_info"""
STRIP_ID_PREFIX_SQL = """SELECT cid,
  CASE WHEN lower(substr(cid, 1, 3)) = 'nas' THEN substr(cid, 4) ELSE cid END AS customer_number
FROM erp_cust_az12"""
DECODE_ERP_GENDER_SQL = """SELECT cid, gen,
  CASE WHEN lower(trim(gen, ' ')) IN ('m', 'male') THEN 'Male'
       WHEN lower(trim(gen, ' ')) IN ('f', 'female') THEN 'Female' ELSE 'n/a' END AS gender
FROM erp_cust_az12"""
REMOVE_ID_SEPARATORS_SQL = "SELECT cid, replace(cid, '-', '') AS customer_number FROM erp_loc_a101"
NORMALIZE_COUNTRY_SQL = """SELECT cid, cntry,
  CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
       WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
       WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
       ELSE trim(cntry, ' ') END AS country
FROM erp_loc_a101"""


def _sql_with_silver(body: str) -> str:
    return f"WITH {S.silver_ctes()} {body}"


def _sql_with_gold(body: str) -> str:
    return f"WITH {G.gold_ctes()} {body}"


PARSE_INT_DATES_SQL = (
    "SELECT r.sls_ord_num, r.sls_order_dt, r.sls_ship_dt, r.sls_due_dt, "
    + ", ".join(f"{S._date_sql('r.' + c)} AS {n}" for c, n in
                [("sls_order_dt", "order_date"), ("sls_ship_dt", "ship_date"), ("sls_due_dt", "due_date")])
    + " FROM crm_sales_details r")
RECOMPUTE_SALES_SQL = """SELECT sls_ord_num, sls_sales, sls_quantity, sls_price,
  CAST(CASE WHEN sls_price IS NOT NULL THEN abs(sls_price) * sls_quantity ELSE sls_sales END
       AS DECIMAL(12,2)) AS sales
FROM crm_sales_details"""
DERIVE_PRICE_SQL = f"""SELECT sls_ord_num, sls_sales, sls_quantity, sls_price,
  CAST(CASE WHEN sls_price IS NOT NULL THEN abs(sls_price)
            WHEN sls_quantity = 0 OR sls_quantity IS NULL OR sls_sales IS NULL THEN NULL
            ELSE {S._WHOLE} END AS DECIMAL(12,2)) AS price
FROM crm_sales_details"""
BOUND_BIRTHDATE_SQL = f"""SELECT cid, bdate,
  CASE WHEN CAST(bdate AS TIMESTAMP) <= {S.CLOCK_SQL}
        AND CAST(bdate AS TIMESTAMP) >= {S.CLOCK_SQL} - INTERVAL 120 YEARS THEN bdate END AS birthdate
FROM erp_cust_az12"""
RESOLVE_GENDER_SQL = _sql_with_silver("""
SELECT c.cst_id, c.cst_gndr AS crm_gender, d.gen AS erp_gender,
       CASE WHEN lower(c.cst_gndr) <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender
FROM silver_customers c
LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))""")
CURRENT_VERSIONS_SQL = _sql_with_silver("SELECT * FROM silver_products WHERE prd_end_dt IS NULL")
LATEST_PER_KEY_SQL = f"""SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status,
       cst_gndr, cst_create_date FROM (
  SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
    cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
    cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL) WHERE rn = 1"""
VALIDITY_END_DATES_SQL = _sql_with_silver(
    "SELECT prd_id, cat_id, prd_key, prd_start_dt, prd_end_dt FROM silver_products")
CUSTOMER_SURROGATE_KEY_SQL = _sql_with_gold("SELECT customer_key, customer_id FROM dim_customers")
PRODUCT_SURROGATE_KEY_SQL = _sql_with_gold("SELECT product_key, product_id FROM dim_products")
JOIN_DEMOGRAPHICS_SQL = _sql_with_silver("""
SELECT c.cst_id, c.cst_key, d.cid, d.bdate, d.gen FROM silver_customers c
LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))""")
JOIN_LOCATION_SQL = _sql_with_silver("""
SELECT c.cst_id, c.cst_key, l.cid, l.cntry FROM silver_customers c
LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))""")
JOIN_CATEGORY_SQL = _sql_with_silver("""
SELECT p.prd_id, p.cat_id, c.id, c.cat, c.subcat, c.maintenance FROM silver_products p
LEFT JOIN silver_categories c ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(c.id, ' '))""")
LOOKUP_PRODUCT_KEY_SQL = _sql_with_gold("SELECT order_number, product_key FROM fact_sales")
LOOKUP_CUSTOMER_KEY_SQL = _sql_with_gold("SELECT order_number, customer_key FROM fact_sales")
LOAD_DATE_STAMP_SQL = _sql_with_silver(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, dwh_create_date, count(*) AS rows FROM {v} GROUP BY dwh_create_date"
    for t, v in [("crm_cust_info", "silver_customers"), ("crm_prd_info", "silver_products"),
                 ("crm_sales_details", "silver_sales"), ("erp_cust_az12", "silver_demographics"),
                 ("erp_loc_a101", "silver_locations"), ("erp_px_cat_g1v2", "silver_categories")]))
GOLD_VIEWS_SQL = _sql_with_gold(GOLD_VIEWS_QUERY)
