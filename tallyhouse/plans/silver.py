"""Cleaned (silver) tables: one build per raw table.

Each build is a DataFrame transformation of one raw table and ends by
stamping the load date. Only the customer build removes rows; only the
customer and product builds shuffle (by customer id and by product key).
The constants ending in ``_SQL`` state the same rules in DuckDB SQL over the
raw tables; the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import bound_date, yyyymmdd_to_date
from tallyhouse.functions.money import clamp_floor, reconciled_price, reconciled_sales
from tallyhouse.functions.text import (decode, norm_key, remove_chars, strip_prefix,
                                       substring_from, trim_spaces)
from tallyhouse.operators.windows import close_intervals, latest_per_key, tie_order

# Code-to-label rules of the source system's cleansing procedure.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
CRM_GENDER = {"M": "Male", "F": "Female"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER = {"m|male": "Male", "f|female": "Female"}
COUNTRY = {"DE": "Germany", "US|USA": "United States"}
CRM_UNKNOWN = "N/a"
ERP_UNKNOWN = "n/a"
BIRTHDATE_MAX_YEARS = 120

# DuckDB expression for the run clock in the equivalent SQL: the current UTC
# time. Tests substitute a fixed timestamp for it.
CLOCK_SQL = "CAST(timezone('UTC', now()) AS TIMESTAMP)"


def stamp(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Add the load date ``dwh_create_date`` (as_of's date) to every row."""
    return df.withColumn("dwh_create_date", F.lit(as_of.date()))


def customer_order(df: DataFrame):
    """Newest version first (NULL dates lose), then the smallest row in the
    other raw columns, NULLs first: a total order, so the winner never
    depends on input order, batches or repeats."""
    return tie_order(df, [F.col("cst_create_date").desc_nulls_last()],
                     skip=["cst_id", "cst_create_date"] + [c for c in df.columns
                                                            if c not in RAW_CUSTOMER_COLUMNS])


RAW_CUSTOMER_COLUMNS = ["cst_id", "cst_key", "cst_firstname", "cst_lastname",
                        "cst_marital_status", "cst_gndr", "cst_create_date"]


def customer_winners(raw: DataFrame) -> DataFrame:
    """The winning raw row per non-NULL customer id."""
    keyed = raw.where(F.col("cst_id").isNotNull())
    return latest_per_key(keyed, ["cst_id"], customer_order(keyed))


def clean_customers(winners: DataFrame, as_of: dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trim names and decode codes of winning raw rows; stamp the load date.
    Columns in ``keep`` are carried through after the cleaned ones."""
    out = winners.select(
        "cst_id", "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode("cst_marital_status", MARITAL_STATUS, CRM_UNKNOWN).alias("cst_marital_status"),
        decode("cst_gndr", CRM_GENDER, CRM_UNKNOWN).alias("cst_gndr"),
        "cst_create_date",
        F.lit(as_of.date()).alias("dwh_create_date"),
        *keep,
    )
    return out


def silver_customers(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Drop rows without id, keep the newest version per id (NULL dates lose,
    remaining ties go to the smallest row), trim names, decode codes."""
    return clean_customers(customer_winners(raw), as_of)


def silver_products(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Close each version on the day before the next version's start (grouped
    by the unsplit key), then split the key and repair name, cost and line."""
    order = tie_order(raw, [F.col("prd_start_dt").asc_nulls_first()], skip=["prd_start_dt"])
    # The window reads the source end date as a tie-breaker before the new
    # end date replaces it.
    versions = close_intervals(raw, [norm_key("prd_key")], "prd_start_dt", order, "prd_end_dt")
    out = versions.select(
        "prd_id",
        F.replace(F.substring("prd_key", 1, 5), F.lit("-"), F.lit("_")).alias("cat_id"),
        substring_from("prd_key", 7).alias("prd_key"),
        trim_spaces("prd_nm").alias("prd_nm"),
        clamp_floor("prd_cost", 0, "decimal(10,2)").alias("prd_cost"),
        decode("prd_line", PRODUCT_LINE, CRM_UNKNOWN).alias("prd_line"),
        "prd_start_dt",
        "prd_end_dt",
    )
    return stamp(out, as_of)


def silver_sales(raw: DataFrame, as_of: dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """Turn yyyymmdd integers into dates and reconcile amount and price from
    the raw values in one projection. No row is removed; no shuffle. Columns
    in ``keep`` are carried through."""
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    out = raw.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        yyyymmdd_to_date("sls_order_dt").alias("sls_order_dt"),
        yyyymmdd_to_date("sls_ship_dt").alias("sls_ship_dt"),
        yyyymmdd_to_date("sls_due_dt").alias("sls_due_dt"),
        reconciled_sales(s, q, p).alias("sls_sales"),
        F.col(q),
        reconciled_price(s, q, p).alias("sls_price"),
        *keep,
    )
    return stamp(out, as_of)


def silver_demographics(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Strip one ``NAS`` id prefix, drop implausible birth dates, decode gender."""
    out = raw.select(
        strip_prefix("cid", "NAS").alias("cid"),
        bound_date("bdate", as_of, BIRTHDATE_MAX_YEARS).alias("bdate"),
        decode("gen", ERP_GENDER, ERP_UNKNOWN, fold="lower").alias("gen"),
    )
    return stamp(out, as_of)


def silver_locations(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Remove dashes from ids and normalise country names and codes."""
    out = raw.select(
        remove_chars("cid", "-").alias("cid"),
        decode("cntry", COUNTRY, ERP_UNKNOWN, passthrough=True).alias("cntry"),
    )
    return stamp(out, as_of)


def silver_categories(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Copy categories unchanged, by name."""
    return stamp(raw.select("id", "cat", "subcat", "maintenance"), as_of)


BUILDERS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}


def build_silver(raw: dict[str, DataFrame], as_of: dt.datetime) -> dict[str, DataFrame]:
    """All six cleaned tables from the six raw tables, keyed by table name."""
    return {name: fn(raw[name], as_of) for name, fn in BUILDERS.items()}


# --- Equivalent SQL (DuckDB), over the raw tables registered under their names.

def _asc(cols):
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols)


SILVER_CUSTOMERS_SQL = f"""
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married'
            WHEN 'S' THEN 'Single' ELSE 'N/a' END AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male'
            WHEN 'F' THEN 'Female' ELSE 'N/a' END AS cst_gndr,
       cst_create_date,
       CAST({CLOCK_SQL} AS DATE) AS dwh_create_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY cst_id
      ORDER BY cst_create_date DESC NULLS LAST,
               {_asc(['cst_key', 'cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr'])}
  ) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL
) WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = f"""
SELECT prd_id,
       replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
       substr(prd_key, 7) AS prd_key,
       trim(prd_nm, ' ') AS prd_nm,
       CAST(CASE WHEN prd_cost IS NULL OR prd_cost < 0 THEN 0 ELSE prd_cost END AS DECIMAL(10,2)) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'N/a' END AS prd_line,
       prd_start_dt,
       CAST(lead(prd_start_dt) OVER (
           PARTITION BY upper(rtrim(prd_key, ' '))
           ORDER BY {_asc(['prd_start_dt', 'prd_id', 'prd_key', 'prd_nm', 'prd_cost', 'prd_line', 'prd_end_dt'])}
       ) - INTERVAL 1 DAY AS DATE) AS prd_end_dt,
       CAST({CLOCK_SQL} AS DATE) AS dwh_create_date
FROM crm_prd_info
"""


def _date_sql(c: str) -> str:
    return (f"CASE WHEN {c} BETWEEN 10000000 AND 99999999 "
            f"THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")


# Derived price in integer cents: sales / quantity rounded half away from zero
# to cents, then to whole units.
_CENTS = "CAST(round(sls_sales * 100) AS BIGINT)"
_PRICE_CENTS = (f"sign({_CENTS}) * sign(sls_quantity) * "
                f"((2 * abs({_CENTS}) + abs(sls_quantity)) // (2 * abs(sls_quantity)))")
_WHOLE = f"sign({_PRICE_CENTS}) * ((abs({_PRICE_CENTS}) + 50) // 100)"

SILVER_SALES_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {_date_sql('sls_order_dt')} AS sls_order_dt,
       {_date_sql('sls_ship_dt')} AS sls_ship_dt,
       {_date_sql('sls_due_dt')} AS sls_due_dt,
       CAST(CASE WHEN sls_price IS NOT NULL THEN abs(sls_price) * sls_quantity
                 ELSE sls_sales END AS DECIMAL(12,2)) AS sls_sales,
       sls_quantity,
       CAST(CASE WHEN sls_price IS NOT NULL THEN abs(sls_price)
                 WHEN sls_quantity = 0 OR sls_quantity IS NULL OR sls_sales IS NULL THEN NULL
                 ELSE {_WHOLE} END AS DECIMAL(12,2)) AS sls_price,
       CAST({CLOCK_SQL} AS DATE) AS dwh_create_date
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = f"""
SELECT CASE WHEN lower(substr(cid, 1, 3)) = 'nas' THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN CAST(bdate AS TIMESTAMP) <= {CLOCK_SQL}
             AND CAST(bdate AS TIMESTAMP) >= {CLOCK_SQL} - INTERVAL 120 YEARS
            THEN bdate END AS bdate,
       CASE WHEN lower(trim(gen, ' ')) IN ('m', 'male') THEN 'Male'
            WHEN lower(trim(gen, ' ')) IN ('f', 'female') THEN 'Female'
            ELSE 'n/a' END AS gen,
       CAST({CLOCK_SQL} AS DATE) AS dwh_create_date
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = f"""
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            ELSE trim(cntry, ' ') END AS cntry,
       CAST({CLOCK_SQL} AS DATE) AS dwh_create_date
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = f"""
SELECT id, cat, subcat, maintenance, CAST({CLOCK_SQL} AS DATE) AS dwh_create_date
FROM erp_px_cat_g1v2
"""

SILVER_SQL = {
    "crm_cust_info": SILVER_CUSTOMERS_SQL,
    "crm_prd_info": SILVER_PRODUCTS_SQL,
    "crm_sales_details": SILVER_SALES_SQL,
    "erp_cust_az12": SILVER_DEMOGRAPHICS_SQL,
    "erp_loc_a101": SILVER_LOCATIONS_SQL,
    "erp_px_cat_g1v2": SILVER_CATEGORIES_SQL,
}


def silver_ctes() -> str:
    """The six cleaned tables as SQL common table expressions, under the
    names the gold SQL uses."""
    names = {
        "crm_cust_info": "silver_customers", "crm_prd_info": "silver_products",
        "crm_sales_details": "silver_sales", "erp_cust_az12": "silver_demographics",
        "erp_loc_a101": "silver_locations", "erp_px_cat_g1v2": "silver_categories",
    }
    return ",\n".join(f"{names[t]} AS ({sql})" for t, sql in SILVER_SQL.items())
