"""Erasing the personal data of customers who have been inactive for years.

Names, marital status, gender and birth date go from the raw, cleaned and star
tables, from older versions of these, and from rejected lines. Ids, customer
numbers, countries, dates and all sales stay, so no total changes and a second
run finds the same customers and nothing left to erase.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.text import norm_key, strip_prefix
from tallyhouse.meanings import REJECTS
from tallyhouse.plans.gold import DIM_CUSTOMER_COLUMNS, gold_ctes
from tallyhouse.plans.silver import CLOCK_SQL
from tallyhouse.session import stored
from tallyhouse.sources.warehouse import Warehouse

CRM_PERSONAL = ["cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
ERP_PERSONAL = ["bdate", "gen"]
STAR_PERSONAL = ["first_name", "last_name", "gender", "marital_status", "birthdate"]
REJECTED = T.StructType([T.StructField(name, T.LongType() if name == "line_number" else T.StringType()) for name in REJECTS])


def declare_rejects(warehouse: Warehouse) -> None:
    """Create the raw layer's table of rejected lines."""
    warehouse.declare("bronze", "rejected_lines", REJECTED, REJECTS)


def expired_customers(customers: DataFrame, sales: DataFrame, as_of: dt.datetime, years: int = 5) -> DataFrame:
    """The ids (``gone``) of cleaned customers whose last activity, the newest
    of their creation date and order dates, lies ``years`` before ``as_of``."""
    active = customers.select(F.col("cst_id").alias("gone"), F.col("cst_create_date").alias("day")).unionByName(
        sales.select(F.col("sls_cust_id").alias("gone"), F.col("sls_order_dt").alias("day")))
    last = active.groupBy("gone").agg(F.max("day").alias("last"))
    old = last.where(F.col("last") < F.add_months(F.lit(as_of.date()), -12 * years))
    return old.join(customers.select("cst_id"), F.col("gone") == F.col("cst_id"), "left_semi").select("gone")


def erased(gone: DataFrame, key: Column, columns: list[str]) -> Callable[[DataFrame], DataFrame]:
    """A change that empties ``columns`` of rows whose ``key`` is in ``gone``."""
    def change(rows: DataFrame) -> DataFrame:
        told = F.lit(False)
        for c in columns:
            told |= F.col(c).isNotNull()
        joined = rows.join(gone, key == F.col("gone"), "left")
        hit = F.col("gone").isNotNull()
        return joined.withColumn("changed", hit & told).withColumns({c: F.when(~hit, F.col(c)) for c in columns}).drop("gone")

    return change


def erase_expired(warehouse: Warehouse, as_of: dt.datetime, years: int = 5) -> int:
    """Erase the personal data of expired customers from every stored table and
    version. ERP rows that also belong to a customer who isn't expired stay.
    Returns how many versions of tables were written; 0 if nothing was left."""
    cleaned = warehouse.read("silver", "crm_cust_info")
    gone = stored(expired_customers(cleaned, warehouse.read("silver", "crm_sales_details"), as_of, years), "expired-customers")

    def numbers(rows: DataFrame, how: str) -> DataFrame:
        return rows.join(gone, F.col("cst_id") == F.col("gone"), how).select(norm_key("cst_key").alias("gone")).dropna()

    theirs = numbers(warehouse.read("bronze", "crm_cust_info"), "left_semi").unionByName(numbers(cleaned, "left_semi"))
    theirs = stored(theirs.distinct().join(numbers(cleaned, "left_anti"), "gone", "left_anti"), "expired-numbers")

    def from_line(rows: DataFrame) -> DataFrame:
        """Rejected lines may lack a readable id or number, so either will do."""
        first, second = (F.get(F.split("line", ","), k) for k in (0, 1))
        crm, erp = F.col("table_name") == "crm_cust_info", F.col("table_name") == "erp_cust_az12"
        rows = rows.withColumns({"id": F.when(crm, F.expr("try_cast(trim(split(line, ',')[0]) AS BIGINT)")),
                                 "number": norm_key(F.when(crm, second).when(erp, strip_prefix(first, "NAS")))})
        hit = F.col("by_id").isNotNull() | F.col("by_number").isNotNull()
        return (rows.join(gone.select(F.col("gone").alias("by_id")), F.col("id") == F.col("by_id"), "left")
                .join(theirs.select(F.col("gone").alias("by_number")), F.col("number") == F.col("by_number"), "left")
                .withColumn("changed", hit & F.col("line").isNotNull()).withColumn("line", F.when(~hit, F.col("line"))))

    written = warehouse.amend("bronze", "rejected_lines", from_line)
    for layer in ("bronze", "silver"):
        number = norm_key(strip_prefix("cid", "NAS") if layer == "bronze" else "cid")
        written += warehouse.amend(layer, "crm_cust_info", erased(gone, F.col("cst_id"), CRM_PERSONAL))
        written += warehouse.amend(layer, "erp_cust_az12", erased(theirs, number, ERP_PERSONAL))
    return written + warehouse.amend("gold", "dim_customers", erased(gone, F.col("customer_id"), STAR_PERSONAL))


def customers_with_expiry(warehouse: Warehouse, as_of: dt.datetime, years: int = 5) -> DataFrame:
    """The stored customer dimension, and whether each customer is expired."""
    gone = expired_customers(warehouse.read("silver", "crm_cust_info"), warehouse.read("silver", "crm_sales_details"), as_of, years)
    rows = warehouse.read("gold", "dim_customers").join(gone, F.col("customer_id") == F.col("gone"), "left")
    return rows.select("customer_key", *DIM_CUSTOMER_COLUMNS, F.col("gone").isNotNull().alias("expired"))


def _shown(c: str) -> str:
    return f"CASE WHEN NOT expired THEN {c} END AS {c}" if c in STAR_PERSONAL else c


#: What is left of the dimension after five years' expiry (DuckDB).
CUSTOMERS_WITH_EXPIRY_SQL = f"""WITH {gold_ctes()},
active AS (SELECT cst_id AS id, cst_create_date AS day FROM silver_customers UNION ALL SELECT sls_cust_id, sls_order_dt FROM silver_sales),
marked AS (SELECT d.*, coalesce(a.last < CAST(CAST({CLOCK_SQL} AS DATE) - INTERVAL 5 YEAR AS DATE), false) AS expired
           FROM dim_customers d LEFT JOIN (SELECT id, max(day) AS last FROM active GROUP BY id) a ON d.customer_id = a.id)
SELECT customer_key, {', '.join(map(_shown, DIM_CUSTOMER_COLUMNS))}, expired FROM marked
"""
