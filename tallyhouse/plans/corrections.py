"""Finding and mending what cleansing lets through: odd prices, missing order
headers, keys that miss their target by spelling, and late order lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import norm_key
from tallyhouse.operators.windows import count_strictly_below
from tallyhouse.plans.gold import gold_ctes
from tallyhouse.plans.quality import relationship_specs
from tallyhouse.plans.silver import SILVER_SALES_SQL, silver_sales

SALES_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"]


# --- Prices

def usual_prices(prices: DataFrame) -> DataFrame:
    """(product, usual_price): the exact median of each product's ``price``.

    Prices are counted first, and counts are added up in ranges of prices, so
    a product with most of the rows is spread over many tasks."""
    counts = prices.groupBy("product", "price").agg(F.count("*").alias("n"))
    ranked = count_strictly_below(counts, "price", "below", groups=["product"], weight="n")
    rows = counts.groupBy(F.col("product").alias("of")).agg(F.sum("n").alias("rows"))
    ranked = ranked.join(rows, F.col("product") == F.col("of"))

    def at(place: Column) -> Column:
        """The price at a place in the sorted rows, on the row of that price alone."""
        return F.sum(F.when((F.col("below") <= place) & (place < F.col("below") + F.col("n")), F.col("price")))

    low, high = F.floor((F.col("rows") - 1) / 2), F.floor(F.col("rows") / 2)
    return ranked.groupBy("product").agg(((at(low) + at(high)) / 2).cast("decimal(15,3)").alias("usual_price"))


def price_outliers(sales: DataFrame, factor: float = 3) -> DataFrame:
    """Order lines priced more than ``factor`` times above or below their
    product's usual price, to look for wrong money values."""
    rows = sales.where("sls_price IS NOT NULL AND sls_prd_key IS NOT NULL").withColumn("product", norm_key("sls_prd_key"))
    usual = usual_prices(rows.select("product", F.col("sls_price").alias("price"))).where("usual_price > 0")
    times, price = F.lit(Decimal(str(factor))), F.col("sls_price")
    odd = rows.join(usual, "product").where((price > times * F.col("usual_price")) | (price * times < F.col("usual_price")))
    return odd.select(F.col("sls_ord_num").alias("order_number"), F.col("product").alias("product_number"), F.col("sls_quantity").alias("quantity"),
                      price.alias("price"), "usual_price", F.col("sls_sales").alias("sales_amount"))


PRICE_OUTLIERS_SQL = f"""WITH lines AS (SELECT *, upper(rtrim(sls_prd_key, ' ')) AS product FROM ({SILVER_SALES_SQL})
               WHERE sls_price IS NOT NULL AND sls_prd_key IS NOT NULL),
usual AS (SELECT product, CAST(round(quantile_cont(CAST(sls_price AS DOUBLE), 0.5), 3) AS DECIMAL(15,3)) AS usual_price FROM lines GROUP BY product)
SELECT sls_ord_num AS order_number, product AS product_number, sls_quantity AS quantity, sls_price AS price, usual_price, sls_sales AS sales_amount
FROM lines JOIN usual USING (product) WHERE usual_price > 0 AND (sls_price > 3 * usual_price OR sls_price * 3 < usual_price)
"""


# --- Order headers

def restore_order_headers(sales: DataFrame) -> DataFrame:
    """Fill a line's missing order date or customer from the other lines of its
    order, where these agree on one. Only lines with a gap are joined; what
    their orders say is combined before it moves."""
    rows = sales.select(*SALES_COLUMNS)
    gap = F.col("sls_ord_num").isNotNull() & (F.col("sls_order_dt").isNull() | F.col("sls_cust_id").isNull())
    torn = rows.where(gap)
    orders = torn.select("sls_ord_num").distinct()

    def agreed(c: str) -> Column:
        return F.when(F.min(c) == F.max(c), F.min(c)).alias(f"agreed_{c}")

    said = rows.join(orders, "sls_ord_num", "left_semi").groupBy(F.col("sls_ord_num").alias("of")).agg(agreed("sls_order_dt"), agreed("sls_cust_id"))
    joined = torn.join(said, F.col("sls_ord_num") == F.col("of"), "left")
    filled = {c: F.coalesce(c, f"agreed_{c}").alias(c) for c in ("sls_order_dt", "sls_cust_id")}
    restored = [(F.col(c).isNull() & F.col(f"agreed_{c}").isNotNull()).alias(name)
                for c, name in (("sls_order_dt", "date_restored"), ("sls_cust_id", "customer_restored"))]
    mended = joined.select(*[filled.get(c, F.col(c)) for c in SALES_COLUMNS], *restored)
    return mended.unionByName(rows.where(~gap).withColumns({"date_restored": F.lit(False), "customer_restored": F.lit(False)}))


_SAID = ", ".join(f"CASE WHEN count(DISTINCT {c}) = 1 THEN min({c}) END AS agreed_{c}" for c in ("sls_order_dt", "sls_cust_id"))
RESTORE_ORDER_HEADERS_SQL = f"""WITH lines AS ({SILVER_SALES_SQL}),
said AS (SELECT sls_ord_num, {_SAID} FROM lines GROUP BY sls_ord_num)
SELECT l.sls_ord_num, sls_prd_key, coalesce(sls_cust_id, agreed_sls_cust_id) AS sls_cust_id, coalesce(sls_order_dt, agreed_sls_order_dt) AS sls_order_dt,
       sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price,
       sls_order_dt IS NULL AND agreed_sls_order_dt IS NOT NULL AS date_restored,
       sls_cust_id IS NULL AND agreed_sls_cust_id IS NOT NULL AS customer_restored
FROM lines l LEFT JOIN said s ON l.sls_ord_num = s.sls_ord_num
"""


# --- Keys without a match

def bare(key: Column) -> Column:
    """A key without separators, white space and the ERP's prefix."""
    return F.regexp_replace(F.regexp_replace(key, "[ \u00a0\t\r\n_-]", ""), "^(NAS)+", "")


def relink_orphans(silver: dict[str, DataFrame], gold: dict[str, DataFrame]) -> DataFrame:
    """For text keys that find no match, how many existing keys differ from
    them by spelling alone, and that key if there is just one."""
    out = None
    for name, left, left_key, right, right_key in relationship_specs(silver, gold):
        if name == "sale_customer":
            continue  # ids are numbers, which have no other spelling
        keys = right.select(right_key.alias("key")).dropna().distinct()
        failed = left.groupBy(left_key.alias("failed_key")).agg(F.count("*").alias("rows")).where("failed_key IS NOT NULL")
        failed = failed.join(keys, F.col("failed_key") == F.col("key"), "left_anti")
        meant = keys.groupBy(bare(F.col("key")).alias("bare")).agg(F.count("*").alias("candidates"), F.min("key").alias("first")).where("bare <> ''")
        found = failed.join(meant, bare(F.col("failed_key")) == F.col("bare")).select(
            F.lit(name).alias("relationship"), "failed_key", "rows", "candidates", F.when(F.col("candidates") == 1, F.col("first")).alias("proposed_key"))
        out = found if out is None else out.unionByName(found)
    return out


_TEXT_KEYS = [("customer_demographics", "silver_customers", "cst_key", "silver_demographics", "cid"), ("customer_location", "silver_customers", "cst_key", "silver_locations", "cid"),
              ("product_category", "silver_products WHERE prd_end_dt IS NULL", "cat_id", "silver_categories", "id"),
              ("sale_product", "silver_sales", "sls_prd_key", "dim_products", "product_number")]
_BARE = "regexp_replace(regexp_replace({}, '[ \u00a0\t\r\n_-]', '', 'g'), '^(NAS)+', '')"
RELINK_ORPHANS_SQL = f"WITH {gold_ctes()}" + " UNION ALL ".join(f"""
SELECT '{name}' AS relationship, failed_key, rows, count(*) AS candidates, CASE WHEN count(*) = 1 THEN min(key) END AS proposed_key
FROM (SELECT upper(rtrim({lk}, ' ')) AS failed_key, count(*) AS rows FROM {left} GROUP BY 1) f
JOIN (SELECT DISTINCT upper(rtrim({rk}, ' ')) AS key FROM {right}) k ON {_BARE.format('failed_key')} = {_BARE.format('key')}
WHERE {_BARE.format('key')} <> '' AND failed_key NOT IN (SELECT upper(rtrim({rk}, ' ')) FROM {right} WHERE {rk} IS NOT NULL)
GROUP BY failed_key, rows""" for name, left, lk, right, rk in _TEXT_KEYS)


def orphan_rows(silver: dict[str, DataFrame], gold: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per relationship the whole left rows without a match, with ``failed_key`` as the row holds it."""
    keys = {"customer_demographics": "cst_key", "customer_location": "cst_key", "product_category": "cat_id", "sale_product": "sls_prd_key",
            "sale_customer": "sls_cust_id"}
    return {name: left.withColumn("failed_key", F.col(keys[name]).cast("string")).join(
                right.select(right_key.alias("found_key")).distinct(), left_key == F.col("found_key"), "left_anti")
            for name, left, left_key, right, right_key in relationship_specs(silver, gold)}


def store_orphans(spark: SparkSession, orphans: dict[str, DataFrame], database: str) -> DataFrame:
    """Replace the tables ``<database>.orphans_<relationship>`` and list their
    rows: relationship, record and failed key."""
    records = {"customer_demographics": "cst_id", "customer_location": "cst_id", "product_category": "prd_id"}
    out = None
    for name, rows in orphans.items():
        rows.write.mode("overwrite").saveAsTable(f"{database}.orphans_{name}")
        listed = spark.table(f"{database}.orphans_{name}").select(
            F.lit(name).alias("relationship"), F.col(records.get(name, "sls_ord_num")).cast("string").alias("record_id"), "failed_key")
        out = listed if out is None else out.unionByName(listed)
    return out


ORPHAN_SALES_DETAIL_SQL = f"WITH {gold_ctes()}" + " UNION ALL ".join(f"""
SELECT '{name}' AS relationship, CAST({record} AS VARCHAR) AS record_id, {lk} AS failed_key FROM (SELECT * FROM {left})
WHERE {lk} IS NULL OR upper(rtrim({lk}, ' ')) NOT IN (SELECT upper(rtrim({rk}, ' ')) FROM {right} WHERE {rk} IS NOT NULL)"""
    for (name, left, lk, right, rk), record in zip(_TEXT_KEYS, ("cst_id", "cst_id", "prd_id", "sls_ord_num"))) + """
UNION ALL SELECT 'sale_customer', sls_ord_num, CAST(sls_cust_id AS VARCHAR) FROM silver_sales
WHERE sls_cust_id IS NULL OR sls_cust_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)"""


# --- Late lines

def late_line_report(raw_lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """How many order lines, cleaned, came after lines of later order dates, by
    ``delivered_on`` and days late. The window runs over one row a delivery."""
    lines = silver_sales(raw_lines, as_of, keep=("delivered_on",))
    days = lines.groupBy(F.col("delivered_on").alias("day")).agg(F.max("sls_order_dt").alias("newest"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("day", F.max("newest").over(earlier).alias("high"))
    late = lines.join(F.broadcast(days), F.col("delivered_on") == F.col("day")).where(F.col("sls_order_dt") < F.col("high"))
    return late.groupBy("delivered_on", F.datediff("high", "sls_order_dt").alias("days_late"), F.col("sls_order_dt").alias("order_date")).agg(
        F.count("*").alias("lines"), F.sum("sls_sales").cast("decimal(22,2)").alias("sales_amount"))


_DELIVERED = SILVER_SALES_SQL.replace("SELECT sls_ord_num", "SELECT delivered_on, sls_ord_num").replace("crm_sales_details", "crm_sales_deliveries")
LATE_LINE_REPORT_SQL = f"""WITH lines AS ({_DELIVERED}),
days AS (SELECT delivered_on, max(max(sls_order_dt)) OVER (ORDER BY delivered_on ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
         FROM lines GROUP BY delivered_on)
SELECT delivered_on, CAST(high - sls_order_dt AS INTEGER) AS days_late, sls_order_dt AS order_date, count(*) AS lines,
       CAST(sum(sls_sales) AS DECIMAL(22,2)) AS sales_amount
FROM lines JOIN days USING (delivered_on) WHERE sls_order_dt < high GROUP BY ALL
"""
