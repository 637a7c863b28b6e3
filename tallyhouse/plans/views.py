"""The star schema as lasting SQL views, the catalog of all columns, and loads
of the cleaned layer in versions, on the stored warehouse."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.meanings import MEANINGS
from tallyhouse.plans import gold as G
from tallyhouse.plans import silver as S
from tallyhouse.schemas import GOLD_TABLES, LAYERS, RAW_TABLES
from tallyhouse.sources.warehouse import Warehouse

#: Ranges of ids that the views number one by one, so that no task sorts a whole dimension.
STRETCHES = 10_000

CUSTOMERS_VIEW = """
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name, c.cst_lastname AS last_name,
       CASE WHEN lower(c.cst_gndr) <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
       l.cntry AS country, c.cst_marital_status AS marital_status, d.bdate AS birthdate, c.cst_create_date AS create_date
FROM {silver}.crm_cust_info c
LEFT JOIN {silver}.erp_cust_az12 d ON upper(rtrim(c.cst_key)) = upper(rtrim(d.cid))
LEFT JOIN {silver}.erp_loc_a101 l ON upper(rtrim(c.cst_key)) = upper(rtrim(l.cid))
"""
PRODUCTS_VIEW = """
SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id, c.cat AS category,
       c.subcat AS subcategory, c.maintenance, p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
FROM {silver}.crm_prd_info p
LEFT JOIN {silver}.erp_px_cat_g1v2 c ON upper(rtrim(p.cat_id)) = upper(rtrim(c.id))
WHERE p.prd_end_dt IS NULL
"""
FACT_VIEW = """
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date,
       s.sls_due_dt AS due_date, s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
FROM {silver}.crm_sales_details s
LEFT JOIN {gold}.dim_products p ON upper(rtrim(s.sls_prd_key)) = upper(rtrim(p.product_number))
LEFT JOIN {gold}.dim_customers c ON s.sls_cust_id = c.customer_id
"""


def numbered(rows: str, key: str, columns: list[str], ids: str) -> str:
    """SQL that numbers ``rows`` from 1 in the order of ``columns``, NULLs first.

    The first column is an id; ``ids`` selects its smallest and largest value.
    Rows are numbered within ranges of ids, after the number of rows in lower
    ranges, so that only the list of ranges passes through one task."""
    listed = (f"SELECT *, width_bucket({columns[0]}, (SELECT min(id) FROM ({ids})), (SELECT max(id) + 1 FROM ({ids})), {STRETCHES}) AS stretch "
              f"FROM ({rows})")
    lower = "sum(count(*)) OVER (ORDER BY stretch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in columns)
    return (f"SELECT coalesce(lower, 0) + row_number() OVER (PARTITION BY stretch ORDER BY {order}) AS {key}, {', '.join(columns)} "
            f"FROM ({listed}) JOIN (SELECT stretch AS at, {lower} AS lower FROM ({listed}) GROUP BY stretch) ON stretch <=> at")


def declare_layers(warehouse: Warehouse, layers: tuple[str, ...] = ("bronze", "silver")) -> None:
    """Create the raw and cleaned tables, empty, with their columns, types and meanings."""
    raw = {t.name: warehouse.spark.createDataFrame([], t.struct) for t in RAW_TABLES}
    built = {"bronze": raw, "silver": S.build_silver(raw, dt.datetime(2000, 1, 1))}
    for layer in layers:
        for table, rows in built[layer].items():
            warehouse.declare(layer, table, rows.schema, MEANINGS[layer])


def declare_star(warehouse: Warehouse) -> None:
    """Create the star schema as stored tables, for those who load it instead of viewing it."""
    raw = {t.name: warehouse.spark.createDataFrame([], t.struct) for t in RAW_TABLES}
    for table, rows in G.build_gold(S.build_silver(raw, dt.datetime(2000, 1, 1))).items():
        warehouse.declare("gold", table, rows.schema, MEANINGS["gold"])


def define_star(warehouse: Warehouse) -> None:
    """Define the star schema as views over the cleaned tables. They always show
    these as last loaded, and last as long as the catalog."""
    names = {layer: warehouse.database(layer) for layer in LAYERS}
    silver = names["silver"]
    queries = {
        "dim_customers": numbered(CUSTOMERS_VIEW.format(**names), "customer_key", G.DIM_CUSTOMER_COLUMNS,
                                  f"SELECT cst_id AS id FROM {silver}.crm_cust_info"),
        "dim_products": numbered(PRODUCTS_VIEW.format(**names), "product_key", G.DIM_PRODUCT_COLUMNS,
                                 f"SELECT prd_id AS id FROM {silver}.crm_prd_info"),
        "fact_sales": FACT_VIEW.format(**names),
    }
    columns = {"dim_customers": ["customer_key", *G.DIM_CUSTOMER_COLUMNS], "dim_products": ["product_key", *G.DIM_PRODUCT_COLUMNS],
               "fact_sales": G.FACT_COLUMNS}
    for view, query in queries.items():
        warehouse.define_view("gold", view, columns[view], MEANINGS["gold"], f"{view} over the cleaned tables as last loaded", query)


def load(warehouse: Warehouse, layer: str, tables: dict[str, DataFrame], as_of: dt.datetime, label: str = "load") -> None:
    """Replace tables of a layer, all at once."""
    run = warehouse.begin(label, as_of)
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:  # the tables are independent of each other
        list(pool.map(lambda name: run.write(layer, name, tables[name]), tables))
    run.publish()


def load_cleaned(warehouse: Warehouse, raw: dict[str, DataFrame], as_of: dt.datetime, keep: int | None = None) -> None:
    """Replace the six cleaned tables by those built from ``raw``. With
    ``keep``, only so many versions of each table stay."""
    load(warehouse, "silver", S.build_silver(raw, as_of), as_of, "cleaned load")
    if keep is not None:
        warehouse.keep_versions(keep)


def remaining_versions(warehouse: Warehouse) -> DataFrame:
    """The stored versions of each cleaned table: age (0 for the current one), load date and rows."""
    def one(name: str) -> DataFrame:
        return warehouse.versions("silver", name).groupBy("age").agg(
            F.max("dwh_create_date").alias("load_date"), F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "age", "load_date", "rows")

    first, *others = [one(t.name) for t in RAW_TABLES]
    for other in others:
        first = first.unionByName(other)
    return first


def data_catalog(spark: SparkSession, name: str = "warehouse") -> DataFrame:
    """Every column of every layer of the warehouse ``name`` as the catalog has
    it: position, type and meaning, and the rows of its table or view."""
    rows = []
    for layer in LAYERS:
        tables = [t.name for t in RAW_TABLES] if layer != "gold" else GOLD_TABLES
        for table in tables:
            count = spark.table(f"{name}_{layer}.{table}").count()
            rows += [(layer, table, position, c.name, c.dataType.simpleString(), count, c.metadata.get("comment"))
                     for position, c in enumerate(spark.table(f"{name}_{layer}.{table}").schema, 1)]
    return spark.createDataFrame(rows, "layer string, table_name string, position int, column_name string, data_type string, "
                                       "rows bigint, description string")
