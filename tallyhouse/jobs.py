"""Ready-to-run jobs over a folder of raw tables stored as Parquet.

Each job takes a Spark session and the folder holding the six raw tables
(``crm_cust_info.parquet`` ... ``erp_px_cat_g1v2.parquet``), builds the cleaned
and gold layers it needs as lazy DataFrames, and returns its result without
collecting it. The run clock is the session setting ``tallyhouse.as_of`` when
set, otherwise the current time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans import corrections as C
from tallyhouse.plans import erasure as ER
from tallyhouse.plans import gold as G
from tallyhouse.plans import identity as ID
from tallyhouse.plans import learning as ML
from tallyhouse.plans import lines as LN
from tallyhouse.plans import loads as L
from tallyhouse.plans import quality as Q
from tallyhouse.plans import refresh as RF
from tallyhouse.plans import reports as R
from tallyhouse.plans import silver as S
from tallyhouse.plans import views as V
from tallyhouse.schemas import GOLD_TABLES, RAW_TABLES, read_raw
from tallyhouse.session import resolve_as_of, stored, times_dropped
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.warehouse import Warehouse


def raw_tables(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The six raw tables under ``raw_dir``, conformed to their schemas."""
    return {t.name: read_raw(spark, raw_dir, t.name) for t in RAW_TABLES}


def silver_tables(spark: SparkSession, raw_dir: str, as_of=None) -> dict[str, DataFrame]:
    """The six cleaned tables built from the raw tables under ``raw_dir``."""
    return S.build_silver(raw_tables(spark, raw_dir), resolve_as_of(spark, as_of))


# Gold tables stored in this process, per session, raw folder, clock and state of the raw files.
_GOLD: dict[tuple, dict[str, DataFrame]] = {}


def _raw_state(spark: SparkSession, raw_dir: str) -> tuple:
    """Size and time of the raw tables' files: changes when a table is replaced or added to."""
    hadoop, state = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, []
    for table in RAW_TABLES:
        path = hadoop(f"{raw_dir.rstrip('/')}/{table.name}.parquet")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        state.append((files.getFileStatus(path).getModificationTime(), files.getContentSummary(path).getLength()))
    return tuple(state)


def dimensions(spark: SparkSession, raw_dir: str, as_of=None) -> dict[str, DataFrame]:
    """The star schema over ``raw_dir`` with both dimensions stored and the
    fact not yet built. They are reused until the clock or a raw file changes."""
    clock = resolve_as_of(spark, as_of)
    key = (spark.sparkContext.applicationId, raw_dir.rstrip("/"), clock, _raw_state(spark, raw_dir), times_dropped())
    if key not in _GOLD:
        _GOLD[key] = G.build_gold(silver_tables(spark, raw_dir, clock), lambda name, df: stored(df, name))
    return _GOLD[key]


def gold_tables(spark: SparkSession, raw_dir: str, as_of=None) -> dict[str, DataFrame]:
    """The star schema over ``raw_dir``, each table stored as Parquet on first
    use, so later jobs read only the columns they need."""
    star = dimensions(spark, raw_dir, as_of)
    if "stored" not in star:
        star["fact_sales"], star["stored"] = stored(star["fact_sales"], "fact_sales"), True
    return {name: star[name] for name in GOLD_TABLES}


def forget() -> None:
    """Drop the reused gold tables, so the next job rebuilds them."""
    _GOLD.clear()


def _silver_one(spark, raw_dir, name, as_of=None) -> DataFrame:
    return S.BUILDERS[name](read_raw(spark, raw_dir, name), resolve_as_of(spark, as_of))


# --- Cleaned tables

def silver_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned customers: newest version per id, trimmed names, decoded codes."""
    return _silver_one(spark, raw_dir, "crm_cust_info")


def silver_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned product versions with derived end dates, split keys, repaired cost and line."""
    return _silver_one(spark, raw_dir, "crm_prd_info")


def silver_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned order lines: real dates and reconciled amount and unit price."""
    return _silver_one(spark, raw_dir, "crm_sales_details")


def silver_demographics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned ERP demographics: prefix-free ids, plausible birth dates, decoded gender."""
    return _silver_one(spark, raw_dir, "erp_cust_az12")


def silver_locations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned ERP locations: dash-free ids and normalised countries."""
    return _silver_one(spark, raw_dir, "erp_loc_a101")


def silver_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    """ERP categories copied unchanged with the load date."""
    return _silver_one(spark, raw_dir, "erp_px_cat_g1v2")


# --- Star schema

def dim_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer dimension with ERP birth date, gender and country and a dense key."""
    return dimensions(spark, raw_dir)["dim_customers"]


def dim_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product dimension of current versions with category and a dense key."""
    return dimensions(spark, raw_dir)["dim_products"]


def dim_products_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every product version with validity period, current flag and category."""
    s = silver_tables(spark, raw_dir)
    return G.dim_products_history(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def fact_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales fact: cleaned lines keyed by current product and customer."""
    return gold_tables(spark, raw_dir)["fact_sales"]


# --- Reports

def _g(spark, raw_dir):
    return gold_tables(spark, raw_dir)


def _read_once(spark, raw_dir):
    """The star schema for a report that goes through the order lines once.
    Unless the fact is already stored, only the columns of the report are looked
    up and shuffled, and nothing is written."""
    return dimensions(spark, raw_dir)


def sales_by_country_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales, quantity, orders and lines per customer country and product category."""
    g = _read_once(spark, raw_dir)
    return R.sales_by_country_category(g["fact_sales"], g["dim_customers"], g["dim_products"])


def sales_rollup_country_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Country and category sales with country subtotals and a grand total."""
    g = _read_once(spark, raw_dir)
    return R.sales_rollup_country_category(g["fact_sales"], g["dim_customers"], g["dim_products"])


def customer_behavior(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per customer: orders, products, quantity, sales, first/last order, recency, order value."""
    g = _g(spark, raw_dir)
    return R.customer_behavior(g["fact_sales"], g["dim_customers"], resolve_as_of(spark))


def product_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per product: orders, customers, quantity, sales, margin and rank in its category."""
    g = _g(spark, raw_dir)
    return R.product_performance(g["fact_sales"], g["dim_products"])


def sales_trends(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per order month: totals, running sales and change from the previous month."""
    return R.sales_trends(_g(spark, raw_dir)["fact_sales"])


def customer_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers and spend per VIP / Regular / New segment."""
    return R.customer_segments(_g(spark, raw_dir)["fact_sales"])


def rfm_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 per customer."""
    return R.rfm_scores(_g(spark, raw_dir)["fact_sales"], resolve_as_of(spark))


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers of each first-order month still ordering in later months."""
    return R.cohort_retention(_g(spark, raw_dir)["fact_sales"])


def top_customers_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten best customers by sales in each country, ties kept."""
    g = _read_once(spark, raw_dir)
    return R.top_customers_by_country(g["fact_sales"], g["dim_customers"])


def top_products_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The five best products by quantity in each category, ties kept."""
    g = _read_once(spark, raw_dir)
    return R.top_products_by_category(g["fact_sales"], g["dim_products"])


def category_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each category's sales and share of all sales."""
    g = _read_once(spark, raw_dir)
    return R.category_share(g["fact_sales"], g["dim_products"])


def yoy_product_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per product and year: sales, average year and change from the previous year."""
    return R.yoy_product_sales(_g(spark, raw_dir)["fact_sales"])


def shipping_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per order month: shipped lines, days to ship, late and early shipments."""
    return R.shipping_performance(_read_once(spark, raw_dir)["fact_sales"])


def repeat_purchase_interval(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per repeat customer: order days and average and longest gap."""
    return R.repeat_purchase_interval(_g(spark, raw_dir)["fact_sales"])


def new_vs_returning_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per order month: first-time against returning customers and their sales."""
    return R.new_vs_returning_customers(_read_once(spark, raw_dir)["fact_sales"])


def sales_pivot_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per category, one sales column per order year."""
    g = _read_once(spark, raw_dir)
    return R.sales_pivot_by_year(g["fact_sales"], g["dim_products"])


def demographic_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers, buyers and sales by age band and gender."""
    g = _g(spark, raw_dir)
    return R.demographic_sales(g["fact_sales"], g["dim_customers"], resolve_as_of(spark))


def yoy_category_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per category and order year: sales and change from the previous year."""
    g = _g(spark, raw_dir)
    return R.yoy_category_sales(g["fact_sales"], g["dim_products"])


def margin_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per category and year: sales, cost at current cost, margin and margin share."""
    g = _g(spark, raw_dir)
    return R.margin_by_category(g["fact_sales"], g["dim_products"])


def product_line_trends(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per product line and year: sales, quantity, customers and lines."""
    g = _g(spark, raw_dir)
    return R.product_line_trends(g["fact_sales"], g["dim_products"])


def dormant_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers without an order in the last year before the run date."""
    g = _g(spark, raw_dir)
    return R.dormant_customers(g["fact_sales"], g["dim_customers"], resolve_as_of(spark))


def customer_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    """New customers per creation month with the running total."""
    return R.customer_growth(dim_customers(spark, raw_dir))


def category_moving_average(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly sales per category with a three-month moving average."""
    g = _g(spark, raw_dir)
    return R.category_moving_average(g["fact_sales"], g["dim_products"])


def order_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per order: lines, products, customers, quantity, value and dates."""
    return R.order_summary(_g(spark, raw_dir)["fact_sales"])


# --- Data quality

def check_key_uniqueness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, NULL keys and repeated keys for the seven keys the star relies on."""
    return Q.check_key_uniqueness(silver_tables(spark, raw_dir), gold_tables(spark, raw_dir))


def check_relationships(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Counts per relationship; the unmatched rows themselves are stored in a
    fresh store under the checkpoint folder."""
    s, g = silver_tables(spark, raw_dir), gold_tables(spark, raw_dir)
    Q.store_unmatched(TableStore(spark, _fresh_root(spark, "relationships")), s, g, L.new_run_id())
    return Q.check_relationships(s, g)


def check_cleansing_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows breaking each cleansing rule in the raw and in the cleaned tables."""
    as_of = resolve_as_of(spark)
    raw = raw_tables(spark, raw_dir)
    return Q.check_cleansing_rules(raw, S.build_silver(raw, as_of), as_of)


def profile_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, NULLs, distinct values, extremes and longest text of every raw column."""
    return Q.profile_columns(raw_tables(spark, raw_dir))


def reconcile_layer_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row counts across layers and the sales total between cleaned lines and fact."""
    raw = raw_tables(spark, raw_dir)
    s = S.build_silver(raw, resolve_as_of(spark))
    return Q.reconcile_layer_totals(raw, s, gold_tables(spark, raw_dir))


def sales_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quarantined fact rows, read back from the table they were written to
    next to the clean rows."""
    store = TableStore(spark, _fresh_root(spark, "quarantine"))
    Q.store_quarantine(store, fact_sales(spark, raw_dir), L.new_run_id())
    return store.read("quality", "sales_quarantined")


def country_value_map(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw country value, what it becomes, its rows and customers."""
    return Q.country_value_map(read_raw(spark, raw_dir, "erp_loc_a101"))


def gender_resolution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """CRM gender against ERP gender and the resolved gender, counted."""
    return Q.gender_resolution(silver_tables(spark, raw_dir))


# --- Loads over the given raw tables

def _fresh_root(spark: SparkSession, name: str) -> str:
    from tallyhouse.session import scratch_path
    return scratch_path(spark, name)


def load_silver(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage the raw tables in a fresh store, run the cleaned load and report
    rows per table in load order."""
    store = TableStore(spark, _fresh_root(spark, "load-silver"))
    L.load_raw_frames(store, raw_tables(spark, raw_dir))
    res = L.load_silver(spark, store, resolve_as_of(spark))
    return spark.createDataFrame(
        [(r.table_name, r.source_system, r.rows, r.status) for r in res],
        "table_name string, source_system string, rows_loaded bigint, status string")


def load_gold(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw tables through the cleaned load into a committed, published star."""
    store = TableStore(spark, _fresh_root(spark, "load-gold"))
    L.load_raw_frames(store, raw_tables(spark, raw_dir))
    L.load_silver(spark, store, resolve_as_of(spark))
    res = L.load_gold(spark, store)
    return spark.createDataFrame([(r.table_name, r.rows) for r in res],
                                 "table_name string, rows bigint")


def full_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run the cleaned load twice on the same raw tables and compare the runs."""
    return L.full_refresh(spark, raw_tables(spark, raw_dir), _fresh_root(spark, "full-refresh"),
                          resolve_as_of(spark))


def typed_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Declare the tables of all layers, store the raw rows that keep to the
    declared widths and the others as rejects, and report how many values in
    each width-limited column exceed its width."""
    root, raw = _fresh_root(spark, "declared"), raw_tables(spark, raw_dir)
    L.declare_tables(spark, root)
    L.load_raw_frames(TableStore(spark, root), raw, hold_widths=True)
    return L.width_report(raw)


# --- The stored warehouse

def _new_warehouse(spark: SparkSession) -> Warehouse:
    """A warehouse of its own for one job, with empty raw and cleaned tables."""
    warehouse = Warehouse(spark, _fresh_root(spark, "warehouse"), f"w{uuid.uuid4().hex[:12]}")
    V.declare_layers(warehouse)
    return warehouse


def lasting_gold_views(spark: SparkSession, raw_dir: str, first_before: int = 20200101) -> DataFrame:
    """Publish the star schema as views over cleaned tables that hold the order
    lines dated before ``first_before``, load the cleaned tables again from all
    rows, and compare what another session reads from the views each time."""
    as_of, raw = resolve_as_of(spark), raw_tables(spark, raw_dir)
    warehouse = _new_warehouse(spark)
    early = raw | {"crm_sales_details": raw["crm_sales_details"].where(F.col("sls_order_dt") < first_before)}

    def seen() -> list[tuple]:
        later = spark.newSession()  # defines nothing itself
        gold = warehouse.database("gold")
        amounts = {"fact_sales": "CAST(sum(sales_amount) AS DECIMAL(22,2))"}
        return [later.sql(f"SELECT count(*), {amounts.get(view, 'CAST(NULL AS DECIMAL(22,2))')} FROM {gold}.{view}").first() for view in GOLD_TABLES]

    V.load_cleaned(warehouse, early, as_of)
    V.define_star(warehouse)
    first = seen()
    V.load_cleaned(warehouse, raw, as_of)
    rows = [(view, a[0], b[0], a[1], b[1]) for view, a, b in zip(GOLD_TABLES, first, seen())]
    return spark.createDataFrame(rows, "view_name string, rows_first bigint, rows_now bigint, sales_first decimal(22,2), sales_now decimal(22,2)")


def retain_table_versions(spark: SparkSession, raw_dir: str, keep: int = 3, runs: int = 5) -> DataFrame:
    """Load the cleaned tables on ``runs`` days in a row, the last one today,
    keeping ``keep`` versions of each, and list what is left."""
    as_of, raw = resolve_as_of(spark), raw_tables(spark, raw_dir)
    warehouse = _new_warehouse(spark)
    for ago in reversed(range(runs)):
        V.load_cleaned(warehouse, raw, as_of - dt.timedelta(days=ago), keep)
    return V.remaining_versions(warehouse)


def data_catalog(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load all layers of a warehouse and list their columns, as another session finds them."""
    as_of, raw = resolve_as_of(spark), raw_tables(spark, raw_dir)
    warehouse = _new_warehouse(spark)
    V.load(warehouse, "bronze", raw, as_of)
    V.load_cleaned(warehouse, raw, as_of)
    V.define_star(warehouse)
    return V.data_catalog(spark.newSession(), warehouse.name)


def incremental_refresh(spark: SparkSession, raw_dir: str, first_before: str = "2018-01-01", split: str = "2024-01-01") -> DataFrame:
    """Build a warehouse from the customers and products known before
    ``first_before`` and all past order lines, then bring it up to date from
    four deliveries: the other customers, the other products, and the lines
    delivered before and from ``split`` on. Returns the fact."""
    as_of, raw = resolve_as_of(spark), raw_tables(spark, raw_dir)
    customers, products = raw["crm_cust_info"], raw["crm_prd_info"]
    early_customers = F.coalesce(F.col("cst_create_date") < first_before, F.lit(False))
    early_products = F.coalesce(F.col("prd_start_dt") < first_before, F.lit(False))
    lines = spark.read.parquet(f"{raw_dir.rstrip('/')}/crm_sales_deliveries.parquet")
    warehouse = Warehouse(spark, _fresh_root(spark, "warehouse"), f"w{uuid.uuid4().hex[:12]}")
    RF.prepare(warehouse)
    RF.apply_delivery(warehouse, "first build", as_of, customers.where(early_customers), products.where(early_products),
                      raw["crm_sales_details"], {name: raw[name] for name in RF.ERP})
    RF.apply_delivery(warehouse, "customers", as_of, customers=customers.where(~early_customers))
    RF.apply_delivery(warehouse, "products", as_of, products=products.where(~early_products))
    RF.apply_delivery(warehouse, f"lines before {split}", as_of, lines=lines.where(F.col("delivered_on") < split))
    RF.apply_delivery(warehouse, f"lines from {split}", as_of, lines=lines.where(F.col("delivered_on") >= split))
    return RF.identified_facts(warehouse)


def expire_customer_data(spark: SparkSession, raw_dir: str, years: int = 5) -> DataFrame:
    """Load a warehouse twice, so that it holds older versions, erase the
    personal data of customers inactive for ``years``, and return the customer
    dimension that is left."""
    as_of, raw = resolve_as_of(spark), raw_tables(spark, raw_dir)
    warehouse = _new_warehouse(spark)
    V.declare_star(warehouse)
    ER.declare_rejects(warehouse)
    silver = S.build_silver(raw, as_of)
    gold = gold_tables(spark, raw_dir, as_of)  # stored, so that the second load doesn't join all order lines again
    for _ in range(2):
        V.load(warehouse, "bronze", raw, as_of)
        V.load(warehouse, "silver", silver, as_of)
        V.load(warehouse, "gold", gold, as_of)
    ER.erase_expired(warehouse, as_of, years)
    return ER.customers_with_expiry(warehouse, as_of, years)


# --- Corrections

def price_outliers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order lines priced over three times above or below their product's median price."""
    return C.price_outliers(silver_sales(spark, raw_dir))


def restore_order_headers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned order lines with missing dates and customers filled from their orders."""
    return C.restore_order_headers(silver_sales(spark, raw_dir))


def relink_orphans(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For keys without a match, the existing key that they were meant to be."""
    return C.relink_orphans(silver_tables(spark, raw_dir), dimensions(spark, raw_dir))


def orphan_sales_detail(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The rows behind each relationship check, stored in a table for each relationship."""
    database = f"quality_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{_fresh_root(spark, 'quality')}'")
    return C.store_orphans(spark, C.orphan_rows(silver_tables(spark, raw_dir), dimensions(spark, raw_dir)), database)


def late_line_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Late order lines by delivery and days late."""
    return C.late_line_report(spark.read.parquet(f"{raw_dir.rstrip('/')}/crm_sales_deliveries.parquet"), resolve_as_of(spark))


# --- Line-level, approximate, identity and learned jobs

def dedupe_resent_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per distinct raw order line with its number of copies."""
    return LN.dedupe_resent_sales(read_raw(spark, raw_dir, "crm_sales_details"))


def sales_at_product_version(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each cleaned line with the product version valid on its order date."""
    s = silver_tables(spark, raw_dir)
    return LN.sales_at_product_version(s["crm_sales_details"], s["crm_prd_info"])


def approx_distinct_customers_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate distinct ordering customers per month, exact line counts."""
    return LN.approx_distinct_customers_by_month(silver_sales(spark, raw_dir))


def approx_order_value_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line sales per category."""
    g = _g(spark, raw_dir)
    return LN.approx_order_value_quantiles(g["fact_sales"], g["dim_products"])


def approx_top_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products holding at least one percent of all order lines."""
    return LN.approx_top_products(silver_sales(spark, raw_dir))


def customer_identity_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer records linked by shared ids or customer numbers, clustered."""
    return ID.customer_identity_clusters(read_raw(spark, raw_dir, "crm_cust_info"))


def sales_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly sales forecast per category for the next twelve months."""
    g = _g(spark, raw_dir)
    return ML.sales_forecast(ML.monthly_category_sales(g["fact_sales"], g["dim_products"]))


def repurchase_probability(spark: SparkSession, raw_dir: str, cutoff: str = "2024-01-01") -> DataFrame:
    """Each customer's chance of ordering within the year from ``cutoff`` on."""
    return ML.repurchase_probability(fact_sales(spark, raw_dir), dt.date.fromisoformat(cutoff))


def customer_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers grouped by k-means on recency, frequency, spend and demographics."""
    g = _g(spark, raw_dir)
    return ML.customer_clusters(
        ML.customer_features(g["fact_sales"], g["dim_customers"], resolve_as_of(spark)))
