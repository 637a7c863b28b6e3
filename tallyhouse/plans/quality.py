"""Data-quality checks across the raw, cleaned and gold layers.

Checks report counts, never fix data. Each one reads every table it checks
once and aggregates with map-side partial aggregation; key checks reduce the
right-hand side of a relationship to (key, count) before joining, so a
repeated key can never multiply the left side.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.dates import bound_date, yyyymmdd_to_date
from tallyhouse.functions.text import decode, norm_key, remove_chars, trim_spaces
from tallyhouse.plans.gold import customers_enriched, gold_ctes, resolved_gender
from tallyhouse.plans.silver import CLOCK_SQL, COUNTRY, ERP_UNKNOWN, silver_ctes
from tallyhouse.schemas import RAW_TABLES


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


# --- Keys

def key_profile(df: DataFrame, key: Column, name: str) -> DataFrame:
    """One row: rows, NULL keys, repeated non-NULL keys and the rows carrying
    them. Keys are first counted per value (partial aggregation), then the
    per-value counts are summarised."""
    per_key = df.groupBy(key.alias("k")).agg(F.count(F.lit(1)).alias("n"))
    repeated = F.col("k").isNotNull() & (F.col("n") > 1)
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("null_keys"),
        F.count_if(repeated).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(repeated, F.col("n"))), F.lit(0)).cast("bigint")
        .alias("rows_with_repeated_keys"),
    ).select(F.lit(name).alias("key_name"), "*")


def check_key_uniqueness(silver: dict[str, DataFrame], gold: dict[str, DataFrame]) -> DataFrame:
    """Seven keys the star relies on; a clean key has zeros in the last three
    columns. String keys are compared as the joins compare them."""
    dc, dp = gold["dim_customers"], gold["dim_products"]
    return _union([
        key_profile(dc, F.col("customer_key"), "dim_customers.customer_key"),
        key_profile(dp, F.col("product_key"), "dim_products.product_key"),
        key_profile(dc, F.col("customer_id"), "dim_customers.customer_id"),
        key_profile(dp, norm_key("product_number"), "dim_products.product_number"),
        key_profile(silver["erp_cust_az12"], norm_key("cid"), "silver_demographics.cid"),
        key_profile(silver["erp_loc_a101"], norm_key("cid"), "silver_locations.cid"),
        key_profile(silver["erp_px_cat_g1v2"], norm_key("id"), "silver_categories.id"),
    ])


# --- Relationships

def relationship_specs(silver: dict[str, DataFrame], gold: dict[str, DataFrame]):
    """(name, left rows, left key, right rows, right key) for the five source
    relationships."""
    cust = silver["crm_cust_info"]
    current = silver["crm_prd_info"].where(F.col("prd_end_dt").isNull())
    sales = silver["crm_sales_details"]
    return [
        ("customer_demographics", cust, norm_key("cst_key"), silver["erp_cust_az12"], norm_key("cid")),
        ("customer_location", cust, norm_key("cst_key"), silver["erp_loc_a101"], norm_key("cid")),
        ("product_category", current, norm_key("cat_id"), silver["erp_px_cat_g1v2"], norm_key("id")),
        ("sale_product", sales, norm_key("sls_prd_key"), gold["dim_products"],
         norm_key("product_number")),
        ("sale_customer", sales, F.col("sls_cust_id"), gold["dim_customers"], F.col("customer_id")),
    ]


def _with_matches(left: DataFrame, lkey: Column, right: DataFrame, rkey: Column) -> DataFrame:
    rk = right.where(rkey.isNotNull()).groupBy(rkey.alias("__rk")).agg(
        F.count(F.lit(1)).alias("__matches"))
    lk = left.withColumn("__lk", lkey)
    return lk.join(rk, F.col("__lk") == F.col("__rk"), "left")


def check_relationships(silver: dict[str, DataFrame], gold: dict[str, DataFrame]) -> DataFrame:
    """Per relationship: left rows, NULL keys, unmatched rows (NULL keys
    included) and rows matching more than one right row."""
    out = []
    for name, left, lkey, right, rkey in relationship_specs(silver, gold):
        j = _with_matches(left.select(lkey.alias("__key")), F.col("__key"), right, rkey)
        out.append(j.agg(
            F.count(F.lit(1)).alias("left_rows"),
            F.count_if(F.col("__key").isNull()).alias("null_key_rows"),
            F.count_if(F.col("__matches").isNull()).alias("unmatched_rows"),
            F.count_if(F.col("__matches") > 1).alias("multiplied_rows"),
        ).select(F.lit(name).alias("relationship"), "*"))
    return _union(out)


def unmatched_rows(silver: dict[str, DataFrame], gold: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per relationship, the left rows that find no match (to be stored)."""
    out = {}
    for name, left, lkey, right, rkey in relationship_specs(silver, gold):
        rk = right.where(rkey.isNotNull()).select(rkey.alias("__rk")).distinct()
        lk = left.withColumn("__lk", lkey)
        out[name] = lk.join(rk, F.col("__lk") == F.col("__rk"), "left_anti").drop("__lk")
    return out


def store_unmatched(store, silver: dict[str, DataFrame], gold: dict[str, DataFrame],
                    run_id: str) -> dict[str, int]:
    """Write each relationship's unmatched left rows to ``quality.unmatched_<name>``,
    committed together; returns rows per relationship."""
    staged = [store.stage("quality", f"unmatched_{name}", df)
              for name, df in unmatched_rows(silver, gold).items()]
    store.commit(staged, run_id)
    return {w.table_name: w.rows for w in staged}


# --- Cleansing rules

def _valid_yyyymmdd(c: str) -> Column:
    return yyyymmdd_to_date(c).isNotNull()


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _not_in(c: str, codes: list[str]) -> Column:
    return ~_true(F.upper(trim_spaces(c)).isin(*codes))


def _untrimmed(*cols: str) -> Column:
    return reduce(lambda a, b: a | b, [_true(F.col(c) != trim_spaces(c)) for c in cols])


def _bad_sales(sales: str, quantity: str, price: str) -> Column:
    """Sales missing, price missing, or sales differing from |price| x
    quantity (a missing quantity leaves the comparison unknown)."""
    differs = _true(F.col(sales) != F.abs(F.col(price)) * F.col(quantity))
    return F.col(sales).isNull() | F.col(price).isNull() | differs



def _unknown_crm(c: str) -> Column:
    return F.col(c) == "N/a"


def _rules(as_of: dt.datetime):
    """(rule, table, raw predicate, cleaned predicate) for every rule."""
    return [
        ("null_customer_id", "crm_cust_info", F.col("cst_id").isNull(), F.col("cst_id").isNull()),
        ("repeated_customer_id", "crm_cust_info", None, None),
        ("untrimmed_name", "crm_cust_info", _untrimmed("cst_firstname", "cst_lastname"),
         _untrimmed("cst_firstname", "cst_lastname")),
        ("unknown_marital_status", "crm_cust_info", _not_in("cst_marital_status", ["M", "S"]),
         _unknown_crm("cst_marital_status")),
        ("unknown_customer_gender", "crm_cust_info", _not_in("cst_gndr", ["M", "F"]),
         _unknown_crm("cst_gndr")),
        ("bad_product_cost", "crm_prd_info", F.col("prd_cost").isNull() | (F.col("prd_cost") < 0),
         F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)),
        ("unknown_product_line", "crm_prd_info", _not_in("prd_line", ["M", "R", "S", "T"]),
         _unknown_crm("prd_line")),
        ("end_before_start", "crm_prd_info", _true(F.col("prd_end_dt") < F.col("prd_start_dt")),
         _true(F.col("prd_end_dt") < F.col("prd_start_dt"))),
        ("bad_order_date", "crm_sales_details", ~_valid_yyyymmdd("sls_order_dt"),
         F.col("sls_order_dt").isNull()),
        ("bad_ship_date", "crm_sales_details", ~_valid_yyyymmdd("sls_ship_dt"),
         F.col("sls_ship_dt").isNull()),
        ("bad_due_date", "crm_sales_details", ~_valid_yyyymmdd("sls_due_dt"),
         F.col("sls_due_dt").isNull()),
        ("ship_before_order", "crm_sales_details",
         _true(yyyymmdd_to_date("sls_ship_dt") < yyyymmdd_to_date("sls_order_dt")),
         _true(F.col("sls_ship_dt") < F.col("sls_order_dt"))),
        ("sales_not_price_times_quantity", "crm_sales_details",
         _bad_sales("sls_sales", "sls_quantity", "sls_price"),
         _bad_sales("sls_sales", "sls_quantity", "sls_price")),
        ("nas_prefixed_id", "erp_cust_az12", _true(F.lower(F.substring("cid", 1, 3)) == "nas"),
         _true(F.lower(F.substring("cid", 1, 3)) == "nas")),
        ("bad_birthdate", "erp_cust_az12", bound_date("bdate", as_of, 120).isNull(),
         bound_date("bdate", as_of, 120).isNull()),
        ("dashed_location_id", "erp_loc_a101", _true(F.col("cid").contains("-")),
         _true(F.col("cid").contains("-"))),
        ("blank_country", "erp_loc_a101", F.col("cntry").isNull() | (trim_spaces("cntry") == ""),
         F.col("cntry").isNull() | (trim_spaces("cntry") == "")),
    ]


RULE_TABLES = ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101"]


def check_cleansing_rules(raw: dict[str, DataFrame], silver: dict[str, DataFrame],
                          as_of: dt.datetime) -> DataFrame:
    """Rows breaking each cleansing rule, counted in the raw table and again in
    the cleaned table: one aggregation pass per table and layer."""
    rules = _rules(as_of)
    rows = []
    for table in RULE_TABLES:
        mine = [r for r in rules if r[1] == table]
        counts = {}
        for layer, frames, idx in (("raw", raw, 2), ("cleaned", silver, 3)):
            aggs = []
            for rule in mine:
                if rule[0] == "repeated_customer_id":
                    aggs.append((F.count("cst_id") - F.count_distinct("cst_id")).alias(rule[0]))
                else:
                    aggs.append(F.count_if(rule[idx]).alias(rule[0]))
            counts[layer] = frames[table].agg(*aggs)
        raw_long = counts["raw"].select(F.explode(F.array(*[
            F.struct(F.lit(r[0]).alias("rule"), F.col(r[0]).cast("bigint").alias("n")) for r in mine
        ])).alias("x")).select("x.rule", F.col("x.n").alias("raw_rows"))
        clean_long = counts["cleaned"].select(F.explode(F.array(*[
            F.struct(F.lit(r[0]).alias("rule"), F.col(r[0]).cast("bigint").alias("n")) for r in mine
        ])).alias("x")).select("x.rule", F.col("x.n").alias("cleaned_rows"))
        rows.append(raw_long.join(clean_long, "rule").select(
            "rule", F.lit(table).alias("table_name"), "raw_rows", "cleaned_rows"))
    return _union(rows)


# --- Column profile

def profile_column(df: DataFrame, table_name: str, name: str) -> DataFrame:
    """Rows, NULLs, distinct values, smallest and largest value (compared in
    the column's own type, written as text) and longest text of a column.

    Equal values are counted first, so the scan reads one column and only its
    different values are shuffled."""
    values = df.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    is_text = isinstance(df.schema[name].dataType, T.StringType)
    return values.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.min("value").cast("string").alias("min_value"), F.max("value").cast("string").alias("max_value"),
        F.max(F.length("value") if is_text else F.lit(None).cast("int")).alias("max_length"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"), "*")


def profile_columns(raw: dict[str, DataFrame]) -> DataFrame:
    """Profiles of every column of every raw table."""
    return _union([profile_column(df, name, column) for name, df in raw.items() for column in df.columns])


# --- Reconciliation and quarantine

def reconcile_layer_totals(raw: dict[str, DataFrame], silver: dict[str, DataFrame],
                           gold: dict[str, DataFrame]) -> DataFrame:
    """Row counts across layers and the sales total between cleaned sales and
    the fact."""
    entities = [("customers", "crm_cust_info", "dim_customers"),
                ("products", "crm_prd_info", "dim_products"),
                ("sales", "crm_sales_details", "fact_sales"),
                ("demographics", "erp_cust_az12", None),
                ("locations", "erp_loc_a101", None),
                ("categories", "erp_px_cat_g1v2", None)]
    dec = T.DecimalType(22, 2)
    out = []
    for entity, table, gold_name in entities:
        r = raw[table].agg(F.count(F.lit(1)).alias("raw_rows"))
        if table == "crm_sales_details":
            c = silver[table].agg(F.count(F.lit(1)).alias("cleaned_rows"),
                                  F.sum("sls_sales").cast(dec).alias("cleaned_sales_total"))
            g = gold[gold_name].agg(F.count(F.lit(1)).alias("gold_rows"),
                                    F.sum("sales_amount").cast(dec).alias("gold_sales_total"))
        else:
            c = silver[table].agg(F.count(F.lit(1)).alias("cleaned_rows"),
                                  F.lit(None).cast(dec).alias("cleaned_sales_total"))
            if gold_name:
                g = gold[gold_name].agg(F.count(F.lit(1)).alias("gold_rows"),
                                        F.lit(None).cast(dec).alias("gold_sales_total"))
            else:
                g = r.select(F.lit(None).cast("bigint").alias("gold_rows"),
                             F.lit(None).cast(dec).alias("gold_sales_total"))
        j = _one_row_join(r, c, g)
        balanced = (F.when(F.lit(entity == "sales"),
                           F.coalesce(F.col("cleaned_sales_total") == F.col("gold_sales_total"),
                                      F.col("cleaned_sales_total").isNull()
                                      & F.col("gold_sales_total").isNull())
                           & (F.col("cleaned_rows") == F.col("gold_rows"))))
        out.append(j.select(F.lit(entity).alias("entity"), "raw_rows", "cleaned_rows", "gold_rows",
                            "cleaned_sales_total", "gold_sales_total", balanced.alias("balanced")))
    return _union(out)


def _one_row_join(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates side by side on a constant key."""
    keyed = [f.withColumn("__one", F.lit(1)) for f in frames]
    return reduce(lambda a, b: a.join(F.broadcast(b), "__one"), keyed).drop("__one")


def quarantine_reasons() -> list[tuple[str, Column]]:
    """(reason, condition) for every problem a fact row can have."""
    return [
        ("missing_order_date", F.col("order_date").isNull()),
        ("ship_before_order", _true(F.col("shipping_date") < F.col("order_date"))),
        ("due_before_order", _true(F.col("due_date") < F.col("order_date"))),
        ("bad_quantity", F.col("quantity").isNull() | (F.col("quantity") <= 0)),
        ("bad_price", F.col("price").isNull() | (F.col("price") <= 0)),
        ("sales_mismatch", F.col("sales_amount").isNull()
         | _true(F.col("sales_amount") != F.col("price") * F.col("quantity"))),
        ("unknown_product", F.col("product_key").isNull()),
        ("unknown_customer", F.col("customer_key").isNull()),
    ]


def with_reasons(fact: DataFrame) -> DataFrame:
    """The fact with ``reasons``: every problem found on the row, sorted."""
    found = F.array(*[F.when(cond, F.lit(name)) for name, cond in quarantine_reasons()])
    return fact.withColumn("reasons", F.array_sort(F.filter(found, lambda x: x.isNotNull())))


def sales_quarantine(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the fact into (clean rows, quarantined rows with reasons)."""
    r = with_reasons(fact)
    bad = F.size("reasons") > 0
    return r.where(~bad).drop("reasons"), r.where(bad)


def store_quarantine(store, fact: DataFrame, run_id: str) -> tuple[int, int]:
    """Write clean and quarantined fact rows to two tables, committed
    together; returns (clean rows, quarantined rows)."""
    clean, bad = sales_quarantine(fact)
    staged = [store.stage("quality", "sales_clean", clean),
              store.stage("quality", "sales_quarantined", bad)]
    store.commit(staged, run_id)
    return staged[0].rows, staged[1].rows


# --- Reviews of single rules

def country_value_map(raw_locations: DataFrame) -> DataFrame:
    """Every raw country value with what cleansing makes of it, how many rows
    carry it and how many distinct customers."""
    d = raw_locations.select(
        F.col("cntry").alias("raw_value"),
        decode("cntry", COUNTRY, ERP_UNKNOWN, passthrough=True).alias("cleaned_value"),
        remove_chars("cid", "-").alias("cid"))
    agg = d.groupBy("raw_value").agg(
        F.first("cleaned_value").alias("cleaned_value"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("cid").alias("customers"))
    changed = F.col("raw_value").isNull() | (F.col("cleaned_value") != F.col("raw_value"))
    return agg.select("raw_value", "cleaned_value", "rows", "customers", changed.alias("changed"))


def gender_resolution(silver: dict[str, DataFrame]) -> DataFrame:
    """CRM gender x ERP gender x resolved gender over the customer
    dimension's rows, counting rows in each combination."""
    j = customers_enriched(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    return j.groupBy(F.col("cst_gndr").alias("crm_gender"), F.col("gen").alias("erp_gender"),
                     resolved_gender("cst_gndr", "gen").alias("resolved_gender")).agg(
        F.count(F.lit(1)).alias("rows"))


# --- Equivalent SQL (DuckDB) over the raw tables.

_N = "upper(rtrim({}, ' '))"


def _key_sql(table: str, key: str, name: str) -> str:
    return f"""SELECT '{name}' AS key_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS repeated_keys,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NOT NULL AND n > 1), 0) AS BIGINT) AS rows_with_repeated_keys
FROM (SELECT {key} AS k, count(*) AS n FROM {table} GROUP BY 1)"""


CHECK_KEY_UNIQUENESS_SQL = f"""WITH {gold_ctes()}
{_key_sql('dim_customers', 'customer_key', 'dim_customers.customer_key')}
UNION ALL {_key_sql('dim_products', 'product_key', 'dim_products.product_key')}
UNION ALL {_key_sql('dim_customers', 'customer_id', 'dim_customers.customer_id')}
UNION ALL {_key_sql('dim_products', _N.format('product_number'), 'dim_products.product_number')}
UNION ALL {_key_sql('silver_demographics', _N.format('cid'), 'silver_demographics.cid')}
UNION ALL {_key_sql('silver_locations', _N.format('cid'), 'silver_locations.cid')}
UNION ALL {_key_sql('silver_categories', _N.format('id'), 'silver_categories.id')}
"""


def _rel_sql(name, left, lkey, right, rkey):
    return f"""SELECT '{name}' AS relationship, count(*) AS left_rows,
       count(*) FILTER (WHERE l.k IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE r.n IS NULL) AS unmatched_rows,
       count(*) FILTER (WHERE r.n > 1) AS multiplied_rows
FROM (SELECT {lkey} AS k FROM {left}) l
LEFT JOIN (SELECT {rkey} AS k, count(*) AS n FROM {right} WHERE {rkey} IS NOT NULL GROUP BY 1) r
  ON l.k = r.k"""


CHECK_RELATIONSHIPS_SQL = f"""WITH {gold_ctes()}
{_rel_sql('customer_demographics', 'silver_customers', _N.format('cst_key'), 'silver_demographics', _N.format('cid'))}
UNION ALL {_rel_sql('customer_location', 'silver_customers', _N.format('cst_key'), 'silver_locations', _N.format('cid'))}
UNION ALL {_rel_sql('product_category', '(SELECT * FROM silver_products WHERE prd_end_dt IS NULL)', _N.format('cat_id'), 'silver_categories', _N.format('id'))}
UNION ALL {_rel_sql('sale_product', 'silver_sales', _N.format('sls_prd_key'), 'dim_products', _N.format('product_number'))}
UNION ALL {_rel_sql('sale_customer', 'silver_sales', 'sls_cust_id', 'dim_customers', 'customer_id')}
"""

_VALID = ("(CASE WHEN {c} BETWEEN 10000000 AND 99999999 "
          "THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END)")
_BOUND = (f"(CAST({{c}} AS TIMESTAMP) <= {CLOCK_SQL} "
          f"AND CAST({{c}} AS TIMESTAMP) >= {CLOCK_SQL} - INTERVAL 120 YEARS)")


def _cr(rule, table, raw_table, raw_pred, clean_table, clean_pred):
    return f"""SELECT '{rule}' AS rule, '{table}' AS table_name,
  (SELECT count(*) FROM {raw_table} WHERE coalesce({raw_pred}, false)) AS raw_rows,
  (SELECT count(*) FROM {clean_table} WHERE coalesce({clean_pred}, false)) AS cleaned_rows"""


def _notin(c, codes):
    lst = ", ".join(f"'{x}'" for x in codes)
    return f"NOT coalesce(upper(trim({c}, ' ')) IN ({lst}), false)"


def _untrim_sql():
    return ("(coalesce(cst_firstname <> trim(cst_firstname, ' '), false) "
            "OR coalesce(cst_lastname <> trim(cst_lastname, ' '), false))")


_BADSALES = ("(sls_sales IS NULL OR sls_price IS NULL "
             "OR coalesce(sls_sales <> abs(sls_price) * sls_quantity, false))")

CHECK_CLEANSING_RULES_SQL = f"""WITH {silver_ctes()}
{_cr('null_customer_id', 'crm_cust_info', 'crm_cust_info', 'cst_id IS NULL', 'silver_customers', 'cst_id IS NULL')}
UNION ALL SELECT 'repeated_customer_id', 'crm_cust_info',
  (SELECT count(cst_id) - count(DISTINCT cst_id) FROM crm_cust_info),
  (SELECT count(cst_id) - count(DISTINCT cst_id) FROM silver_customers)
UNION ALL {_cr('untrimmed_name', 'crm_cust_info', 'crm_cust_info', _untrim_sql(), 'silver_customers', _untrim_sql())}
UNION ALL {_cr('unknown_marital_status', 'crm_cust_info', 'crm_cust_info', _notin('cst_marital_status', ['M', 'S']), 'silver_customers', "cst_marital_status = 'N/a'")}
UNION ALL {_cr('unknown_customer_gender', 'crm_cust_info', 'crm_cust_info', _notin('cst_gndr', ['M', 'F']), 'silver_customers', "cst_gndr = 'N/a'")}
UNION ALL {_cr('bad_product_cost', 'crm_prd_info', 'crm_prd_info', 'prd_cost IS NULL OR prd_cost < 0', 'silver_products', 'prd_cost IS NULL OR prd_cost < 0')}
UNION ALL {_cr('unknown_product_line', 'crm_prd_info', 'crm_prd_info', _notin('prd_line', ['M', 'R', 'S', 'T']), 'silver_products', "prd_line = 'N/a'")}
UNION ALL {_cr('end_before_start', 'crm_prd_info', 'crm_prd_info', 'prd_end_dt < prd_start_dt', 'silver_products', 'prd_end_dt < prd_start_dt')}
UNION ALL {_cr('bad_order_date', 'crm_sales_details', 'crm_sales_details', _VALID.format(c='sls_order_dt') + ' IS NULL', 'silver_sales', 'sls_order_dt IS NULL')}
UNION ALL {_cr('bad_ship_date', 'crm_sales_details', 'crm_sales_details', _VALID.format(c='sls_ship_dt') + ' IS NULL', 'silver_sales', 'sls_ship_dt IS NULL')}
UNION ALL {_cr('bad_due_date', 'crm_sales_details', 'crm_sales_details', _VALID.format(c='sls_due_dt') + ' IS NULL', 'silver_sales', 'sls_due_dt IS NULL')}
UNION ALL {_cr('ship_before_order', 'crm_sales_details', 'crm_sales_details', _VALID.format(c='sls_ship_dt') + ' < ' + _VALID.format(c='sls_order_dt'), 'silver_sales', 'sls_ship_dt < sls_order_dt')}
UNION ALL {_cr('sales_not_price_times_quantity', 'crm_sales_details', 'crm_sales_details', _BADSALES, 'silver_sales', _BADSALES)}
UNION ALL {_cr('nas_prefixed_id', 'erp_cust_az12', 'erp_cust_az12', "lower(substr(cid, 1, 3)) = 'nas'", 'silver_demographics', "lower(substr(cid, 1, 3)) = 'nas'")}
UNION ALL {_cr('bad_birthdate', 'erp_cust_az12', 'erp_cust_az12', 'NOT coalesce(' + _BOUND.format(c='bdate') + ', false)', 'silver_demographics', 'NOT coalesce(' + _BOUND.format(c='bdate') + ', false)')}
UNION ALL {_cr('dashed_location_id', 'erp_loc_a101', 'erp_loc_a101', "contains(cid, '-')", 'silver_locations', "contains(cid, '-')")}
UNION ALL {_cr('blank_country', 'erp_loc_a101', 'erp_loc_a101', "cntry IS NULL OR trim(cntry, ' ') = ''", 'silver_locations', "cntry IS NULL OR trim(cntry, ' ') = ''")}
"""

RECONCILE_LAYER_TOTALS_SQL = f"""WITH {gold_ctes()},
t AS (
  SELECT 'customers' AS entity, (SELECT count(*) FROM crm_cust_info) AS raw_rows,
         (SELECT count(*) FROM silver_customers) AS cleaned_rows,
         (SELECT count(*) FROM dim_customers) AS gold_rows,
         CAST(NULL AS DECIMAL(22,2)) AS cleaned_sales_total, CAST(NULL AS DECIMAL(22,2)) AS gold_sales_total
  UNION ALL SELECT 'products', (SELECT count(*) FROM crm_prd_info), (SELECT count(*) FROM silver_products),
         (SELECT count(*) FROM dim_products), NULL, NULL
  UNION ALL SELECT 'sales', (SELECT count(*) FROM crm_sales_details), (SELECT count(*) FROM silver_sales),
         (SELECT count(*) FROM fact_sales),
         (SELECT CAST(sum(sls_sales) AS DECIMAL(22,2)) FROM silver_sales),
         (SELECT CAST(sum(sales_amount) AS DECIMAL(22,2)) FROM fact_sales)
  UNION ALL SELECT 'demographics', (SELECT count(*) FROM erp_cust_az12),
         (SELECT count(*) FROM silver_demographics), NULL, NULL, NULL
  UNION ALL SELECT 'locations', (SELECT count(*) FROM erp_loc_a101),
         (SELECT count(*) FROM silver_locations), NULL, NULL, NULL
  UNION ALL SELECT 'categories', (SELECT count(*) FROM erp_px_cat_g1v2),
         (SELECT count(*) FROM silver_categories), NULL, NULL, NULL)
SELECT entity, raw_rows, cleaned_rows, CAST(gold_rows AS BIGINT) AS gold_rows,
       cleaned_sales_total, gold_sales_total,
       CASE WHEN entity = 'sales' THEN coalesce(cleaned_sales_total = gold_sales_total,
                 cleaned_sales_total IS NULL AND gold_sales_total IS NULL)
                 AND cleaned_rows = gold_rows END AS balanced
FROM t
"""

_REASONS_SQL = """list_sort(list_filter([
   CASE WHEN order_date IS NULL THEN 'missing_order_date' END,
   CASE WHEN shipping_date < order_date THEN 'ship_before_order' END,
   CASE WHEN due_date < order_date THEN 'due_before_order' END,
   CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity' END,
   CASE WHEN price IS NULL OR price <= 0 THEN 'bad_price' END,
   CASE WHEN sales_amount IS NULL OR coalesce(sales_amount <> price * quantity, false)
        THEN 'sales_mismatch' END,
   CASE WHEN product_key IS NULL THEN 'unknown_product' END,
   CASE WHEN customer_key IS NULL THEN 'unknown_customer' END], lambda x: x IS NOT NULL))"""

SALES_QUARANTINE_SQL = f"""WITH {gold_ctes()},
r AS (SELECT *, {_REASONS_SQL} AS reasons FROM fact_sales)
SELECT * FROM r WHERE len(reasons) > 0
"""

COUNTRY_VALUE_MAP_SQL = f"""WITH {silver_ctes()},
m AS (SELECT cntry AS raw_value, replace(cid, '-', '') AS cid,
             CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
                  WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
                  WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
                  ELSE trim(cntry, ' ') END AS cleaned_value
      FROM erp_loc_a101)
SELECT raw_value, any_value(cleaned_value) AS cleaned_value, count(*) AS rows,
       count(DISTINCT cid) AS customers,
       raw_value IS NULL OR any_value(cleaned_value) <> raw_value AS changed
FROM m GROUP BY raw_value
"""

GENDER_RESOLUTION_SQL = f"""WITH {silver_ctes()}
SELECT c.cst_gndr AS crm_gender, d.gen AS erp_gender,
       CASE WHEN lower(c.cst_gndr) <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END
         AS resolved_gender,
       count(*) AS rows
FROM silver_customers c
LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
GROUP BY 1, 2, 3
"""


def _profile_sql(table: str, column: str, is_text: bool) -> str:
    longest = f"CAST(max(length({column})) AS INTEGER)" if is_text else "CAST(NULL AS INTEGER)"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
            f"count(*) - count({column}) AS nulls, count(DISTINCT {column}) AS distinct_values, "
            f"CAST(min({column}) AS VARCHAR) AS min_value, CAST(max({column}) AS VARCHAR) AS max_value, "
            f"{longest} AS max_length FROM {table}")


PROFILE_COLUMNS_SQL = "\nUNION ALL ".join(
    _profile_sql(t.name, c.name, isinstance(c.dtype, T.StringType))
    for t in RAW_TABLES for c in t.columns)
