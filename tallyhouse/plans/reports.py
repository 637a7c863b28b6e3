"""Reports over the star schema.

Every report reads the gold tables (the sales fact, and the dimensions for
attributes) and aggregates with partial, map-side aggregation before any
shuffle, so a product or customer holding a large share of the lines never
lands whole in one task. Dimension attributes reach the fact through
size-checked lookups on the unique surrogate keys. Sales with a NULL key or
date form one NULL group, so report totals equal the fact's totals.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start, months_between_months
from tallyhouse.operators.integrate import lookup
from tallyhouse.operators.windows import count_strictly_below
from tallyhouse.plans.gold import checkpoint_df, gold_ctes
from tallyhouse.plans.silver import CLOCK_SQL

SUM_TYPE = "decimal(22,2)"


def _sum(c: str) -> F.Column:
    return F.sum(c).cast(SUM_TYPE)


def with_customer(fact: DataFrame, dim_customers: DataFrame, cols: list[str]) -> DataFrame:
    """Attach customer attributes by the unique ``customer_key``."""
    d = dim_customers.select(F.col("customer_key").alias("__ck"), *cols)
    return lookup(fact, d, F.col("customer_key"), F.col("__ck")).drop("__ck")


def with_product(fact: DataFrame, dim_products: DataFrame, cols: list[str]) -> DataFrame:
    """Attach product attributes by the unique ``product_key``."""
    d = dim_products.select(F.col("product_key").alias("__pk"), *cols)
    return lookup(fact, d, F.col("product_key"), F.col("__pk")).drop("__pk")


def round_half_away(num: F.Column, den: F.Column) -> F.Column:
    """num / den rounded to two places, half away from zero, computed in
    decimals wide enough that the quotient is exact to many places."""
    return F.round(num.cast("decimal(26,2)") / den.cast("decimal(12,0)"), 2)


def totals_by(fact: DataFrame, key: str, different: dict[str, str], totals: dict[str, tuple[Callable, str]]) -> DataFrame:
    """Per ``key``, how many values other than NULL each column of ``different``
    has, and ``totals`` (sums, least or greatest values), all by their new names.

    Each column is counted in a pass of its own over narrow rows. Counted in
    one pass, every line would be repeated for each column, with room for all
    columns and totals, before any task could drop repeats.
    """
    counted = []
    for name, column in different.items():
        carried = {} if counted else totals  # with the first column only
        values = fact.groupBy(key, column).agg(*[f(c).alias(n) for n, (f, c) in carried.items()]) if carried else fact.select(key, column).distinct()
        counted.append(values.groupBy(key).agg(F.count(column).alias(name), *[f(n).alias(n) for n, (f, _) in carried.items()]))
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counted)
    return together.groupBy(key).agg(*[F.sum(name).alias(name) for name in different], *[f(n).alias(n) for n, (f, _) in totals.items()])


# --- Customer reports

def customer_behavior(fact: DataFrame, dim_customers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per customer with sales: orders, products, quantity, sales, first and
    last order, days since the last order and average order value."""
    agg = totals_by(fact, "customer_key", {"orders": "order_number", "products": "product_key"}, {
        "total_quantity": (F.sum, "quantity"), "total_sales": (F.sum, "sales_amount"),
        "first_order_date": (F.min, "order_date"), "last_order_date": (F.max, "order_date"),
    }).withColumn("total_sales", F.col("total_sales").cast(SUM_TYPE))
    j = with_customer(agg, dim_customers, ["customer_number", "country"])
    return j.select(
        "customer_key", "customer_number", "country", "orders", "products", "total_quantity",
        "total_sales", "first_order_date", "last_order_date",
        F.datediff(F.lit(as_of.date()), F.col("last_order_date")).cast("int").alias("recency_days"),
        F.when(F.col("orders") > 0, round_half_away(F.col("total_sales"), F.col("orders")))
        .cast(SUM_TYPE).alias("avg_order_value"),
    )


def _dated_customers(fact: DataFrame) -> DataFrame:
    """Per customer with at least one dated order: first and last order date,
    distinct orders and sales over all the customer's lines."""
    agg = fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_number").alias("orders"),
        F.sum("sales_amount").alias("sales"),
    )
    return agg.where(F.col("last_order_date").isNotNull())


def customer_segments(fact: DataFrame, min_months: int = 12,
                      spend_threshold: float = 5000.00) -> DataFrame:
    """Spend-and-tenure segments: VIP, Regular and New."""
    c = _dated_customers(fact).select(
        months_between_months("last_order_date", "first_order_date").alias("lifespan"),
        F.coalesce(F.col("sales"), F.lit(0)).cast(SUM_TYPE).alias("spend"))
    seg = (F.when((F.col("lifespan") >= min_months) & (F.col("spend") > F.lit(spend_threshold)), "VIP")
           .when(F.col("lifespan") >= min_months, "Regular").otherwise("New"))
    return c.groupBy(seg.alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"), _sum("spend").alias("total_spend"))


def rfm_scores(fact: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 relative to all customers
    with dated sales: 1 + floor(5 w / n), w = customers strictly worse."""
    c = _dated_customers(fact).select(
        "customer_key",
        F.datediff(F.lit(as_of.date()), F.col("last_order_date")).cast("int").alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.coalesce(F.col("sales"), F.lit(0)).cast(SUM_TYPE).alias("monetary"),
    )
    # The customer measures are read four times: materialise them once.
    c = checkpoint_df(c)
    n = c.count()
    c = count_strictly_below(c, "recency_days", "__wr", descending=True)
    c = count_strictly_below(c, "frequency", "__wf")
    c = count_strictly_below(c, "monetary", "__wm")

    def score(w: str) -> F.Column:
        return (F.lit(1) + F.floor(F.col(w) * 5 / F.lit(max(n, 1)))).cast("int")

    out = c.select("customer_key", "recency_days", "frequency", "monetary",
                   score("__wr").alias("r_score"), score("__wf").alias("f_score"),
                   score("__wm").alias("m_score"))
    return out.withColumn("rfm", F.concat_ws("", "r_score", "f_score", "m_score"))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers by month of first order, and how many order again in each
    later month."""
    cm = (fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
          .select("customer_key", month_start("order_date").alias("m")).distinct())
    cm = cm.withColumn("cohort_month", F.min("m").over(Window.partitionBy("customer_key")))
    active = cm.groupBy("cohort_month", months_between_months("m", "cohort_month")
                        .alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    size = (cm.where(F.col("m") == F.col("cohort_month")).groupBy("cohort_month")
            .agg(F.count(F.lit(1)).alias("cohort_size")))
    j = active.join(size, "cohort_month")
    return j.select("cohort_month", "months_since", "active_customers", "cohort_size",
                    (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"))


def top_customers_by_country(fact: DataFrame, dim_customers: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest sales per country, ties at the cut kept.
    The rank filter lets Spark keep only the top rows per country in each task
    before the shuffle."""
    agg = (fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key")
           .agg(_sum("sales_amount").alias("total_sales")).where(F.col("total_sales").isNotNull()))
    j = with_customer(agg, dim_customers, ["country", "customer_number"])
    w = Window.partitionBy("country").orderBy(F.col("total_sales").desc())
    ranked = j.withColumn("sales_rank", F.rank().over(w)).where(F.col("sales_rank") <= k)
    return ranked.select("country", "customer_key", "customer_number", "total_sales",
                         F.col("sales_rank").cast("int"))


def dormant_customers(fact: DataFrame, dim_customers: DataFrame, as_of: dt.datetime,
                      days: int = 365) -> DataFrame:
    """Customers whose last order is more than ``days`` before the as-of date."""
    c = _dated_customers(fact).withColumn(
        "days_inactive", F.datediff(F.lit(as_of.date()), F.col("last_order_date")).cast("int"))
    c = c.where(F.col("days_inactive") > days)
    j = with_customer(c, dim_customers, ["customer_number", "country"])
    return j.select("customer_key", "customer_number", "country", "last_order_date",
                    "days_inactive", "orders",
                    F.coalesce(F.col("sales"), F.lit(0)).cast(SUM_TYPE).alias("lifetime_sales"))


def repeat_purchase_interval(fact: DataFrame) -> DataFrame:
    """Per customer with at least two order days: the number of order days and
    the average and longest gap between consecutive days."""
    days = (fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
            .select("customer_key", "order_date").distinct())
    w = Window.partitionBy("customer_key").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    agg = gaps.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.max("gap").cast("int").alias("max_gap_days"),
    ).where(F.col("order_days") >= 2)
    return agg.select(
        "customer_key", "order_days", "first_order_date", "last_order_date",
        (F.datediff("last_order_date", "first_order_date") / (F.col("order_days") - 1))
        .cast("double").alias("avg_gap_days"),
        "max_gap_days")


def new_vs_returning_customers(fact: DataFrame) -> DataFrame:
    """Per order month: first-time versus returning customers and their sales."""
    cm = (fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
          .groupBy("customer_key", month_start("order_date").alias("order_month"))
          .agg(F.sum("sales_amount").alias("s")))
    cm = cm.withColumn("__first", F.min("order_month").over(Window.partitionBy("customer_key")))
    is_new = F.col("order_month") == F.col("__first")
    return cm.groupBy("order_month").agg(
        F.count_if(is_new).alias("new_customers"),
        F.count_if(~is_new).alias("returning_customers"),
        F.coalesce(F.sum(F.when(is_new, F.col("s"))), F.lit(0)).cast(SUM_TYPE).alias("new_sales"),
        F.coalesce(F.sum(F.when(~is_new, F.col("s"))), F.lit(0)).cast(SUM_TYPE)
        .alias("returning_sales"),
    )


def age_in_years(birth: F.Column, on: dt.date) -> F.Column:
    """Whole years completed between ``birth`` and ``on``."""
    had_birthday = ((F.month(birth) < on.month)
                    | ((F.month(birth) == on.month) & (F.dayofmonth(birth) <= on.day)))
    return (F.lit(on.year) - F.year(birth) - F.when(had_birthday, 0).otherwise(1)).cast("int")


AGE_BANDS = [(25, "under_25"), (35, "25_34"), (45, "35_44"), (55, "45_54"), (65, "55_64")]


def demographic_sales(fact: DataFrame, dim_customers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Customers, buyers and sales by age band and resolved gender."""
    per_customer = (fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key")
                    .agg(F.sum("sales_amount").alias("s"), F.lit(True).alias("bought")))
    age = age_in_years(F.col("birthdate"), as_of.date())
    band = F.when(F.col("birthdate").isNull(), "unknown")
    for limit, label in AGE_BANDS:
        band = band.when(age < limit, label)
    band = band.otherwise("65_plus")
    d = dim_customers.select("customer_key", "gender", band.alias("age_band"))
    j = d.join(per_customer, "customer_key", "left")
    return j.groupBy("age_band", "gender").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("bought").alias("buyers"),
        F.coalesce(F.sum("s"), F.lit(0)).cast(SUM_TYPE).alias("total_sales"))


def customer_growth(dim_customers: DataFrame) -> DataFrame:
    """New customers per creation month with the running total."""
    agg = dim_customers.groupBy(month_start("create_date").alias("create_month")).agg(
        F.count_distinct("customer_id").alias("new_customers"),
        F.count(F.lit(1)).alias("rows"))
    dated = F.col("create_month").isNotNull()
    # One row per month: the window is small.
    w = (Window.partitionBy(~dated).orderBy("create_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return agg.select("create_month", "new_customers", "rows",
                      F.when(dated, F.sum("new_customers").over(w)).cast("bigint")
                      .alias("running_customers"))


# --- Product reports

def product_performance(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per product with sales: orders, customers, quantity, sales, margin over
    current cost, and sales rank within its category."""
    agg = totals_by(fact, "product_key", {"customers": "customer_key", "orders": "order_number"}, {
        "total_quantity": (F.sum, "quantity"), "total_sales": (F.sum, "sales_amount"),
    }).withColumn("total_sales", F.col("total_sales").cast(SUM_TYPE))
    j = with_product(agg, dim_products, ["product_number", "category", "cost"])
    margin = (F.col("total_sales") - F.col("cost") * F.col("total_quantity")).cast("decimal(33,2)")
    cols = ["product_key", "product_number", "category", "cost", "orders", "customers",
            "total_quantity", "total_sales", margin.alias("margin")]
    return rank_within(j.select(*cols), "category", "total_sales", "sales_rank")


def rank_within(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """``name`` = 1 + rows of the same group with a strictly greater
    ``value``; NULL values rank after all others, equal to each other. The
    ranks are computed in value-range pieces, so a group holding most rows
    never lands in one task."""
    # The input is read several times: materialise it once.
    df = checkpoint_df(df)
    present = df.where(F.col(value).isNotNull())
    ranked = count_strictly_below(present, value, "__above", descending=True, groups=[group])
    ranked = ranked.withColumn(name, (F.col("__above") + 1).cast("int")).drop("__above")
    sizes = present.groupBy(F.col(group).alias("__g")).agg(F.count(F.lit(1)).alias("__n"))
    missing = df.where(F.col(value).isNull())
    last = missing.join(sizes,
                        F.col(group).eqNullSafe(F.col("__g")), "left")
    last = last.withColumn(name, (F.coalesce(F.col("__n"), F.lit(0)) + 1).cast("int"))
    return ranked.unionByName(last.drop("__g", "__n"))


def top_products_by_category(fact: DataFrame, dim_products: DataFrame, k: int = 5) -> DataFrame:
    """The k products with the highest quantity per category, ties kept."""
    agg = (fact.where(F.col("product_key").isNotNull()).groupBy("product_key")
           .agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
           .where(F.col("total_quantity").isNotNull()))
    j = with_product(agg, dim_products, ["category", "product_number"])
    w = Window.partitionBy("category").orderBy(F.col("total_quantity").desc())
    ranked = j.withColumn("quantity_rank", F.rank().over(w)).where(F.col("quantity_rank") <= k)
    return ranked.select("category", "product_key", "product_number", "total_quantity",
                         F.col("quantity_rank").cast("int"))


def category_share(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Each category's sales and its share of all sales."""
    j = with_product(fact.select("product_key", "sales_amount"), dim_products, ["category"])
    agg = j.groupBy("category").agg(_sum("sales_amount").alias("total_sales"))
    # One row per category: a window over all of them is small.
    whole = F.sum("total_sales").over(Window.partitionBy())
    share = F.when(whole != 0, F.col("total_sales").cast("double") / whole.cast("double"))
    return agg.select("category", "total_sales", share.alias("share"))


def yoy_product_sales(fact: DataFrame) -> DataFrame:
    """Per product and order year: sales, the product's average yearly sales
    and the change from the previous calendar year."""
    py = (fact.where(F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
          .groupBy("product_key", F.year("order_date").alias("order_year"))
          .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast(SUM_TYPE).alias("year_sales")))
    by_product = Window.partitionBy("product_key")
    ordered = by_product.orderBy("order_year")
    avg = F.avg(F.col("year_sales").cast("double")).over(by_product)
    prev = F.when(F.lag("order_year").over(ordered) == F.col("order_year") - 1,
                  F.lag("year_sales").over(ordered))
    out = py.select("product_key", "order_year", "year_sales", avg.alias("avg_year_sales"),
                    prev.alias("prev_year_sales"))
    return out.select(
        "product_key", "order_year", "year_sales", "avg_year_sales",
        (F.col("year_sales").cast("double") - F.col("avg_year_sales")).alias("diff_from_avg"),
        F.col("prev_year_sales").cast(SUM_TYPE),
        (F.col("year_sales") - F.col("prev_year_sales")).cast("decimal(23,2)").alias("yoy_change"))


def yoy_category_sales(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per category and order year (dated lines; NULL category is a group):
    sales, the previous calendar year's sales (NULL when that year has no
    lines) and the change between them."""
    j = with_product(fact.where(F.col("order_date").isNotNull())
                     .select("product_key", "order_date", "sales_amount"), dim_products, ["category"])
    cy = j.groupBy("category", F.year("order_date").alias("order_year")).agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast(SUM_TYPE).alias("year_sales"))
    # One row per category and year: the window per category is small.
    w = Window.partitionBy("category").orderBy("order_year")
    prev = F.when(F.lag("order_year").over(w) == F.col("order_year") - 1, F.lag("year_sales").over(w))
    out = cy.select("category", "order_year", "year_sales", prev.cast(SUM_TYPE).alias("prev_year_sales"))
    return out.withColumn("yoy_change",
                          (F.col("year_sales") - F.col("prev_year_sales")).cast("decimal(23,2)"))


def margin_by_category(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per category and order year: sales, cost at current product cost,
    margin and margin percentage."""
    j = with_product(fact.select("product_key", "order_date", "sales_amount", "quantity"),
                     dim_products, ["category", "cost"])
    agg = j.groupBy("category", F.year("order_date").alias("order_year")).agg(
        _sum("sales_amount").alias("total_sales"),
        F.sum(F.col("cost") * F.col("quantity")).cast("decimal(31,2)").alias("total_cost"))
    margin = (F.col("total_sales") - F.col("total_cost")).cast("decimal(32,2)")
    pct = F.when(F.col("total_sales") != 0,
                 (F.col("total_sales") - F.col("total_cost")).cast("double")
                 / F.col("total_sales").cast("double"))
    return agg.select("category", "order_year", "total_sales", "total_cost",
                      margin.alias("margin"), pct.alias("margin_pct"))


def product_line_trends(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per product line and order year: sales, quantity, customers, lines."""
    j = with_product(fact, dim_products, ["product_line"])
    return j.groupBy("product_line", F.year("order_date").alias("order_year")).agg(
        _sum("sales_amount").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count_distinct("customer_key").alias("customers"),
        F.count(F.lit(1)).alias("lines"))


def category_moving_average(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Monthly sales per category with a three-calendar-month moving average
    (missing months count as zero)."""
    j = with_product(fact.where(F.col("order_date").isNotNull())
                     .select("product_key", "order_date", "sales_amount"),
                     dim_products, ["category"])
    agg = j.groupBy("category", month_start("order_date").alias("order_month")).agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast(SUM_TYPE).alias("month_sales"))
    idx = (F.year("order_month") * 12 + F.month("order_month")).cast("long")
    w = Window.partitionBy("category").orderBy(idx).rangeBetween(-2, 0)
    return agg.select("category", "order_month", "month_sales",
                      (F.sum(F.col("month_sales").cast("double")).over(w) / 3.0)
                      .alias("moving_avg_3m"))


# --- Time and geography reports

def sales_trends(fact: DataFrame) -> DataFrame:
    """Per order month: sales, quantity, orders and customers, running sales
    and change from the previous month with sales."""
    agg = fact.groupBy(month_start("order_date").alias("order_month")).agg(
        _sum("sales_amount").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct("customer_key").alias("customers"))
    dated = F.col("order_month").isNotNull()
    # One row per month: the ordered window is small.
    w = Window.partitionBy(~dated).orderBy("order_month")
    running = F.sum(F.coalesce(F.col("total_sales"), F.lit(0))).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    change = F.col("total_sales") - F.lag("total_sales").over(w)
    return agg.select("order_month", "total_sales", "total_quantity", "orders", "customers",
                      F.when(dated, running).cast("decimal(32,2)").alias("running_sales"),
                      F.when(dated, change).cast("decimal(23,2)").alias("change_from_previous"))


def shipping_performance(fact: DataFrame) -> DataFrame:
    """Per order month: lines, shipped lines, days to ship, late lines and
    lines shipped before their order."""
    d = fact.where(F.col("order_date").isNotNull()).select(
        month_start("order_date").alias("order_month"), "shipping_date", "due_date",
        F.datediff("shipping_date", "order_date").alias("ship_days"))
    return d.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("shipping_date").alias("shipped_lines"),
        F.avg("ship_days").cast("double").alias("avg_ship_days"),
        F.max("ship_days").cast("int").alias("max_ship_days"),
        F.count_if(F.col("shipping_date") > F.col("due_date")).alias("late_lines"),
        F.count_if(F.col("ship_days") < 0).alias("ship_before_order_lines"))


def country_category_lines(fact: DataFrame, dim_customers: DataFrame,
                           dim_products: DataFrame) -> DataFrame:
    """Fact lines with the customer's country and the product's category."""
    f = with_customer(fact, dim_customers, ["country"])
    return with_product(f, dim_products, ["category"])


def sales_by_country_category(fact: DataFrame, dim_customers: DataFrame,
                              dim_products: DataFrame) -> DataFrame:
    """Sales, quantity, orders and lines per customer country and product
    category."""
    j = country_category_lines(fact, dim_customers, dim_products)
    return j.groupBy("country", "category").agg(
        _sum("sales_amount").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count_distinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"))


def sales_rollup_country_category(fact: DataFrame, dim_customers: DataFrame,
                                  dim_products: DataFrame) -> DataFrame:
    """Sales by country and category with country subtotals and a grand
    total, told apart from NULL values by ``level``."""
    j = country_category_lines(fact, dim_customers, dim_products)
    r = j.rollup("country", "category").agg(
        _sum("sales_amount").alias("total_sales"), F.count(F.lit(1)).alias("lines"),
        F.grouping_id().alias("__g"))
    level = F.when(F.col("__g") == 0, "detail").when(F.col("__g") == 1, "country").otherwise("all")
    return r.select(level.alias("level"), "country", "category", "total_sales", "lines")


PIVOT_YEARS = list(range(2010, 2025))


def sales_pivot_by_year(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """One row per category, one sales column per order year 2010-2024 and
    one for other or missing years; a single aggregation pass."""
    j = with_product(fact.select("product_key", "order_date", "sales_amount"),
                     dim_products, ["category"])
    year = F.year("order_date")
    cols = [F.sum(F.when(year == y, F.col("sales_amount"))).cast(SUM_TYPE).alias(f"sales_{y}")
            for y in PIVOT_YEARS]
    other = F.sum(F.when(F.col("order_date").isNull() | ~year.between(PIVOT_YEARS[0], PIVOT_YEARS[-1]),
                         F.col("sales_amount"))).cast(SUM_TYPE).alias("sales_other")
    return j.groupBy("category").agg(*cols, other)


def order_summary(fact: DataFrame) -> DataFrame:
    """One row per order: lines, products, customers, quantity, value and dates."""
    return fact.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_key").alias("products"),
        F.count_distinct("customer_key").alias("customers"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        _sum("sales_amount").alias("total_sales"),
        F.min("order_date").alias("order_date"),
        F.max("shipping_date").alias("last_ship_date"),
        F.min("due_date").alias("due_date"))


# --- Equivalent SQL (DuckDB) over the raw tables. CLOCK_SQL stands for as_of.

_W = f"WITH {gold_ctes()}"
_TODAY = f"CAST({CLOCK_SQL} AS DATE)"
_S = "CAST(sum(sales_amount) AS DECIMAL(22,2))"


def _cents_avg(total: str, n: str) -> str:
    c = f"CAST(round({total} * 100) AS HUGEINT)"
    return (f"CAST(CAST(sign({c}) * ((2 * abs({c}) + {n}) // (2 * {n})) AS DECIMAL(36,0)) * 0.01 "
            "AS DECIMAL(22,2))")


CUSTOMER_BEHAVIOR_SQL = f"""{_W},
a AS (SELECT customer_key, count(DISTINCT order_number) AS orders,
             count(DISTINCT product_key) AS products,
             CAST(sum(quantity) AS BIGINT) AS total_quantity, {_S} AS total_sales,
             min(order_date) AS first_order_date, max(order_date) AS last_order_date
      FROM fact_sales GROUP BY customer_key)
SELECT a.customer_key, d.customer_number, d.country, orders, products, total_quantity, total_sales,
       first_order_date, last_order_date,
       CAST(date_diff('day', last_order_date, {_TODAY}) AS INTEGER) AS recency_days,
       CASE WHEN orders > 0 THEN {_cents_avg('total_sales', 'orders')} END AS avg_order_value
FROM a LEFT JOIN dim_customers d ON a.customer_key = d.customer_key
"""

_DATED = """dated AS (
  SELECT customer_key, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
         count(DISTINCT order_number) AS orders, sum(sales_amount) AS sales
  FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key
  HAVING max(order_date) IS NOT NULL)"""

CUSTOMER_SEGMENTS_SQL = f"""{_W}, {_DATED},
c AS (SELECT (year(last_order_date) - year(first_order_date)) * 12
             + month(last_order_date) - month(first_order_date) AS lifespan,
             CAST(coalesce(sales, 0) AS DECIMAL(22,2)) AS spend FROM dated)
SELECT CASE WHEN lifespan >= 12 AND spend > 5000.00 THEN 'VIP'
            WHEN lifespan >= 12 THEN 'Regular' ELSE 'New' END AS segment,
       count(*) AS customers, CAST(sum(spend) AS DECIMAL(22,2)) AS total_spend
FROM c GROUP BY 1
"""

RFM_SCORES_SQL = f"""{_W}, {_DATED},
c AS (SELECT customer_key, CAST(date_diff('day', last_order_date, {_TODAY}) AS INTEGER) AS recency_days,
             orders AS frequency, CAST(coalesce(sales, 0) AS DECIMAL(22,2)) AS monetary FROM dated),
r AS (SELECT *, count(*) OVER () AS n,
             rank() OVER (ORDER BY recency_days DESC) - 1 AS wr,
             rank() OVER (ORDER BY frequency) - 1 AS wf,
             rank() OVER (ORDER BY monetary) - 1 AS wm FROM c)
SELECT customer_key, recency_days, frequency, monetary,
       CAST(1 + floor(5 * wr / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * wf / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * wm / n) AS INTEGER) AS m_score,
       CAST(1 + floor(5 * wr / n) AS INTEGER)::VARCHAR || CAST(1 + floor(5 * wf / n) AS INTEGER)::VARCHAR
         || CAST(1 + floor(5 * wm / n) AS INTEGER)::VARCHAR AS rfm
FROM r
"""

COHORT_RETENTION_SQL = f"""{_W},
cm AS (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS m
       FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_key, min(m) AS cohort_month FROM cm GROUP BY customer_key),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
a AS (SELECT c.cohort_month,
             CAST((year(m) - year(c.cohort_month)) * 12 + month(m) - month(c.cohort_month) AS INTEGER)
               AS months_since,
             count(*) AS active_customers
      FROM cm JOIN c USING (customer_key) GROUP BY 1, 2)
SELECT a.cohort_month, months_since, active_customers, cohort_size,
       CAST(active_customers AS DOUBLE) / cohort_size AS retention
FROM a JOIN s USING (cohort_month)
"""

TOP_CUSTOMERS_BY_COUNTRY_SQL = f"""{_W},
a AS (SELECT customer_key, {_S} AS total_sales FROM fact_sales
      WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING sum(sales_amount) IS NOT NULL),
r AS (SELECT d.country, a.customer_key, d.customer_number, a.total_sales,
             CAST(rank() OVER (PARTITION BY d.country ORDER BY a.total_sales DESC) AS INTEGER) AS sales_rank
      FROM a LEFT JOIN dim_customers d ON a.customer_key = d.customer_key)
SELECT * FROM r WHERE sales_rank <= 10
"""

DORMANT_CUSTOMERS_SQL = f"""{_W}, {_DATED}
SELECT a.customer_key, d.customer_number, d.country, a.last_order_date,
       CAST(date_diff('day', a.last_order_date, {_TODAY}) AS INTEGER) AS days_inactive,
       a.orders, CAST(coalesce(a.sales, 0) AS DECIMAL(22,2)) AS lifetime_sales
FROM dated a LEFT JOIN dim_customers d ON a.customer_key = d.customer_key
WHERE date_diff('day', a.last_order_date, {_TODAY}) > 365
"""

REPEAT_PURCHASE_INTERVAL_SQL = f"""{_W},
d AS (SELECT DISTINCT customer_key, order_date FROM fact_sales
      WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT *, date_diff('day', lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date),
                          order_date) AS gap FROM d)
SELECT customer_key, count(*) AS order_days, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       CAST(date_diff('day', min(order_date), max(order_date)) AS DOUBLE) / (count(*) - 1) AS avg_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_key HAVING count(*) >= 2
"""

NEW_VS_RETURNING_CUSTOMERS_SQL = f"""{_W},
cm AS (SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
              sum(sales_amount) AS s
       FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
f AS (SELECT *, order_month = min(order_month) OVER (PARTITION BY customer_key) AS is_new FROM cm)
SELECT order_month, count(*) FILTER (WHERE is_new) AS new_customers,
       count(*) FILTER (WHERE NOT is_new) AS returning_customers,
       CAST(coalesce(sum(s) FILTER (WHERE is_new), 0) AS DECIMAL(22,2)) AS new_sales,
       CAST(coalesce(sum(s) FILTER (WHERE NOT is_new), 0) AS DECIMAL(22,2)) AS returning_sales
FROM f GROUP BY order_month
"""

DEMOGRAPHIC_SALES_SQL = f"""{_W},
pc AS (SELECT customer_key, sum(sales_amount) AS s FROM fact_sales
       WHERE customer_key IS NOT NULL GROUP BY customer_key),
d AS (SELECT customer_key, gender,
             CASE WHEN birthdate IS NULL THEN 'unknown'
                  ELSE (SELECT CASE WHEN age < 25 THEN 'under_25' WHEN age < 35 THEN '25_34'
                                    WHEN age < 45 THEN '35_44' WHEN age < 55 THEN '45_54'
                                    WHEN age < 65 THEN '55_64' ELSE '65_plus' END
                        FROM (SELECT year({_TODAY}) - year(birthdate)
                                - CASE WHEN month(birthdate) < month({_TODAY})
                                         OR (month(birthdate) = month({_TODAY})
                                             AND day(birthdate) <= day({_TODAY})) THEN 0 ELSE 1 END
                                AS age)) END AS age_band
      FROM dim_customers)
SELECT age_band, gender, count(*) AS customers, count(pc.customer_key) AS buyers,
       CAST(coalesce(sum(pc.s), 0) AS DECIMAL(22,2)) AS total_sales
FROM d LEFT JOIN pc ON d.customer_key = pc.customer_key
GROUP BY age_band, gender
"""

CUSTOMER_GROWTH_SQL = f"""{_W},
a AS (SELECT CAST(date_trunc('month', create_date) AS DATE) AS create_month,
             count(DISTINCT customer_id) AS new_customers, count(*) AS rows
      FROM dim_customers GROUP BY 1)
SELECT create_month, new_customers, rows,
       CASE WHEN create_month IS NOT NULL THEN CAST(sum(new_customers) OVER (
            PARTITION BY create_month IS NULL ORDER BY create_month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) END AS running_customers
FROM a
"""

PRODUCT_PERFORMANCE_SQL = f"""{_W},
a AS (SELECT product_key, count(DISTINCT order_number) AS orders,
             count(DISTINCT customer_key) AS customers,
             CAST(sum(quantity) AS BIGINT) AS total_quantity, {_S} AS total_sales
      FROM fact_sales GROUP BY product_key)
SELECT a.product_key, d.product_number, d.category, d.cost, orders, customers, total_quantity,
       total_sales, CAST(total_sales - d.cost * total_quantity AS DECIMAL(33,2)) AS margin,
       CAST(rank() OVER (PARTITION BY d.category ORDER BY total_sales DESC NULLS LAST) AS INTEGER)
         AS sales_rank
FROM a LEFT JOIN dim_products d ON a.product_key = d.product_key
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""{_W},
a AS (SELECT product_key, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM fact_sales
      WHERE product_key IS NOT NULL GROUP BY product_key HAVING sum(quantity) IS NOT NULL),
r AS (SELECT d.category, a.product_key, d.product_number, a.total_quantity,
             CAST(rank() OVER (PARTITION BY d.category ORDER BY a.total_quantity DESC) AS INTEGER)
               AS quantity_rank
      FROM a LEFT JOIN dim_products d ON a.product_key = d.product_key)
SELECT * FROM r WHERE quantity_rank <= 5
"""

_FACT_CATEGORY = """fc AS (SELECT f.*, d.category, d.cost, d.product_line FROM fact_sales f
       LEFT JOIN dim_products d ON f.product_key = d.product_key)"""

CATEGORY_SHARE_SQL = f"""{_W}, {_FACT_CATEGORY},
a AS (SELECT category, {_S} AS total_sales FROM fc GROUP BY category)
SELECT category, total_sales,
       CASE WHEN sum(total_sales) OVER () <> 0
            THEN CAST(total_sales AS DOUBLE) / CAST(sum(total_sales) OVER () AS DOUBLE) END AS share
FROM a
"""

YOY_PRODUCT_SALES_SQL = f"""{_W},
a AS (SELECT product_key, CAST(year(order_date) AS INTEGER) AS order_year,
             CAST(coalesce(sum(sales_amount), 0) AS DECIMAL(22,2)) AS year_sales
      FROM fact_sales WHERE product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT a.product_key, a.order_year, a.year_sales,
       avg(CAST(a.year_sales AS DOUBLE)) OVER (PARTITION BY a.product_key) AS avg_year_sales,
       CAST(a.year_sales AS DOUBLE) - avg(CAST(a.year_sales AS DOUBLE)) OVER (PARTITION BY a.product_key)
         AS diff_from_avg,
       p.year_sales AS prev_year_sales,
       CAST(a.year_sales - p.year_sales AS DECIMAL(23,2)) AS yoy_change
FROM a LEFT JOIN a p ON p.product_key = a.product_key AND p.order_year = a.order_year - 1
"""

YOY_CATEGORY_SALES_SQL = f"""{_W}, {_FACT_CATEGORY},
a AS (SELECT category, CAST(year(order_date) AS INTEGER) AS order_year,
             CAST(coalesce(sum(sales_amount), 0) AS DECIMAL(22,2)) AS year_sales
      FROM fc WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT a.category, a.order_year, a.year_sales, p.year_sales AS prev_year_sales,
       CAST(a.year_sales - p.year_sales AS DECIMAL(23,2)) AS yoy_change
FROM a LEFT JOIN a p ON p.category IS NOT DISTINCT FROM a.category AND p.order_year = a.order_year - 1
"""

MARGIN_BY_CATEGORY_SQL = f"""{_W}, {_FACT_CATEGORY},
a AS (SELECT category, CAST(year(order_date) AS INTEGER) AS order_year, {_S} AS total_sales,
             CAST(sum(cost * quantity) AS DECIMAL(31,2)) AS total_cost
      FROM fc GROUP BY 1, 2)
SELECT category, order_year, total_sales, total_cost,
       CAST(total_sales - total_cost AS DECIMAL(32,2)) AS margin,
       CASE WHEN total_sales <> 0
            THEN CAST(total_sales - total_cost AS DOUBLE) / CAST(total_sales AS DOUBLE) END AS margin_pct
FROM a
"""

PRODUCT_LINE_TRENDS_SQL = f"""{_W}, {_FACT_CATEGORY}
SELECT product_line, CAST(year(order_date) AS INTEGER) AS order_year, {_S} AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT customer_key) AS customers, count(*) AS lines
FROM fc GROUP BY 1, 2
"""

CATEGORY_MOVING_AVERAGE_SQL = f"""{_W}, {_FACT_CATEGORY},
a AS (SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
             CAST(coalesce(sum(sales_amount), 0) AS DECIMAL(22,2)) AS month_sales
      FROM fc WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT category, order_month, month_sales,
       sum(CAST(month_sales AS DOUBLE)) OVER (
         PARTITION BY category ORDER BY year(order_month) * 12 + month(order_month)
         RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) / 3.0 AS moving_avg_3m
FROM a
"""

SALES_TRENDS_SQL = f"""{_W},
a AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, {_S} AS total_sales,
             CAST(sum(quantity) AS BIGINT) AS total_quantity,
             count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers
      FROM fact_sales GROUP BY 1)
SELECT order_month, total_sales, total_quantity, orders, customers,
       CASE WHEN order_month IS NOT NULL THEN CAST(sum(coalesce(total_sales, 0)) OVER (
            PARTITION BY order_month IS NULL ORDER BY order_month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(32,2)) END AS running_sales,
       CASE WHEN order_month IS NOT NULL THEN CAST(total_sales - lag(total_sales) OVER (
            PARTITION BY order_month IS NULL ORDER BY order_month) AS DECIMAL(23,2)) END
         AS change_from_previous
FROM a
"""

SHIPPING_PERFORMANCE_SQL = f"""{_W},
d AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, shipping_date, due_date,
             date_diff('day', order_date, shipping_date) AS ship_days
      FROM fact_sales WHERE order_date IS NOT NULL)
SELECT order_month, count(*) AS lines, count(shipping_date) AS shipped_lines,
       CAST(avg(ship_days) AS DOUBLE) AS avg_ship_days, CAST(max(ship_days) AS INTEGER) AS max_ship_days,
       count(*) FILTER (WHERE shipping_date > due_date) AS late_lines,
       count(*) FILTER (WHERE ship_days < 0) AS ship_before_order_lines
FROM d GROUP BY order_month
"""

_FACT_CC = """fcc AS (SELECT f.*, c.country, p.category FROM fact_sales f
       LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
       LEFT JOIN dim_products p ON f.product_key = p.product_key)"""

SALES_BY_COUNTRY_CATEGORY_SQL = f"""{_W}, {_FACT_CC}
SELECT country, category, {_S} AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT order_number) AS orders, count(*) AS lines
FROM fcc GROUP BY country, category
"""

SALES_ROLLUP_COUNTRY_CATEGORY_SQL = f"""{_W}, {_FACT_CC}
SELECT CASE grouping(country, category) WHEN 0 THEN 'detail' WHEN 1 THEN 'country' ELSE 'all' END
         AS level,
       country, category, {_S} AS total_sales, count(*) AS lines
FROM fcc GROUP BY ROLLUP (country, category)
"""

SALES_PIVOT_BY_YEAR_SQL = f"""{_W}, {_FACT_CATEGORY}
SELECT category,
       {', '.join(f"CAST(sum(sales_amount) FILTER (WHERE year(order_date) = {y}) AS DECIMAL(22,2)) AS sales_{y}" for y in PIVOT_YEARS)},
       CAST(sum(sales_amount) FILTER (WHERE order_date IS NULL
            OR year(order_date) NOT BETWEEN {PIVOT_YEARS[0]} AND {PIVOT_YEARS[-1]}) AS DECIMAL(22,2))
         AS sales_other
FROM fc GROUP BY category
"""

ORDER_SUMMARY_SQL = f"""{_W}
SELECT order_number, count(*) AS lines, count(DISTINCT product_key) AS products,
       count(DISTINCT customer_key) AS customers, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       {_S} AS total_sales, min(order_date) AS order_date, max(shipping_date) AS last_ship_date,
       min(due_date) AS due_date
FROM fact_sales GROUP BY order_number
"""
