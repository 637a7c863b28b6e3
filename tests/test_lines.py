from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.plans import identity as ID
from tallyhouse.plans import lines as LN
from tallyhouse.plans.silver import build_silver
from tallyhouse.schemas import CRM_CUST_INFO, RAW_TABLES, read_raw
from tallyhouse.session import drop_stored
from tests.conftest import AS_OF
from tests.helpers import assert_same
from tests.test_reports import gold_of


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_dedupe_and_versions_match_equivalent_sql(spark, request, folder):
    raw_dir = request.getfixturevalue(folder)
    raw = {t.name: read_raw(spark, raw_dir, t.name) for t in RAW_TABLES}
    s = build_silver(raw, AS_OF)
    assert_same(LN.dedupe_resent_sales(raw["crm_sales_details"]), raw_dir, LN.DEDUPE_RESENT_SALES_SQL)
    assert_same(LN.sales_at_product_version(s["crm_sales_details"], s["crm_prd_info"]), raw_dir,
                LN.SALES_AT_PRODUCT_VERSION_SQL, AS_OF)


def test_approximate_summaries_hold_their_bounds(spark, sf01):
    raw = {t.name: read_raw(spark, sf01, t.name) for t in RAW_TABLES}
    s = build_silver(raw, AS_OF)
    sales = s["crm_sales_details"]
    exact = {r.m: (r.c, r.n) for r in sales.where("sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL")
             .groupBy(F.trunc("sls_order_dt", "month").alias("m"))
             .agg(F.count_distinct("sls_cust_id").alias("c"), F.count(F.lit(1)).alias("n")).collect()}
    approx = LN.approx_distinct_customers_by_month(sales).collect()
    assert len(approx) == len(exact)
    for r in approx:
        c, n = exact[r.order_month]
        assert abs(r.approx_customers - c) <= 0.05 * c and r.lines == n

    top = {r.product_number: r for r in LN.approx_top_products(sales).collect()}
    counts = sales.select(F.upper(F.rtrim("sls_prd_key")).alias("p")).where("p IS NOT NULL") \
        .groupBy("p").count().collect()
    n = sum(r["count"] for r in counts)
    for r in counts:
        if r["count"] >= 0.01 * n:
            assert r.p in top and abs(top[r.p].approx_lines - r["count"]) <= 0.005 * n
        if r["count"] < 0.005 * n:
            assert r.p not in top


def test_quantiles_respect_rank_error(spark, odd):
    g = gold_of(spark, odd)
    out = LN.approx_order_value_quantiles(g["fact_sales"], g["dim_products"]).collect()
    from tallyhouse.plans.reports import with_product
    vals = {}
    for r in with_product(g["fact_sales"].where("sales_amount IS NOT NULL"), g["dim_products"],
                          ["category"]).select("category", "sales_amount").collect():
        vals.setdefault(r.category, []).append(r.sales_amount)
    assert {r.category for r in out} == set(vals)
    for r in out:
        v = sorted(vals[r.category])
        n = len(v)
        assert r.lines == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in v
            assert sum(x <= got for x in v) >= int((q - 0.01) * n)
            assert sum(x >= got for x in v) >= int((1 - q - 0.01) * n)


def _union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for cid, key in rows:
        find(("id", cid))
        if key is not None:
            k = key.strip(" ").upper()
            by_key.setdefault(k, []).append(cid)
    for k, ids in by_key.items():
        for other in ids[1:]:
            union(("id", ids[0]), ("id", other))
    comps = {}
    for cid, _ in rows:
        comps.setdefault(find(("id", cid)), set()).add(cid)
    out = {}
    for members in comps.values():
        keys = {k for k, ids in by_key.items() if ids[0] in members}
        for m in members:
            out[m] = (min(members), len(members), len(keys))
    return out


def test_identity_clusters_equal_union_find(spark, odd):
    # Customer rows made up for the test: a chain of three ids linked by
    # shared numbers in different case and spacing, an id without number,
    # repeated rows and a NULL id.
    made_up = [(1, "CU1"), (2, " cu1"), (2, "CU2 "), (3, "cu2"), (4, None), (4, None),
               (5, "CU5"), (None, "CU5"), (6, "CU6"), (6, "CU6")]
    df = spark.createDataFrame([(i, k, None, None, None, None, None) for i, k in made_up],
                               CRM_CUST_INFO.struct)
    got = {r.cst_id: (r.cluster_id, r.cluster_ids, r.cluster_keys)
           for r in ID.customer_identity_clusters(df).collect()}
    assert got == _union_find_clusters([(i, k) for i, k in made_up if i is not None])
    assert got[3] == (1, 3, 2)

    raw = read_raw(spark, odd, "crm_cust_info")
    got = {r.cst_id: (r.cluster_id, r.cluster_ids, r.cluster_keys)
           for r in ID.customer_identity_clusters(raw).collect()}
    rows = [(r.cst_id, r.cst_key) for r in raw.where("cst_id IS NOT NULL").collect()]
    assert got == _union_find_clusters(rows)


def quality(scored, ordered: set) -> tuple[float, float]:
    """Mean squared error, and the share of pairs in the right order (ties count half)."""
    order = sorted((r.probability, r.customer_key in ordered) for r in scored)
    n = sum(hit for _, hit in order)
    ranks = {}
    for place, (p, _) in enumerate(order, 1):
        ranks.setdefault(p, []).append(place)
    above = sum(sum(ranks[p]) / len(ranks[p]) for p, hit in order if hit) - n * (n + 1) / 2
    return sum((p - hit) ** 2 for p, hit in order) / len(order), above / (n * (len(order) - n))


def test_dropped_tables_are_built_again(spark, sf001):
    before = jobs.sales_trends(spark, sf001).count()
    drop_stored(spark)
    assert jobs.sales_trends(spark, sf001).count() == before
