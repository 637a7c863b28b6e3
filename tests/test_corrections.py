"""Price outliers, order headers, orphans and late lines: against SQL, brute force and on repeats."""

from __future__ import annotations

import random
import statistics
from decimal import Decimal

import pytest

from tallyhouse import jobs
from tallyhouse.operators import windows
from tallyhouse.plans import corrections as C
from tests.conftest import AS_OF
from tests.helpers import assert_same, multiset, spark_rows


@pytest.mark.parametrize("folder", ["odd", "sf01"])
@pytest.mark.parametrize("job, sql", [
    (jobs.price_outliers, C.PRICE_OUTLIERS_SQL), (jobs.restore_order_headers, C.RESTORE_ORDER_HEADERS_SQL), (jobs.relink_orphans, C.RELINK_ORPHANS_SQL),
    (jobs.orphan_sales_detail, C.ORPHAN_SALES_DETAIL_SQL), (jobs.late_line_report, C.LATE_LINE_REPORT_SQL)])
def test_corrections_match_equivalent_sql(spark, request, folder, job, sql):
    raw_dir = request.getfixturevalue(folder)
    out = job(spark, raw_dir)
    assert_same(out, raw_dir, sql, AS_OF)
    assert out.count() > 0


def test_usual_prices_of_one_hot_product(spark, monkeypatch):
    """Medians from counts in ranges, also with most rows in one product and even counts."""
    monkeypatch.setattr(windows, "ROWS_PER_PIECE", 50)
    pick = random.Random(1)
    rows = [("HOT", Decimal(pick.randrange(1, 90_000)) / 100) for _ in range(1_000)] + [(f"P{k % 40}", Decimal(pick.randrange(-5, 500)) / 100) for k in range(170)]
    rows += [("ONE", Decimal("7.01")), ("TWO", Decimal("1.00")), ("TWO", Decimal("1.01"))]
    got = {r["product"]: r.usual_price for r in C.usual_prices(spark.createDataFrame(rows, "product string, price decimal(12,2)")).collect()}
    assert got == {name: statistics.median(price for other, price in rows if other == name) for name in {name for name, _ in rows}}


def test_restored_headers_have_nothing_left_to_restore(spark, odd):
    once = C.restore_order_headers(jobs.silver_sales(spark, odd))
    again = C.restore_order_headers(once)
    assert once.where("date_restored OR customer_restored").count() > 0 == again.where("date_restored OR customer_restored").count()
    assert multiset(spark_rows(again.select(*C.SALES_COLUMNS))) == multiset(spark_rows(once.select(*C.SALES_COLUMNS)))


def test_ambiguous_keys_propose_nothing(spark):
    keys = [" ab-1", "AB_\u00a01\t", "NASnasX9", "x9\r", "--", None, "N A S"]
    got = [r[0] for r in spark.createDataFrame([(k,) for k in keys], "k string").select(C.bare(C.norm_key("k"))).collect()]
    assert got == ["AB1", "AB1", "X9", "X9", "", None, ""]
