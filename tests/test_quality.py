from __future__ import annotations

import pytest

from tallyhouse.plans import quality as Q
from tallyhouse.plans.silver import build_silver
from tallyhouse.schemas import RAW_TABLES, read_raw
from tests.conftest import AS_OF
from tests.helpers import assert_same
from tests.test_reports import gold_of


def layers(spark, raw_dir):
    raw = {t.name: read_raw(spark, raw_dir, t.name) for t in RAW_TABLES}
    return raw, build_silver(raw, AS_OF), gold_of(spark, raw_dir)


CHECKS = {
    "check_key_uniqueness": (lambda r, s, g: Q.check_key_uniqueness(s, g), Q.CHECK_KEY_UNIQUENESS_SQL),
    "check_relationships": (lambda r, s, g: Q.check_relationships(s, g), Q.CHECK_RELATIONSHIPS_SQL),
    "check_cleansing_rules": (lambda r, s, g: Q.check_cleansing_rules(r, s, AS_OF),
                              Q.CHECK_CLEANSING_RULES_SQL),
    "reconcile_layer_totals": (lambda r, s, g: Q.reconcile_layer_totals(r, s, g),
                               Q.RECONCILE_LAYER_TOTALS_SQL),
    "sales_quarantine": (lambda r, s, g: Q.sales_quarantine(g["fact_sales"])[1], Q.SALES_QUARANTINE_SQL),
    "country_value_map": (lambda r, s, g: Q.country_value_map(r["erp_loc_a101"]),
                          Q.COUNTRY_VALUE_MAP_SQL),
    "gender_resolution": (lambda r, s, g: Q.gender_resolution(s), Q.GENDER_RESOLUTION_SQL),
    "profile_columns": (lambda r, s, g: Q.profile_columns(r), Q.PROFILE_COLUMNS_SQL),
}


@pytest.mark.parametrize("name", sorted(CHECKS))
@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_check_matches_equivalent_sql(spark, request, folder, name):
    raw_dir = request.getfixturevalue(folder)
    build, sql = CHECKS[name]
    assert_same(build(*layers(spark, raw_dir)), raw_dir, sql, AS_OF)


def test_quarantine_partitions_the_fact(spark, odd):
    g = gold_of(spark, odd)
    clean, bad = Q.sales_quarantine(g["fact_sales"])
    assert clean.count() + bad.count() == g["fact_sales"].count()
    assert bad.where("size(reasons) = 0").count() == 0


def test_profile_covers_every_raw_column(spark, odd):
    raw, _, _ = layers(spark, odd)
    prof = Q.profile_columns(raw)
    rows = {(r.table_name, r.column_name): r for r in prof.collect()}
    assert len(rows) == 32
    import duckdb
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = f"{odd}/{t.name}.parquet"
        for c in t.columns:
            n, nulls, d, ml = con.execute(
                f"SELECT count(*), count(*) - count({c.name}), count(DISTINCT {c.name}), "
                f"{'max(length(' + c.name + '))' if c.width else 'NULL'} FROM read_parquet('{path}')"
            ).fetchone()
            r = rows[(t.name, c.name)]
            assert (r.rows, r.nulls, r.distinct_values) == (n, nulls, d), (t.name, c.name)
            assert r.max_length == ml, (t.name, c.name)
