"""Shared test helpers: run equivalent SQL in DuckDB and compare multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from tallyhouse.plans.silver import CLOCK_SQL
from tallyhouse.schemas import RAW_TABLES


def fixed_clock(sql: str, as_of: dt.datetime) -> str:
    return sql.replace(CLOCK_SQL, f"TIMESTAMP '{as_of.isoformat(sep=' ')}'")


def duck_rows(raw_dir: str, sql: str, as_of: dt.datetime | None = None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in [*(t.name for t in RAW_TABLES), "crm_sales_deliveries"]:
        path = os.path.join(raw_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    if as_of is not None:
        sql = fixed_clock(sql, as_of)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, raw_dir, sql, as_of=None):
    cols, expected = duck_rows(raw_dir, sql, as_of)
    assert cols == df.columns, (cols, df.columns)
    got = spark_rows(df)
    a, b = multiset(got), multiset(expected)
    if a != b:
        only_spark = list((a - b).items())[:5]
        only_duck = list((b - a).items())[:5]
        raise AssertionError(f"rows differ: {len(got)} vs {len(expected)}; "
                             f"only in Spark {only_spark}; only in DuckDB {only_duck}")
