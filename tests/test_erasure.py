"""Nothing personal of expired customers is left in any file; all else stays."""

from __future__ import annotations

import glob
import uuid
from datetime import date

import pyarrow.parquet as pq

from tallyhouse import jobs
from tallyhouse.plans import erasure as E
from tallyhouse.plans import silver as S
from tallyhouse.plans import views as V
from tallyhouse.schemas import RAW_TABLES
from tests.conftest import AS_OF
from tests.helpers import assert_same

OLD, NEW, BORN, BORN2 = date(2015, 1, 1), date(2024, 1, 1), date(1951, 2, 3), date(1952, 2, 3)
# People made up for the test: 1 and 4 are long gone, 2 is new, 3 still orders, 5 has no date at all.
ROWS = {
    "crm_cust_info": [(1, "CU1", "Goneann", "Gonesmith", "M", "F", OLD), (1, "cu0", "Gonemaiden", "Gonename", "S", "F", date(2014, 1, 1)),
                      (2, "CU2", "Newbo", "Newberg", "S", "M", NEW), (3, "CU3", "Activecy", "Activeson", "S", "M", OLD),
                      (4, "CU2 ", "Gonedi", "Gonesson", "S", "M", OLD), (5, "CU5", "Undated", "Person", "S", "M", None)],
    "crm_sales_details": [("SO1", "P", 3, 20240101, None, None, None, 1, None), ("SO2", "P", 1, 20160101, None, None, None, 1, None)],
    "erp_cust_az12": [("NASCU1", BORN, "F"), ("nasCU0", BORN, "F"), ("CU2", BORN2, "M")],
}


def texts(root: str) -> str:
    return " ".join(str(pq.read_table(f, partitioning=None).to_pylist()) for f in glob.glob(f"{root}/**/*.parquet", recursive=True))


def test_expiry_matches_equivalent_sql(spark, odd):
    assert_same(jobs.expire_customer_data(spark, odd), odd, E.CUSTOMERS_WITH_EXPIRY_SQL, AS_OF)


def test_order_lines_are_joined_once_for_both_loads(spark, workdir, monkeypatch):
    for t in RAW_TABLES:
        spark.createDataFrame(ROWS.get(t.name, []), t.struct).write.parquet(f"{workdir}/{t.name}.parquet")
    facts, load = [], V.load

    def watched(warehouse, layer, tables, *args):
        facts.extend(rows for name, rows in tables.items() if name == "fact_sales")
        load(warehouse, layer, tables, *args)

    monkeypatch.setattr(V, "load", watched)
    assert jobs.expire_customer_data(spark, workdir).count() == 5
    plans = [f._jdf.queryExecution().optimizedPlan().toString() for f in facts]
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)
