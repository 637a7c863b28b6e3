"""Declared tables: columns, types, text widths, source system and file name.

Schemas are fixed and declared, never inferred. Columns bind by position at
the file boundary and by name after it. Every column is nullable: the sources
declare no key or NOT NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    """A declared column: name, type and, for text, its width."""

    name: str
    dtype: T.DataType
    width: int | None = None  # declared maximum characters for text


@dataclass(frozen=True)
class TableSpec:
    """A declared table: name, source system, extract file and columns."""

    name: str
    system: str  # "crm" or "erp"
    file_name: str  # extract file name inside the source folder
    columns: tuple[Column, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def widths(self) -> dict[str, int]:
        return {c.name: c.width for c in self.columns if c.width is not None}


STRING = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
DATE = T.DateType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


CRM_CUST_INFO = TableSpec("crm_cust_info", "crm", "cust_info.csv", (
    Column("cst_id", LONG),
    Column("cst_key", STRING, 50),
    Column("cst_firstname", STRING, 100),
    Column("cst_lastname", STRING, 100),
    Column("cst_marital_status", STRING, 1),
    Column("cst_gndr", STRING, 1),
    Column("cst_create_date", DATE),
))

CRM_PRD_INFO = TableSpec("crm_prd_info", "crm", "prd_info.csv", (
    Column("prd_id", LONG),
    Column("prd_key", STRING, 50),
    Column("prd_nm", STRING, 150),
    Column("prd_cost", _dec(10, 2)),
    Column("prd_line", STRING, 20),
    Column("prd_start_dt", DATE),
    Column("prd_end_dt", DATE),
))

CRM_SALES_DETAILS = TableSpec("crm_sales_details", "crm", "sales_details.csv", (
    Column("sls_ord_num", STRING, 20),
    Column("sls_prd_key", STRING, 50),
    Column("sls_cust_id", LONG),
    Column("sls_order_dt", INT),
    Column("sls_ship_dt", INT),
    Column("sls_due_dt", INT),
    Column("sls_sales", _dec(12, 2)),
    Column("sls_quantity", INT),
    Column("sls_price", _dec(12, 2)),
))

ERP_CUST_AZ12 = TableSpec("erp_cust_az12", "erp", "CUST_AZ12.csv", (
    Column("cid", STRING, 50),
    Column("bdate", DATE),
    Column("gen", STRING, 10),
))

ERP_LOC_A101 = TableSpec("erp_loc_a101", "erp", "LOC_A101.csv", (
    Column("cid", STRING, 50),
    Column("cntry", STRING, 100),
))

ERP_PX_CAT_G1V2 = TableSpec("erp_px_cat_g1v2", "erp", "PX_CAT_G1V2.csv", (
    Column("id", STRING, 20),
    Column("cat", STRING, 100),
    Column("subcat", STRING, 100),
    Column("maintenance", STRING, 10),
))

# Load order: CRM first, then ERP.
RAW_TABLES: tuple[TableSpec, ...] = (
    CRM_CUST_INFO, CRM_PRD_INFO, CRM_SALES_DETAILS,
    ERP_CUST_AZ12, ERP_LOC_A101, ERP_PX_CAT_G1V2,
)
RAW_BY_NAME = {t.name: t for t in RAW_TABLES}

GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")

LAYERS = ("bronze", "silver", "gold")


def read_raw(spark, raw_dir: str, name: str):
    """Read one raw table stored as Parquet, conformed to its declared schema."""
    spec = RAW_BY_NAME[name]
    df = spark.read.parquet(f"{raw_dir.rstrip('/')}/{name}.parquet")
    return conform(df, spec)


def conform(df, spec: TableSpec):
    """Select the declared columns, by name and in order, cast to their types."""
    return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])
