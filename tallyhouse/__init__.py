"""A sales warehouse on Spark.

Raw CRM and ERP extracts are loaded into a raw (bronze) layer, cleansed into a
cleaned (silver) layer and integrated into a star schema (gold) of a customer
dimension, a product dimension and a sales fact. Reports, data-quality checks,
load auditing and streaming ingestion sit on top. Every step is a DataFrame
transformation that Spark plans and runs across the cluster.
"""

from tallyhouse.session import build_session, resolve_as_of

__all__ = ["build_session", "resolve_as_of"]
