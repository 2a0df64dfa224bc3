"""Readers for the landed Parquet tables.

Every landed table is one Parquet dataset named after the table under a root folder. Reading through
``spark.read.parquet`` keeps column pruning and filter pushdown in the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INSIGHT_DOCS = "insight_docs"
ENTITY_DOCS = "entity_docs"
HOURLY_DOCS = "hourly_docs"
REPORT_EVENTS = "report_events"
NOTIFICATIONS = "notifications"
API_REPLIES = "api_replies"
BUSINESS_ACCOUNTS = "business_accounts"
SUBMIT_REPLIES = "submit_replies"
REPORT_FETCH_REPLIES = "report_fetch_replies"
LOOKUP_REPLIES = "lookup_replies"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from ``root``."""
    return spark.read.parquet(table_path(root, name))
