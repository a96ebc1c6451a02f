"""Source tables of the pipelines.

Each table is one Parquet dataset under a directory given by the caller:
``<tables_dir>/<name>.parquet``.  Reads are lazy; Catalyst pushes the
pipelines' filters and column choices down into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = (
    "af_events", "ad_raw", "lead_raw", "scorings", "applications", "offers",
    "offer_links", "credit_limits", "app_logins", "web_leads", "contacts", "staff",
    "landing_visits", "change_log", "mkt_sources",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def source_scan(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one declared source table."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor for the source tables of one directory: ``Tables(spark, d).scorings``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return source_scan(self.spark, self.tables_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)
