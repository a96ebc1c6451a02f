"""Multiset comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("af_events", "ad_raw", "lead_raw", "scorings", "applications", "offers", "offer_links", "credit_limits",
          "app_logins", "web_leads", "contacts", "staff", "landing_visits", "change_log", "mkt_sources")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in records)


def compare(spark_df, sql: str, tables_dir: str) -> tuple[Counter, Counter]:
    """Rows only in Spark and rows only in the reference, compared on the reference's columns."""
    con = duck(tables_dir)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    ref = rows_of(res.fetchall())
    got = rows_of(spark_df.select(*cols).collect())
    return got - ref, ref - got


def sql_files(sql_dir: Path) -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(sql_dir.glob("*.sql"))}
