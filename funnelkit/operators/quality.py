"""Data-quality checks.  Each returns a small report DataFrame computed by an
aggregation on the executors; an empty report (or 'pass') means healthy."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.columns import ts_lit


def source_freshness(sources: Sequence[tuple[str, DataFrame, Column]], as_of: dt.datetime,
                     max_age_hours: int = 48, scan_days: int = 3) -> DataFrame:
    """One status row per source: 'error' when its newest row of the last
    ``scan_days`` is missing or older than ``max_age_hours``.

    ``sources`` holds ``(name, frame, time column)``; each frame is reduced to a
    single maximum before the union.
    """
    cutoff = ts_lit(as_of - dt.timedelta(days=scan_days))
    parts = []
    for name, df, ts in sources:
        t = ts.cast("timestamp_ntz")
        parts.append(df.select(t.alias("_t")).where(F.col("_t") >= cutoff)
                     .agg(F.max("_t").alias("newest")).select(F.lit(name).alias("source"), "newest"))
    allp = reduce(DataFrame.unionByName, parts)
    limit = ts_lit(as_of - dt.timedelta(hours=max_age_hours))
    status = F.when(F.col("newest").isNotNull() & (F.col("newest") >= limit), F.lit("pass")).otherwise(F.lit("error"))
    return allp.select("source", "newest", status.alias("status"))


def accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Values outside the accepted set with their row counts; NULL passes."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n_rows")))


def key_check(df: DataFrame, key: str) -> DataFrame:
    """Keys that occur in two or more rows ('duplicate'), plus one 'null' row counting NULL keys."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    dup = counts.where(F.col(key).isNotNull() & (F.col("n_rows") >= 2)).withColumn("problem", F.lit("duplicate"))
    nul = counts.where(F.col(key).isNull()).withColumn("problem", F.lit("null"))
    return dup.unionByName(nul)


def watched_changes(changes: DataFrame, owner: str | None = None, name: str | None = None,
                    object_type: str | None = None, valid_only: bool = True) -> DataFrame:
    """Times (``last_ddl_time``) at which a watched object changed, each once.

    ``changes`` is a change log with ``owner``, ``object_name``, ``object_type``,
    ``status`` and ``last_ddl_time``.  Names compare exactly; NULL never matches.
    """
    wanted = {"owner": owner, "object_name": name, "object_type": object_type, "status": "VALID" if valid_only else None}
    for column, value in wanted.items():
        if value is not None:
            changes = changes.where(F.col(column) == value)
    return changes.select("last_ddl_time").distinct()


def change_gate(changes: DataFrame, as_of: dt.datetime, days: int = 5, **watched) -> DataFrame:
    """``exit_code`` 1 if a watched object changed between midnight ``days`` ago and ``as_of``, else 0.

    ``watched`` is what ``watched_changes`` takes.  One row, always (0 on empty input).
    """
    since = ts_lit(dt.datetime.combine(as_of.date() - dt.timedelta(days=days), dt.time()))
    recent = watched_changes(changes, **watched).where(F.col("last_ddl_time").between(since, ts_lit(as_of)))
    n = F.count("last_ddl_time")
    return recent.agg((n > 0).cast("int").alias("exit_code"), n.alias("n_changed"))


def gate_history(changes: DataFrame, start: dt.datetime, end: dt.datetime, every_hours: int, days: int = 5,
                 **watched) -> DataFrame:
    """What the change gate did to each scheduled run from ``start`` to ``end``.

    A run with ``exit_code`` 1 builds nothing, so the table it would have built
    is still that of ``table_as_of``, the latest run that passed (NULL if none).
    """
    schedule = F.sequence(ts_lit(start), ts_lit(end), F.make_dt_interval(F.lit(0), F.lit(every_hours)))
    runs = changes.sparkSession.range(1).select(F.explode(schedule).alias("run_at"))
    # A change can stop the runs of its own day and of the next ``days``: equal days join, not ranges.
    day = F.to_date("last_ddl_time")
    log = watched_changes(changes, **watched).select(
        "last_ddl_time", F.explode(F.sequence(day, F.date_add(day, days))).alias("_day"))
    hits = runs.join(log, (F.to_date("run_at") == F.col("_day")) & (F.col("last_ddl_time") <= F.col("run_at")), "left")
    judged = hits.groupBy("run_at").agg(F.count("last_ddl_time").alias("n_changes"), F.max("last_ddl_time").alias("last_change"))
    judged = judged.withColumn("exit_code", (F.col("n_changes") > 0).cast("int"))
    # The window holds the schedule's runs, whatever the log's length.
    passed = F.max(F.when(F.col("exit_code") == 0, F.col("run_at"))).over(Window.orderBy("run_at"))
    return judged.select("run_at", "exit_code", "n_changes", "last_change", passed.alias("table_as_of"))
