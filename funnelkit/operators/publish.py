"""Publishing batches only after their keys have passed a check.

Batches are written out of readers' sight first.  While that happens every row learns how
often its batch holds its key, so the check afterwards reads two small columns and not the batch again.
Batches that pass are merged into the published table, and readers get the result in one step;
batches that fail are quarantined whole and are not tried again.

The decisions are written before the table is switched and name the version they belong to.
They count once that version is complete, so a run that was stopped is simply repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.operators.storage import VersionedTable

BATCH, VERSION = "_batch", "_version"


class CheckedTable:
    """A table below ``path`` with one row per key, fed by batches of rows that ``batch`` (a column) tells apart and orders."""

    def __init__(self, spark: SparkSession, path: str, key: str, batch: str, measure: str):
        """``measure`` is a numeric column whose sum over the table is reported."""
        self.spark, self.path, self.key, self.batch, self.measure = spark, path.rstrip("/"), key, batch, measure
        self.published, self.quarantine, self.log = (VersionedTable(spark, f"{self.path}/{t}") for t in ("published", "quarantine", "log"))

    def _decided(self, table: VersionedTable) -> DataFrame | None:
        """The rows of a table that belong to complete versions of the published one."""
        return table.read().where(F.col(VERSION).isin(self.published.committed())) if table.exists() else None

    def read(self) -> DataFrame:
        """The published rows."""
        return self.published.read().drop(BATCH)

    def quarantined(self) -> DataFrame:
        return self._decided(self.quarantine).drop(VERSION)

    def decisions(self) -> DataFrame:
        """One row per batch: its rows, repeated keys, whether it was published, and the table's rows and sum after it."""
        return self._decided(self.log).drop(VERSION)

    def add(self, rows: DataFrame) -> DataFrame:
        """Check all batches in ``rows`` that were not decided before, publish or quarantine each, and return all decisions."""
        log = self._decided(self.log)
        if log is not None:
            rows = rows.join(log.select(F.col(self.batch).alias("_known")), F.col(self.batch) == F.col("_known"), "left_anti")
        same = Window.partitionBy(self.batch, self.key)
        staged = VersionedTable(self.spark, f"{self.path}/staged-{uuid.uuid4().hex}")
        # Rows of a batch with one key are equal in rank, so counting the first of each counts keys.
        staged.publish(rows.withColumns({"_copies": F.count("*").over(same), "_place": F.row_number().over(same.orderBy(F.lit(0)))}))
        staged = staged.read()
        audit = staged.groupBy(self.batch).agg(F.count("*").alias("n_rows"), F.count_if((F.col("_copies") > 1) & (F.col("_place") == 1)).alias("repeated_keys"))
        audit = audit.withColumn("published", (F.col("repeated_keys") == 0).cast("int"))
        judged = staged.drop("_copies", "_place").join(audit.select(F.col(self.batch).alias(BATCH), "published"), F.col(self.batch) == F.col(BATCH))
        passed, failed = (judged.where(F.col("published") == p).drop("published") for p in (1, 0))

        stored = self.published.read() if self.published.exists() else passed.limit(0)
        history = passed.withColumn("_new", F.lit(1)).unionByName(stored.withColumn("_new", F.lit(0)))
        # What each batch adds to the table, and what it takes the place of.
        by_key = Window.partitionBy(self.key).orderBy("_new", BATCH)
        value = F.coalesce(self.measure, F.lit(0)).cast("decimal(28,2)")
        steps = history.select("_new", BATCH, F.lag(F.lit(0), 1, 1).over(by_key).alias("_more"), (value - F.coalesce(F.lag(value).over(by_key), F.lit(0))).alias("_change"))
        added = steps.where("_new = 1").groupBy(BATCH).agg(F.sum("_more").alias("_more"), F.sum("_change").alias("_change"))
        before = stored.agg(F.count("*").alias("_rows"), F.coalesce(F.sum(value), F.lit(0)).alias("_sum"))
        # One row per batch, whatever the batches hold.
        so_far = Window.orderBy(self.batch)
        decided = audit.join(added, F.col(self.batch) == F.col(BATCH), "left").crossJoin(before).select(
            self.batch, "n_rows", "repeated_keys", "published",
            (F.col("_rows") + F.coalesce(F.sum("_more").over(so_far), F.lit(0))).alias("table_rows"),
            (F.col("_sum") + F.coalesce(F.sum("_change").over(so_far), F.lit(0))).cast("decimal(28,2)").alias("table_volume"))

        version = F.lit(self.published.next_version())
        for table, more in ((self.log, decided), (self.quarantine, failed.drop(BATCH))):
            known, more = self._decided(table), more.withColumn(VERSION, version)
            table.publish(more if known is None else known.unionByName(more))
        last = F.row_number().over(Window.partitionBy(self.key).orderBy(F.desc("_new"), F.desc(BATCH)))
        self.published.publish(history.withColumn("_last", last).where(F.col("_last") == 1).drop("_last", "_new"))
        return self.decisions()
