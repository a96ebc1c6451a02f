"""Keyed upsert (merge) of a batch into a versioned Parquet table.

Parquet has no ``MERGE``; the merge is expressed as DataFrame work and the
result published as a new version:

    new = target  LEFT ANTI JOIN  batch  ON key <=> key      (rows the batch does not touch)
          UNION ALL batch                                      (updated and inserted rows)

Keys compare null-safe, so rows with NULL key parts are updated, not
re-inserted.  Rows are never deleted.  The batch is first reduced to one row
per key (the newest by ``order_by`` when given), so replaying a batch changes
nothing.  Both sides are shuffled on the key once; on a cluster the
anti-join is a sort-merge join whose partitions spill as needed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators.ranking import top_per_group
from funnelkit.operators.storage import VersionedTable, folder_names


def one_per_key(batch: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()) -> DataFrame:
    """One row per key (null-safe); the first under ``order_by``, else a fixed one.

    Without an order the row with the greatest remaining values is kept: one
    aggregation per key with map-side reduction, whose answer does not depend
    on task order, so a task retried after an executor loss picks the same row.
    With an order, a ranked window keeps one candidate per key and map task
    before the shuffle.
    """
    if not order_by:
        return pick_per_key(batch, keys)
    return top_per_group(batch, list(keys), list(order_by))


def pick_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key (NULL keys group together): the greatest row by its other columns."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.distinct()
    picked = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in rest])).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns])


def merge_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str],
               keep: str = "batch", order_by: Sequence[Column] = (),
               replace: Sequence[str] | None = None) -> DataFrame:
    """The merged rows of ``target`` and ``batch`` (a pure DataFrame transformation).

    ``keep='batch'`` lets a batch row replace the stored row of its key.  With
    ``keep='ordered'`` the row that comes first under ``order_by`` wins, whether
    stored or new (e.g. the latest extraction).  ``replace`` names fewer columns
    than the key where a batch holds all current rows of, say, one user: every
    stored row of that user gives way to them.
    """
    keys = list(keys)
    batch = batch.select(*target.columns) if target.columns else batch
    if keep == "ordered":
        return one_per_key(target.unionByName(batch), keys, order_by)
    batch = one_per_key(batch, keys, order_by)
    by = list(replace or keys)
    cond = reduce(lambda a, b: a & b, [target[k].eqNullSafe(batch[k]) for k in by])
    untouched = target.join(batch.select(*by), cond, "left_anti")
    return untouched.unionByName(batch)


def merge_upsert(table: VersionedTable, batch: DataFrame, keys: Sequence[str],
                 keep: str = "batch", order_by: Sequence[Column] = (),
                 partition_by: list[str] | None = None, replace: Sequence[str] | None = None) -> DataFrame:
    """Merge ``batch`` into ``table`` and publish the result as a new version.

    Returns the table's new content.  A failed run leaves the previous version
    current.
    """
    if not table.exists():
        merged = one_per_key(batch, keys, order_by)
    else:
        merged = merge_rows(table.read(), batch, keys, keep=keep, order_by=order_by, replace=replace)
    table.publish(merged, partition_by=partition_by)
    return table.read()


def full_refresh(table: VersionedTable, df: DataFrame,
                 partition_by: list[str] | None = None) -> DataFrame:
    """Rebuild the table from ``df`` alone, discarding earlier rows."""
    table.publish(df, partition_by=partition_by)
    return table.read()


class PartitionedTable:
    """A Parquet table kept by day, where the merge key determines the day
    (e.g. the event day of an event-time key).

    Every merge writes the days it touches into a folder of its own, and then
    publishes a new list of days, each with the folder that holds its current
    rows.  That list is a small versioned table, so readers see either all days
    of a merge or none, and a merge stopped at any point leaves the table as it
    was: folders that no list names are never read, and a rerun starts afresh.
    Untouched days are neither read nor written.
    """

    part_type = "date"

    def __init__(self, spark: SparkSession, path: str, day_col: str, sort_by: Sequence[str] = ()):
        """``sort_by`` orders the rows inside files, so that filters on these columns skip parts of them."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.day_col = day_col
        self.sort_by = list(sort_by)
        self._days = VersionedTable(spark, f"{self.path}/days")
        self._listed: tuple[int | None, dict[str, str]] = (None, {})

    def exists(self) -> bool:
        return self._days.exists()

    def _current(self) -> dict[str, str]:
        """Folder name of each day (``event_date=2024-03-01``) -> the write that holds its rows."""
        version = self.current_version()
        if version != self._listed[0]:
            self._listed = version, {r["day"]: r["write"] for r in self._days.read().collect()}
        return dict(self._listed[1])

    def current_version(self) -> int | None:
        return self._days.current_version()

    def _load(self, days: dict[str, str]) -> DataFrame:
        base = f"{self.path}/rows"
        df = self.spark.read.option("basePath", base).parquet(*[f"{base}/write={w}/{d}" for d, w in sorted(days.items())])
        return df.drop("write").withColumn(self.day_col, F.col(self.day_col).cast(self.part_type))

    def read(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """All rows, or those of the days from ``first`` to ``last``, of which alone the folders are read.

        A FileNotFoundError if no row was ever merged.
        """
        days = self._current()
        if not days:
            raise FileNotFoundError(f"no rows in {self.path}")
        if first or last:
            low, high = (f"{self.day_col}={d}" for d in (first or dt.date.min, last or dt.date.max))
            wanted = {d: w for d, w in days.items() if low <= d <= high}
            if not wanted:
                return self._load(dict([next(iter(days.items()))])).limit(0)
            days = wanted
        return self._load(days)

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write ``rows`` by day into a new folder and list the days it holds.

        Rebalancing on the day lets adaptive execution size the files: a heavy
        day is split and light ones are packed, instead of one file per task and day.
        """
        write = f"w-{uuid.uuid4().hex}"
        folder = f"{self.path}/rows/write={write}"
        rows = rows.hint("rebalance", self.day_col)
        if self.sort_by:
            rows = rows.sortWithinPartitions(self.day_col, *self.sort_by)
        rows.write.partitionBy(self.day_col).parquet(folder)
        return {name: write for name in folder_names(self.spark, folder) if name.startswith(f"{self.day_col}=")}

    def merge(self, batch: DataFrame, keys: Sequence[str], unique: bool = False, keep: str = "batch",
              order_by: Sequence[Column] = ()) -> None:
        """Merge ``batch`` on ``keys``; ``unique`` says that it already has one row per key, the rest is that of ``merge_rows``.

        The batch is computed once.  Days that the table lacks take its rows as
        written; only days that both sides hold are read again and joined.
        """
        current = self._current()
        new = self._write(batch if unique else one_per_key(batch, keys, order_by))
        both = {d: w for d, w in new.items() if d in current}
        if both:
            stored = self._load({d: current[d] for d in both})
            new |= self._write(merge_rows(stored, self._load(both), keys, keep, order_by))
        if new:
            self._publish(current | new)

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows``, one per key, the table's whole content; until all are written the old rows stay current."""
        self._publish(self._write(rows))

    def _publish(self, days: dict[str, str]) -> None:
        version = self._days.publish(self.spark.createDataFrame(sorted(days.items()), "day string, write string").coalesce(1))
        self._listed = version, dict(days)


class BucketedTable(PartitionedTable):
    """A keyed table whose rows are dealt into buckets by a hash of the key, for keys that determine no day.

    A merge writes the buckets that hold a key of the batch and leaves the files
    of all others as they are.  The number of buckets is fixed when the table is made and is part of
    the bucket column's name; choose it so that a bucket has some hundred megabytes.
    """

    part_type = "int"

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = 16):
        super().__init__(spark, path, "")
        self.keys = list(keys)
        first = next(iter(self._current()), f"bucket_of_{buckets}=")
        self.day_col = first.partition("=")[0]
        self.buckets = int(self.day_col.rpartition("_")[2])

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(self.day_col, F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))

    def read(self) -> DataFrame:
        return super().read().drop(self.day_col)

    def upsert(self, batch: DataFrame, order_by: Sequence[Column] = (), keep: str = "batch") -> DataFrame:
        """Merge ``batch`` on the table's key, null-safe; returns the table's new content."""
        self.merge(self._dealt(one_per_key(batch, self.keys, order_by)), self.keys, unique=True, keep=keep, order_by=order_by)
        return self.read()

    def rebuild(self, rows: DataFrame) -> DataFrame:
        """Make ``rows``, one per key, the whole content; returns it."""
        self.replace(self._dealt(rows))
        return self.read()
