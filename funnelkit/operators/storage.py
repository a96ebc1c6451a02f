"""Where jobs keep their tables, and how a table is replaced as one complete write.

Jobs write under a shared folder that every executor can reach.  That folder is
the session's ``spark.checkpoint.dir`` (the same one ``DataFrame.checkpoint``
uses), so a cluster names it once.

A *versioned table* is a folder of numbered version folders ``v=000001`` ...
Spark's Parquet writer drops ``_SUCCESS`` into a version only when the whole
job committed, so readers take the newest version that has it: a failed or
interrupted write is never visible, and the previous version stays whole.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "v="


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder (``spark.checkpoint.dir``), which checkpoints use too.

    In local mode, where driver and executors are one process, a temporary
    folder serves when none is set.
    """
    sc = spark.sparkContext
    inner = sc._jsc.sc().getCheckpointDir()
    path = spark.conf.get("spark.checkpoint.dir", None) or (inner.get() if inner.isDefined() else None)
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("spark.checkpoint.dir is not set: jobs need a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="funnelkit-work-")
    if not inner.isDefined():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared work folder, so lost executors do not recompute it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{shared_dir(spark)}/funnelkit/{job}/run-{uuid.uuid4().hex}"


def stored(df: DataFrame, folder: str) -> DataFrame:
    """``df`` computed once and read back from Parquet files in ``folder``, a new one.

    For loops that join what earlier turns left: Spark then plans each turn by
    the size of the files, while a checkpoint keeps the estimate of the plan before it, which
    joins multiply turn by turn.
    """
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``."""
    fs, jpath, _ = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    fs, jpath, jvm = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION_PREFIX):
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((int(name[len(_VERSION_PREFIX):]), done))
    return sorted(out)


class VersionedTable:
    """A Parquet table replaced by whole versions (see module docstring)."""

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet",
                 write_options: dict | None = None, read_options: dict | None = None,
                 read_schema: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fmt = fmt
        self.write_options = dict(write_options or {})
        self.read_options = dict(read_options or {})
        self.read_schema = read_schema

    def _version_path(self, n: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{n:06d}"

    def committed(self) -> list[int]:
        """Numbers of the complete versions, oldest first."""
        return [n for n, ok in _versions(self.spark, self.path) if ok]

    def next_version(self) -> int:
        """The number that the next write gets; an unfinished write keeps its own."""
        versions = _versions(self.spark, self.path)
        return (versions[-1][0] if versions else 0) + 1

    def current_version(self) -> int | None:
        done = self.committed()
        return done[-1] if done else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self) -> DataFrame:
        n = self.current_version()
        if n is None:
            raise FileNotFoundError(f"no committed version in {self.path}")
        reader = self.spark.read.format(self.fmt).options(**self.read_options)
        if self.read_schema:
            reader = reader.schema(self.read_schema)
        return reader.load(self._version_path(n))

    def read_or(self, empty_like: DataFrame) -> DataFrame:
        """The current content, or an empty frame shaped like ``empty_like``."""
        if self.exists():
            return self.read()
        return self.spark.createDataFrame([], empty_like.schema)

    def publish(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version; it becomes current once committed."""
        n = self.next_version()
        writer = df.write.mode("errorifexists").format(self.fmt).options(**self.write_options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self._version_path(n))
        return n
