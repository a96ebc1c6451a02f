"""Exports: saved audiences and text reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from funnelkit.operators.storage import VersionedTable


def _as_text(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def export_text_report(df: DataFrame, target: VersionedTable) -> DataFrame:
    """Replace a shared report with a header row and every cell as text (no column limit).

    NULL is written as an empty cell.  The report is published as a whole new
    version, so readers never see a partial report.  Returns the report read back.
    """
    text = _as_text(df)
    target.fmt = "csv"
    # Quoted cells keep their white space and line feeds.
    cells = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    target.write_options = {**cells, "quoteAll": "true", "nullValue": "", "emptyValue": ""}
    target.read_options = {**cells, "multiLine": "true"}
    target.read_schema = ", ".join(f"`{c}` string" for c in text.columns)
    target.publish(text)
    return target.read()


def read_query_file(spark: SparkSession, path: str) -> str:
    """The text of a stored query; a missing file is an error."""
    rows = spark.read.text(path, wholetext=True).collect()
    if not rows:
        raise FileNotFoundError(path)
    return rows[0][0]


def export_query(spark: SparkSession, sql_path: str, target: VersionedTable) -> DataFrame:
    """Run a stored SQL text over the registered views and save its rows as Parquet."""
    text = read_query_file(spark, sql_path)
    target.publish(spark.sql(text))
    return target.read()
