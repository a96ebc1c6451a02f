"""One tagged timeline per customer across landing leads, app logins,
scorings and applications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.columns import FAR_FUTURE, UNKNOWN_TEXT, ts_lit


def customer_journey_timeline(web_leads: DataFrame, app_logins: DataFrame, scorings: DataFrame,
                              applications: DataFrame) -> DataFrame:
    def part(df, cuid, ts, kind, ref):
        return df.select(F.col(cuid).cast("string").alias("cuid"), ts.cast("timestamp_ntz").alias("event_ts"),
                         F.lit(kind).alias("kind"), ref.cast("string").alias("ref"))

    parts = [
        part(web_leads, "id_cuid", F.col("created_on"), "web_lead", F.col("product")),
        part(app_logins, "cuid", F.col("login_date"), "app_login", F.col("app")),
        part(scorings, "id_cuid", F.col("dtime_apl_bod0"), "scoring", F.col("skf_approval_process_head")),
        part(applications.where(F.col("dtime_apl_bod01") != ts_lit(FAR_FUTURE)), "id_cuid",
             F.col("dtime_apl_bod01"), "application", F.col("skp_credit_case")),
    ]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return allp.where(F.col("cuid").isNotNull() & (F.col("cuid") != UNKNOWN_TEXT)).distinct()
