"""The acquisition funnel (scoring to contract), its lower-funnel labels, and
the funnel's daily conversion counts and data-quality checks."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.config import RULES, BusinessRules
from funnelkit.functions.columns import day_of, indicator, surrogate_key, ts_lit

FUNNEL_KEY = "funnel_key"


def stitch_full_outer(left: DataFrame, right: DataFrame, lkeys: list[str], rkeys: list[str],
                      left_guard: Column | None = None, spread: int = 4096) -> DataFrame:
    """Full outer join on plain equality, keeping unmatched rows of both sides.

    A NULL key part never matches, and neither does a left row failing
    ``left_guard``.  Such rows get a non-zero salt (a hash of the row, so the
    plan stays deterministic on retries) that is part of the join key: they
    spread over ``spread`` partitions instead of piling into the one partition
    of the NULL key, and the join still runs in one pass.
    """
    def any_null(df, keys):
        return reduce(lambda a, b: a | b, [df[k].isNull() for k in keys])

    l_never = any_null(left, lkeys)
    if left_guard is not None:
        l_never = l_never | ~F.coalesce(left_guard, F.lit(False))
    l_salt = F.when(l_never, F.lit(1) + F.pmod(F.xxhash64(*[left[c] for c in left.columns]), F.lit(spread))) \
        .otherwise(F.lit(0))
    r_salt = F.when(any_null(right, rkeys), F.lit(-1) - F.pmod(F.xxhash64(*[right[c] for c in right.columns]), F.lit(spread))) \
        .otherwise(F.lit(0))
    ls = left.withColumn("_l_salt", l_salt)
    rs = right.withColumn("_r_salt", r_salt)
    cond = reduce(lambda a, b: a & b, [ls[a] == rs[b] for a, b in zip(lkeys, rkeys)]) & (ls["_l_salt"] == rs["_r_salt"])
    return ls.join(rs, cond, "full").drop("_l_salt", "_r_salt")


def acquisition_funnel(scored: DataFrame, stages: DataFrame, rules: BusinessRules = RULES) -> DataFrame:
    """Best scorings stitched to application stages: one row per distinct funnel fact, 39 columns.

    The application's customer ids win over the scoring's.  ``funnel_key`` is a
    digest of request, offer type, offer id and case id.
    """
    scored = scored.withColumnRenamed("key_skp_client", "onl_key_skp_client")
    j = stitch_full_outer(scored, stages, ["onl_bod0_key", "onl_offer_id"], ["key_skf_head_bod0", "apl_off_id"])
    channel_new = F.when((F.col("proc_bod0_channel") == "Auto") & F.col("trigger_skp_credit_type").isin(2, 3),
                         F.col("trigger_bod1_channel")).otherwise(F.col("proc_bod0_channel"))
    src = F.col("onl_bod0_trigger_source")
    digital = (F.when(src.isin(*rules.digital_trigger_sources) & F.col("proc_f_onl_sa_consult").isNull(), F.lit(1))
               .when(src.like("BNPL%"), F.lit(1))
               .when(src == "MOMO", F.lit(1))
               .when((F.col("proc_bod0_channel") == "Auto") & F.col("proc_bod01_channel").isin("GMA", "Mobile App", "Web")
                     & ~F.col("apl_consult_channel").isin("SA", "DSA", "TLS"), F.lit(1))
               .when((F.col("proc_bod01_channel") == "EPOS") & F.col("bod01_code_employee_consult").isin(*rules.epos_api_users),
                     F.lit(1))
               .otherwise(F.lit(0)))
    out = j.select(
        "date_bod0", "dtm_bod0", "onl_bod0_trigger_source", "onl_bod0_trigger_type", "onl_bod0_key",
        "onl_bod0_offer_type", "onl_bod0_f_approved", "onl_bod0_f_otp", "proc_bod0_channel",
        "cli_f_new_existent_bod0", "proc_f_onl_sa_consult", "proc_onl_sa_code", "onl_bod0_f_base", "onl_offer_id",
        channel_new.alias("proc_bod0_channel_new"),
        "key_skp_credit_case",
        F.coalesce(F.col("key_id_cuid"), F.col("onl_id_cuid")).alias("key_id_cuid"),
        "prod_code_gr", "date_bod01_bod02", "date_bod01", "date_bod02", "date_sign", "date_cancel",
        "mins_bod1_bod2", "apl_f_bod1_base", "apl_f_bod1_approve", "apl_f_bod2_base", "apl_f_bod2_approve",
        "fin_tenor", "fin_final_volume", "proc_bod01_channel", "proc_bod02_channel", "proc_sign_channel",
        "key_bsl_contract_number", "key_skp_salesroom_appl_created",
        F.coalesce(F.col("key_skp_client"), F.col("onl_key_skp_client")).alias("key_skp_client"),
        digital.alias("digital_flag_initiated"), "apl_consult_channel",
        surrogate_key("onl_bod0_key", "onl_bod0_offer_type", "onl_offer_id", "key_skp_credit_case").alias(FUNNEL_KEY),
    )
    return out.distinct()


def newest_scoring() -> list[Column]:
    """The order in which funnel rows of one key are preferred."""
    return [F.col("dtm_bod0").desc_nulls_first()]


def funnel_lookback(funnel: DataFrame, as_of: dt.datetime, days: int = 14) -> DataFrame:
    """Rows of an incremental run: any stage date within ``days`` of ``as_of``."""
    cutoff = ts_lit(as_of - dt.timedelta(days=days))
    return funnel.where((F.col("date_bod01_bod02") >= cutoff) | (F.col("date_bod0") >= cutoff))


def lower_funnel(funnel: DataFrame, rules: BusinessRules = RULES) -> DataFrame:
    """Funnel rows of the marketed products with platform, product family,
    online-sale, cancellation and agent flags, and the app touch day."""
    kept = list(rules.lower_funnel_products)
    f = funnel.where(F.col("onl_bod0_offer_type").isin(*kept) | F.col("prod_code_gr").isin(*kept))
    ch, ch1, code = F.col("proc_bod0_channel"), F.col("proc_bod01_channel"), F.col("proc_onl_sa_code")
    no_agent = code.isNull() | (code == rules.onboarding_code)
    online = (F.when(ch.isin("BNPL", "GMA", "Mobile App", "MOMO", "Web") & code.isNull(), F.lit(1))
              .when((ch == "Auto") & ch1.isin("GMA", "Mobile App"), F.lit(1)).otherwise(F.lit(0)))
    platform = (F.when(ch.isin("Web", "Web CC") & no_agent, F.lit("Web"))
                .when((ch == "Mobile App") & no_agent, F.lit("CAPP"))
                .when((ch == "GMA") & no_agent, F.lit("HAPP"))
                .when(ch.isin("BNPL", "MOMO") & no_agent, F.lit("Others"))
                .when((ch == "Auto") & (ch1 == "Mobile App"), F.lit("CAPP"))
                .when((ch == "Auto") & (ch1 == "GMA"), F.lit("HAPP"))
                .otherwise(F.lit("Others")))
    ot = F.col("onl_bod0_offer_type")
    product = (F.when(ot.isin(*rules.cashloan_types), F.lit("Cashloan")).when(ot.isin(*rules.card_types), F.lit("Card"))
               .when(ot == "BNPL", F.lit(rules.paylater_label)).otherwise(ot))
    app_touch = (F.when((ch == "GMA") & code.isNull(), F.col("date_bod0"))
                 .when((ch == "Auto") & (ch1 == "GMA"), F.col("date_bod01")))
    return f.select(
        F.col(FUNNEL_KEY), F.coalesce(F.col("date_bod0"), F.col("date_bod01_bod02")).alias("date_bod0"),
        "date_bod01", "date_bod02", "date_sign", "onl_bod0_offer_type", "proc_bod0_channel", "proc_bod01_channel",
        "proc_bod02_channel", "proc_sign_channel", "prod_code_gr", "onl_bod0_f_approved", "apl_f_bod1_base",
        "apl_f_bod1_approve", "apl_f_bod2_base", "apl_f_bod2_approve", F.col("fin_final_volume").alias("volume"),
        F.col("cli_f_new_existent_bod0").alias("customer_type"), F.col("key_id_cuid").cast("string").alias("cuid"),
        "onl_bod0_key", "key_bsl_contract_number", "onl_offer_id",
        indicator(F.col("date_cancel").isNotNull()).alias("f_cancel"),
        indicator(code.isNotNull()).alias("f_proc_onl_sa_code"),
        online.alias("f_ini_onl_sale"), platform.alias("platform_onl_sale"), product.alias("product_type"),
        app_touch.alias("date_gma_first_touchpoint"),
    ).distinct()


def funnel_conversion_daily(scorings: DataFrame, links: DataFrame, applications: DataFrame) -> DataFrame:
    """Daily requests, approved requests, linked applications and signed contracts per scoring channel.

    Requests and applications are reduced to one flag row each before the
    join, so repeated rows never count twice and the join does not fan out.
    """
    req = (scorings.groupBy(day_of("apl_bod0_dtm").alias("date_bod0"), "apl_bod0_channel", "skf_approval_process_head")
           .agg(F.max(indicator(F.col("apl_f_bod0_approved") == 1)).alias("_approved")))
    signed = (applications.groupBy("skp_credit_case")
              .agg(F.max(indicator(F.col("apl_sign_dtm").isNotNull())).alias("_signed")))
    linked = (links.where(F.col("skf_approval_process_head").isNotNull())
              .select(F.col("skf_approval_process_head").alias("_head"), "skp_credit_case").distinct()
              .join(signed, "skp_credit_case", "left"))
    per_req = req.groupBy("date_bod0", "apl_bod0_channel").agg(
        F.count(F.lit(1)).alias("n_requests"), F.sum("_approved").cast("bigint").alias("n_approved_requests"))
    apps = (req.select("date_bod0", "apl_bod0_channel", "skf_approval_process_head")
            .join(linked, F.col("skf_approval_process_head") == F.col("_head"))
            .select("date_bod0", "apl_bod0_channel", "skp_credit_case", "_signed").distinct()
            .groupBy("date_bod0", "apl_bod0_channel", "skp_credit_case").agg(F.max("_signed").alias("_signed"))
            .groupBy("date_bod0", "apl_bod0_channel")
            .agg(F.count(F.lit(1)).alias("n_applications"), F.sum(F.coalesce("_signed", F.lit(0))).cast("bigint").alias("n_signed")))
    out = per_req.join(apps, per_req["date_bod0"].eqNullSafe(apps["date_bod0"])
                     & per_req["apl_bod0_channel"].eqNullSafe(apps["apl_bod0_channel"]), "left")
    return out.select(per_req["date_bod0"], per_req["apl_bod0_channel"], "n_requests", "n_approved_requests",
                      F.coalesce(apps["n_applications"], F.lit(0)).alias("n_applications"),
                      F.coalesce(apps["n_signed"], F.lit(0)).alias("n_signed"))
