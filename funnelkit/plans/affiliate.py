"""Affiliate pay-later reporting: leads from the affiliate landing page,
confirmed by the affiliate network's app clicks, matched to scorings and
contracts of the onboarding partner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.config import RULES, BusinessRules
from funnelkit.functions.columns import UNKNOWN_TEXT, day_of, indicator, null_if, null_if_date, parse_timestamp, recode
from funnelkit.functions.json_fields import flatten_json
from funnelkit.operators.ranking import top_per_group
from funnelkit.plans.funnel import stitch_full_outer

# Top-level keys of an affiliate lead document.
LEAD_KEYS = ("phone_number", "lead_timestamp", "system_source", "utm_id", "utm_source", "utm_medium",
             "utm_campaign", "utm_term", "utm_content", "clickid")


def paylater_leads(lead_raw: DataFrame) -> DataFrame:
    """Ten lead columns from each JSON document; the time is local and not shifted."""
    fields = flatten_json(lead_raw, "json_data", {k: k for k in LEAD_KEYS})
    return fields.withColumn("lead_timestamp", parse_timestamp("lead_timestamp")).select(*LEAD_KEYS)


def lead_identity_match(leads: DataFrame, contacts: DataFrame) -> DataFrame:
    """Leads resolved to customers by exact phone number; shared phones fan out."""
    c = contacts.select(F.col("text_phone_mobile_primary").alias("_phone"), "id_cuid")
    j = leads.join(c, leads["phone_number"] == c["_phone"])
    return j.select("phone_number", "lead_timestamp", "utm_source", "clickid", "id_cuid")


def partner_funnel(scorings: DataFrame, applications: DataFrame, rules: BusinessRules = RULES) -> DataFrame:
    """Pay-later scorings and contracts stitched on offer id, labelled by onboarding partner.

    Only scorings from a partner's trigger source can match; the guard sits in
    the join condition, so other rows of both sides stay unmatched.
    """
    codes = [c for c, _ in rules.paylater_partners]
    s = scorings.where(F.col("text_apl_bod0_offer_type") == "BNPL").select(
        F.col("id_cuid").alias("_s_cuid"), F.col("skf_approval_process_head").alias("_s_head"),
        F.col("dtime_apl_bod0").alias("_s_time"), F.col("num_apl_f_bod0_approved").alias("_s_approved"),
        F.col("text_apl_bod0_trigger_source").alias("_s_source"), F.col("id_ca_off").alias("_s_offer"))
    c = applications.where(F.col("code_apl_prod_gr") == "BNPL").select(
        F.col("id_cuid").alias("_c_cuid"), "skp_credit_case", "num_apl_contract",
        null_if_date("dtime_apl_bod02").alias("_c_bod02"), null_if_date("dtime_apl_approve").alias("_c_approve"),
        null_if_date("dtime_apl_sign").alias("_c_sign"), F.col("text_contract_status").alias("_c_status"),
        F.col("code_salesroom_onboarding").alias("_c_salesroom"), F.col("id_ca_off_bnpl").alias("_c_offer"))
    # Only scorings of a partner trigger source can match.
    j = stitch_full_outer(s, c, ["_s_offer"], ["_c_offer"], left_guard=F.col("_s_source").isin(*codes))
    scoring_date = F.coalesce(F.col("_s_time"), F.col("_c_bod02"), F.col("_c_sign"))
    approved = F.when(F.col("_s_time").isNull() & F.col("_c_bod02").isNotNull(), F.lit(1)).otherwise(F.col("_s_approved"))
    partner = F.coalesce(recode("_c_salesroom", rules.paylater_partners), recode("_s_source", rules.paylater_partners))
    return j.select(
        F.coalesce(F.col("_s_cuid"), F.col("_c_cuid")).alias("cuid"),
        F.coalesce(F.col("_s_head").cast("string"), F.col("num_apl_contract")).alias("scoring_id"),
        "skp_credit_case", F.col("num_apl_contract").alias("contract_account_number"),
        scoring_date.alias("date_scoring"), F.col("_c_bod02").alias("date_2bod"),
        F.col("_c_approve").alias("date_2bod_approved"), F.col("_c_sign").alias("date_signed"),
        approved.alias("flag_scoring_approved_bnpl"),
        indicator(F.col("_c_status").isin("Active", "Signed")).alias("f_sign_active_contract"),
        partner.alias("partner"))


def affiliate_app_clicks(events: DataFrame, app_logins: DataFrame, rules: BusinessRules = RULES) -> DataFrame:
    """The affiliate network's last app-login click per customer and day."""
    e = events.where((F.col("event_name") == "DAS001") & (F.col("media_source") == rules.affiliate_media_source)
                     & (day_of("event_time") >= F.lit(rules.affiliate_since))).select(
        "customer_user_id", "event_time", "media_source", "click_id", day_of("event_time").alias("dateid"))
    lg = app_logins.where((F.col("app") == "GMA") & F.col("cuid").isNotNull()).select("sourceid", "login_date", "cuid")
    j = e.join(lg, (e["customer_user_id"] == lg["sourceid"]) & (e["dateid"] == lg["login_date"]))
    last = top_per_group(j.select("dateid", "cuid", "event_time", "media_source", "click_id"),
                         ["cuid", "dateid"], [F.col("event_time").desc_nulls_first()])
    return last.where(F.length("cuid") < 13).select(
        "dateid", "cuid", null_if("media_source", UNKNOWN_TEXT).alias("media_source"),
        null_if("click_id", UNKNOWN_TEXT).alias("clickid"))


def affiliate_leads(leads: DataFrame, contacts: DataFrame, clicks: DataFrame,
                         rules: BusinessRules = RULES) -> DataFrame:
    """The day's last eligible affiliate lead per customer, with its confirming click.

    Leads are matched to customers by exact phone.  The day's last lead is
    chosen before the click test, so a later app lead without a click hides an
    earlier web lead.
    """
    c = contacts.select(F.col("text_phone_mobile_primary").alias("_phone"), "id_cuid")
    m = leads.join(c, leads["phone_number"] == c["_phone"])
    source = F.replace(F.col("utm_source"), F.lit("direct_"), F.lit(""))
    app = list(rules.affiliate_app_sources)
    platform = F.when(source.isin(*app), F.lit("HAPP")).when(source == rules.affiliate_web_source, F.lit("Web"))
    ld = (m.where(day_of("lead_timestamp") >= F.lit(rules.affiliate_since))
          .select("lead_timestamp", platform.alias("platform"), source.alias("utm_source"),
                  F.col("clickid").alias("lead_clickid"), "utm_term", "utm_content", F.col("id_cuid").alias("cuid"))
          .where(F.col("platform").isNotNull()).distinct()
          .withColumn("lead_date", day_of("lead_timestamp")))
    last = top_per_group(ld, ["cuid", "lead_date"], [F.col("lead_timestamp").desc_nulls_first()])
    k = clicks.select(F.col("cuid").alias("_k_cuid"), F.col("dateid").alias("_k_date"),
                      F.col("media_source").alias("_k_source"), F.col("clickid").alias("_k_click"))
    is_app = F.col("utm_source").isin(*app)
    j = last.join(k, (last["cuid"] == k["_k_cuid"]) & (last["lead_date"] == k["_k_date"]) & is_app, "left")
    keep = ((F.col("cuid") != "-1")
            & ((F.col("utm_source") == rules.affiliate_web_source)
               | (is_app & (F.col("_k_source") == rules.affiliate_media_source))))
    return j.where(keep).select(
        "lead_date", "cuid", "platform", "utm_source", F.col("_k_source").alias("media_source"), "utm_term",
        "utm_content", F.when(is_app, F.col("_k_click")).otherwise(F.col("lead_clickid")).alias("clickid"))


def affiliate_report(partner_rows: DataFrame, leads: DataFrame, rules: BusinessRules = RULES) -> DataFrame:
    """Per confirmed lead click: whether it became a scoring, a qualified lead and a contract."""
    p = partner_rows.where((F.col("partner") == rules.affiliate_partner)
                           & (day_of("date_scoring") >= F.lit(rules.affiliate_since)))
    p = p.select(F.col("cuid").alias("_p_cuid"), day_of("date_scoring").alias("_p_day"), "date_scoring",
                 "flag_scoring_approved_bnpl", "date_signed")
    j = p.join(leads, (p["_p_cuid"] == leads["cuid"]) & (p["_p_day"] == leads["lead_date"]))
    return j.select(
        F.col("_p_day").alias("created_on"), "platform",
        F.when(F.col("platform") == "HAPP", F.col("media_source")).otherwise(F.col("utm_source")).alias("source"),
        "utm_term", "utm_content", "clickid",
        indicator(F.col("date_scoring").isNotNull()).alias("f_lead"),
        indicator(F.col("flag_scoring_approved_bnpl") == 1).alias("f_qualified_lead"),
        indicator(F.col("date_signed").isNotNull()).alias("f_contract"))
