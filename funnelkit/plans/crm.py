"""CRM staging: cleaned applications, scorings, offers and the offer bridge,
and the scoring-side steps of the acquisition funnel.

Rules read the raw values of a row: every cleaned column is computed in a single
``select`` from the raw columns, never from an already-cleaned column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.config import DEFAULT_AS_OF, RULES, BusinessRules
from funnelkit.functions.columns import (
    FAR_FUTURE, FAR_PAST, UNKNOWN_TEXT, day_of, indicator, minutes_between,
    null_if, null_if_date, recode, ts_lit,
)
from funnelkit.operators.joins import left_join_spread
from funnelkit.operators.ranking import top_per_group

STAGE_TIMES = ("bod01", "bod02", "bod01_bod02", "approve", "reject", "sign", "cancel")


def rolling_filter(df: DataFrame, ts: str, as_of: dt.datetime, days: int) -> DataFrame:
    """Rows whose ``ts`` is within ``days`` before ``as_of`` (no upper bound)."""
    return df.where(F.col(ts) >= ts_lit(as_of - dt.timedelta(days=days)))


def _before_far_future(c: str) -> Column:
    return F.col(c) < ts_lit(FAR_FUTURE)


# ---------------------------------------------------------------- applications

def clean_applications(applications: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                       rules: BusinessRules = RULES, extra: bool = False) -> DataFrame:
    """Recent applications with sentinels nulled, robot channels and stage flags repaired.

    ``extra`` keeps the salesroom and the time of the update, used downstream.
    """
    a = rolling_filter(applications, "dtime_updated", as_of, rules.crm_horizon_days)
    robot = F.lit(rules.app_robot_employee)

    def robot_or(emp: str, label: str, channel: str, null_unknown: bool) -> Column:
        raw = F.col(channel)
        base = null_if(raw, UNKNOWN_TEXT) if null_unknown else raw
        return F.when(F.col(emp) == robot, F.lit(label)).otherwise(base)

    bod02_reached = _before_far_future("dtime_apl_bod02")

    def lift_stage1(flag: str) -> Column:
        return F.when((F.col(flag) == 0) & bod02_reached, F.lit(1)).otherwise(F.col(flag))

    bnpl_decided = (F.col("code_apl_prod_gr") == "BNPL") & (
        _before_far_future("dtime_apl_approve") | _before_far_future("dtime_apl_reject"))
    bod2_base = F.when((F.col("nflag_apl_f_bod2_approve") == 1) | bnpl_decided, F.lit(1)) \
        .otherwise(F.col("nflag_apl_f_bod2_base"))

    cols = [
        F.col("skp_credit_case"), F.col("skp_client"), F.col("id_cuid"), F.col("skp_credit_type"),
        F.col("num_apl_contract").alias("apl_contract_num"),
        null_if("code_apl_prod_gr", UNKNOWN_TEXT).alias("apl_prod_code_gr"),
        F.col("amt_apl_vol").alias("apl_vol"), F.col("cnt_apl_tenor").alias("apl_tenor"),
        *[null_if_date(f"dtime_apl_{s}").alias(f"apl_{s}_dtm") for s in STAGE_TIMES],
        null_if("text_apl_bod01_channel", UNKNOWN_TEXT).alias("apl_bod01_channel"),
        robot_or("skp_employee_apl_bod02", "MOBILE_APP", "text_apl_bod02_channel", True).alias("apl_bod02_channel"),
        robot_or("skp_employee_apl_sign", "ESIGN", "text_apl_sign_channel", True).alias("apl_sign_channel"),
        robot_or("skp_employee_apl_consult", "MOBILE_APP", "text_apl_consult_channel", False).alias("apl_consult_channel"),
        F.col("skp_employee_apl_bod02").alias("apl_bod02_skp_employee"),
        F.col("skp_employee_apl_sign").alias("apl_sign_skp_employee"),
        F.col("skp_employee_apl_consult").alias("apl_consult_skp_employee"),
        lift_stage1("nflag_apl_f_bod1_base").alias("apl_f_bod1_base"),
        lift_stage1("nflag_apl_f_bod1_approve").alias("apl_f_bod1_approve"),
        bod2_base.alias("apl_f_bod2_base"),
        F.col("nflag_apl_f_bod2_approve").alias("apl_f_bod2_approve"),
    ]
    if extra:
        cols += [F.col("skp_salesroom_appl_created"), F.col("dtime_updated")]
    return a.select(*cols)


# -------------------------------------------------------------------- scorings

def clean_scorings(scorings: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                   rules: BusinessRules = RULES) -> DataFrame:
    """Recent scorings: sentinels nulled, bulk imports dropped, types and flags corrected."""
    s = rolling_filter(scorings, "dtime_updated", as_of, rules.crm_horizon_days)
    after_cutover = F.col("dtime_apl_bod0") >= ts_lit(rules.card_cutover)
    bulk_import = F.col("name_apl_bod0_offer").like("%BI_IMPORT%") & after_cutover
    s = s.where(~F.coalesce(bulk_import, F.lit(False)))

    src, limit_type = F.col("text_apl_bod0_trigger_source"), F.col("text_output_limit_type")
    trigger_type = F.when(src == "LP_CC", F.lit("WEB")).otherwise(F.col("text_apl_bod0_trigger_type"))
    offer_type = F.when(after_cutover & (F.col("text_apl_bod0_offer_type") == "CCX") & (limit_type == "CCW"),
                        F.lit("CC_SC")).otherwise(F.col("text_apl_bod0_offer_type"))
    raw_base = F.col("num_apl_f_bod0_base")
    base = (F.when((raw_base == 0) & (src == "HOMEX_TW") & (limit_type == "CD"), F.lit(1))
            .when(after_cutover & limit_type.isin("CCW", "CCX", "BNPL"), F.lit(1))
            .when(F.col("amt_apl_bod0_limit_max") > 0, F.lit(1))
            .otherwise(raw_base))
    return s.select(
        F.col("skf_approval_process_head"),
        F.col("dtime_apl_bod0").alias("apl_bod0_dtm"),
        null_if("id_cuid", UNKNOWN_TEXT).alias("id_cuid"),
        F.col("skp_client"),
        null_if("id_ca", UNKNOWN_TEXT).alias("ca_id"),
        null_if("id_ca_off", UNKNOWN_TEXT).alias("ca_off_id"),
        null_if("name_apl_bod0_offer", UNKNOWN_TEXT).alias("apl_bod0_offer_name"),
        offer_type.alias("apl_bod0_offer_type"),
        F.col("text_apl_bod0_channel").alias("apl_bod0_channel"),
        null_if(src, UNKNOWN_TEXT).alias("apl_bod0_trigger_source"),
        trigger_type.alias("apl_bod0_trigger_type"),
        F.col("num_apl_f_bod0_approved").alias("apl_f_bod0_approved"),
        F.col("num_apl_f_bod0_otp").alias("apl_f_bod0_otp"),
        base.alias("apl_f_bod0_base"),
        F.col("amt_apl_bod0_limit_max").alias("apl_bod0_max_limit"),
        null_if("id_limit_bulk", UNKNOWN_TEXT).alias("id_limit_bulk"),
        null_if(limit_type, UNKNOWN_TEXT).alias("output_limit_type"),
        null_if("text_apl_contract_num", UNKNOWN_TEXT).alias("apl_contract_num"),
        null_if("code_apl_bod0_sa", UNKNOWN_TEXT).alias("apl_bod0_sa_code"),
        null_if_date("date_apl_last_active", FAR_PAST).alias("apl_last_active_dt"),
        null_if("nflag_apl_f_active_bnpl", -1).alias("flag_apl_f_active_bnpl"),
    )


# ---------------------------------------------------------------------- offers

def clean_offers(offers: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                 rules: BusinessRules = RULES) -> DataFrame:
    o = rolling_filter(offers, "dtime_updated", as_of, rules.offer_horizon_days)
    return o.select(
        F.col("id_ca").alias("ca_id"), F.col("id_ca_off").alias("ca_off_id"),
        null_if("code_ca_type", UNKNOWN_TEXT).alias("ca_type"),
        null_if("flag_ca_f_orbp", "X").alias("ca_f_orbp"),
        null_if("code_ca_offer_type", UNKNOWN_TEXT).alias("ca_offer_type_code"),
        F.col("date_ca_start").alias("ca_start_dt"), F.col("id_ca_lim").alias("ca_lim_id"),
    )


def clean_offer_links(offer_links: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                      rules: BusinessRules = RULES) -> DataFrame:
    ln = rolling_filter(offer_links, "dtime_updated", as_of, rules.crm_horizon_days)
    return ln.select(
        F.col("id_ca").alias("ca_id"), F.col("id_ca_off").alias("ca_off_id"),
        F.col("id_ca_orig_offer").alias("ca_orig_offer_id"), F.col("date_ca_start").alias("ca_start_dt"),
        F.col("id_cuid"), F.col("skp_client"), F.col("skp_credit_case"), F.col("date_decision"),
        F.col("num_rk_orig_offer_by_apl").alias("rk_orig_offer_by_apl"),
        F.col("num_rk_apl_by_ca_start_dt").alias("rk_apl_by_ca_start_dt"),
        null_if("skf_approval_process_head", -1).alias("skf_approval_process_head"),
        null_if_date("dtime_apl_bod0").alias("apl_bod0_dtm"),
        null_if("skp_offer_type", -1).alias("skp_offer_type"),
    )


# ----------------------------------------------------------------- trigger map

# Stage-1 channel codes and their labels.
STAGE1_CHANNEL_LABELS = (("CLW_ONLINE", "Web"), ("MOBILE_APP", "Mobile App"), ("OTHER", "Others"),
                         ("TLS_ACL", "TLS"), ("TLS_BT", "TLS"), ("TLS", "TLS"))


def trigger_map(scorings: DataFrame, applications: DataFrame) -> DataFrame:
    """For each automatic ('Icash') scoring, describe the application that triggered it.

    ``scorings`` and ``applications`` are the cleaned tables.  Each output column
    is an independent maximum over the joined rows of the group.
    """
    s = scorings.where(F.col("apl_bod0_channel") == "Icash").select(
        "skf_approval_process_head", "apl_bod0_trigger_source", "apl_bod0_dtm", "apl_contract_num")
    a = applications.select("apl_contract_num", "skp_credit_case", "apl_bod01_channel", "skp_credit_type",
                            "apl_prod_code_gr", "apl_bod01_bod02_dtm")
    a = a.withColumnRenamed("apl_contract_num", "_a_contract")
    j = left_join_spread(s, a, [("apl_contract_num", "_a_contract")])
    ch, ctype, grp, src = F.col("apl_bod01_channel"), F.col("skp_credit_type"), F.col("apl_prod_code_gr"), \
        F.col("apl_bod0_trigger_source")
    channel = recode(ch, STAGE1_CHANNEL_LABELS, default=F.when(grp == "BNPL", F.lit("BNPL")).otherwise(ch))
    product = (F.when(ctype == 1, F.lit("POS")).when(ctype == 2, F.lit("CASH"))
               .when((ctype == 3) & (grp == "BNPL"), F.lit("BNPL")).when(ctype == 3, F.lit("CARD"))
               .when(src.like("AM%"), F.lit("AM")).when(src == "CLIP", F.lit("CLIP")))
    return j.groupBy("skf_approval_process_head", "apl_bod0_trigger_source", "apl_bod0_dtm").agg(
        F.max("skp_credit_case").alias("trigger_skp_credit_case"),
        F.max(channel).alias("trigger_bod1_channel"),
        F.max("skp_credit_type").alias("trigger_skp_credit_type"),
        F.max("apl_prod_code_gr").alias("trigger_prod_code_gr"),
        F.max(day_of("apl_bod01_bod02_dtm")).alias("trigger_application_date"),
        F.max(product).alias("trigger_product"),
    )


# --------------------------------------------------------------- agent consult

def agent_consult(scorings: DataFrame, staff: DataFrame, visits: DataFrame | None = None,
                  rules: BusinessRules = RULES) -> DataFrame:
    """The sales agent or partner behind each online scoring request.

    From the code cut-over date the scoring row carries the agent code: a
    partner prefix gives the partner, a known employee who is not a system user
    gives 'SA'.  Before it, the code comes from the customer's latest landing
    visit in the 24 hours before the scoring (``visits``: ``visit_ts``,
    ``id_cuid``, ``code_sa``); without visits those scorings get no consult.
    One row per request: ``skf_approval_process_head``, ``apl_bod0_dtm``,
    ``id_cuid``, ``visit_ts``, ``proc_f_onl_sa_consult``, ``proc_onl_sa_code``.
    """
    s = scorings.where((F.col("apl_bod0_dtm") >= ts_lit(rules.consult_start))
                       & F.col("apl_bod0_trigger_source").isin(*rules.online_trigger_sources))
    emp = staff.select(F.col("code_employee").alias("_emp_code"), F.col("skp_employee").alias("_emp_id"))
    s = s.join(emp, s["apl_bod0_sa_code"] == emp["_emp_code"], "left")
    if visits is None:
        v = s.sparkSession.createDataFrame([], "visit_ts timestamp_ntz, id_cuid string, code_sa string")
    else:
        v = visits.where((F.col("visit_ts") >= ts_lit(rules.visits_start))
                         & (F.col("visit_ts") < ts_lit(rules.consult_code_cutover))
                         & F.col("id_cuid").isNotNull() & (F.col("id_cuid") != UNKNOWN_TEXT)) \
            .select("visit_ts", "id_cuid", null_if("code_sa", UNKNOWN_TEXT).alias("code_sa")).distinct()
    # A visit within the 24 hours before a scoring falls on the scoring's day
    # or the day before: joining on (customer, day) over those two days keeps
    # a busy customer's visits spread by day instead of in one join key.
    v = v.withColumnRenamed("id_cuid", "_v_cuid").withColumn("_v_day", F.to_date("visit_ts"))
    s = s.withColumn("_s_day", F.explode(F.array(F.to_date("apl_bod0_dtm"),
                                                 F.date_sub(F.to_date("apl_bod0_dtm"), 1))))
    cond = ((s["id_cuid"] == v["_v_cuid"]) & (s["_s_day"] == v["_v_day"]) & (v["visit_ts"] <= s["apl_bod0_dtm"])
            & (s["apl_bod0_dtm"] <= v["visit_ts"] + F.make_dt_interval(F.lit(1))))
    j = s.join(v, cond, "left")
    early = F.col("apl_bod0_dtm") < ts_lit(rules.consult_code_cutover)
    visit_prefix = F.substring("code_sa", 1, 3)
    own_prefix = F.substring("apl_bod0_sa_code", 1, 3)
    partners = list(rules.partner_prefixes)
    consult = (F.when(early, F.when(visit_prefix.isin(*partners), visit_prefix)
                      .when(F.col("code_sa").isNotNull(), F.lit("SA")))
               .otherwise(F.when(own_prefix.isin(*partners), own_prefix)
                          .when(~F.col("apl_bod0_sa_code").isin(*rules.system_agent_codes)
                                & F.col("_emp_id").isNotNull(), F.lit("SA"))))
    code = F.when(early, F.col("code_sa")).otherwise(
        F.when(F.col("apl_bod0_sa_code") == rules.system_agent_codes[0], F.lit(None).cast("string"))
        .otherwise(F.col("_emp_code")))
    j = j.select("skf_approval_process_head", "apl_bod0_dtm", "id_cuid", "visit_ts",
                 consult.alias("proc_f_onl_sa_consult"), code.alias("proc_onl_sa_code"))
    return top_per_group(j, ["skf_approval_process_head"], [F.col("visit_ts").desc_nulls_last()])


# ---------------------------------------------------------- limits and ranking

def _scoring_base(scorings: DataFrame, rules: BusinessRules) -> DataFrame:
    return scorings.where((F.col("apl_bod0_dtm") >= ts_lit(rules.scoring_start))
                          & (F.col("apl_bod0_offer_type") != UNKNOWN_TEXT))


def scoring_limit_match(scorings: DataFrame, credit_limits: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                        rules: BusinessRules = RULES, columns: list[str] | None = None) -> DataFrame:
    """Attach the online/master limit each approved scoring produced.

    The match conditions sit in the join's ``ON`` clause, so they decide the
    match but never drop a scoring row.
    """
    left = _scoring_base(scorings, rules)
    lim = rolling_filter(credit_limits, "dtime_modified", as_of, rules.offer_horizon_days).select(
        F.col("id_limit_bulk").alias("_l_bulk"), F.col("code_type_limit").alias("_l_type"),
        F.col("code_sub_type_limit").alias("_l_sub"), F.col("id_source").alias("onl_limit_id"))
    j = left_join_spread(left, lim, [("id_limit_bulk", "_l_bulk"), ("output_limit_type", "_l_type")],
                         extra=(left["apl_f_bod0_approved"] == 1) & lim["_l_sub"].isin("ONLINE", "MASTER"))
    cols = columns or ["skf_approval_process_head", "apl_bod0_dtm", "apl_bod0_offer_type", "id_limit_bulk",
                       "output_limit_type", "apl_f_bod0_approved"]
    return j.select(*cols, "onl_limit_id")


def first_pos_approval(applications: DataFrame) -> DataFrame:
    """Earliest point-of-sale approval per client (cleaned applications)."""
    return (applications.where((F.col("skp_credit_type") == 1) & F.col("apl_approve_dtm").isNotNull()
                               & F.col("skp_client").isNotNull())
            .groupBy("skp_client").agg(F.min("apl_approve_dtm").alias("first_pos_approve_dtm")))


def pos_approval_before_scoring(scorings: DataFrame, applications: DataFrame) -> DataFrame:
    """Whether and when each scoring's client first had a POS loan approved,
    up to one minute after the scoring.

    Only the earliest approval per client can decide "any approval up to
    t + 1 min", so the theta join collapses to a per-client minimum and an
    equi-join, with no fan-out.
    """
    first = first_pos_approval(applications)
    j = scorings.select("skf_approval_process_head", "skp_client", "apl_bod0_dtm").join(first, "skp_client", "left")
    counts = F.col("first_pos_approve_dtm") <= F.col("apl_bod0_dtm") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(1))
    return j.select("skf_approval_process_head", "skp_client", "apl_bod0_dtm",
                    F.when(counts, F.col("first_pos_approve_dtm")).alias("first_pos_approve_dtm"),
                    indicator(counts).alias("f_pos_before"))


def _product_of(offer_name: Column, offer_type: Column) -> Column:
    return F.when(offer_name.like("%CLX_CB%") | offer_name.like("CBX%"), F.lit("CLX_CB")).otherwise(offer_type)


def rank_scorings(scorings: DataFrame, applications: DataFrame, rules: BusinessRules = RULES) -> DataFrame:
    """Scoring rows of the funnel with ``product`` and the POS tie-break flag ``_pos_match``.

    The tie-break asks whether the row's contract number belongs to an approved
    POS application of the same client approved by ``apl_bod0_dtm + 1 min``;
    that is an equi-join on (client, contract) against the earliest such
    approval, with no fan-out.
    """
    s = _scoring_base(scorings, rules).withColumn(
        "product", _product_of(F.col("apl_bod0_offer_name"), F.col("apl_bod0_offer_type")))
    pos = (applications.where((F.col("skp_credit_type") == 1) & F.col("apl_approve_dtm").isNotNull())
           .groupBy(F.col("skp_client").alias("_p_client"), F.col("apl_contract_num").alias("_p_contract"))
           .agg(F.min("apl_approve_dtm").alias("_p_first")))
    j = left_join_spread(s, pos, [("skp_client", "_p_client"), ("apl_contract_num", "_p_contract")])
    grace = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(1))
    j = j.withColumn("_pos_match", F.coalesce(F.col("_p_first") <= F.col("apl_bod0_dtm") + grace, F.lit(False)))
    return j.drop("_p_client", "_p_contract", "_p_first")


def best_scoring_rows(ranked: DataFrame) -> DataFrame:
    """One row per (request, product): approved first, newest next, then the POS match."""
    order = [F.when(F.col("apl_f_bod0_approved") == 1, F.lit(1)).otherwise(F.lit(2)).asc(),
             F.col("apl_bod0_dtm").desc_nulls_first(),
             F.when(F.col("_pos_match"), F.lit(1)).otherwise(F.lit(2)).asc()]
    return top_per_group(ranked, ["skf_approval_process_head", "product"], order)


def best_scoring_per_product(scorings: DataFrame, applications: DataFrame, rules: BusinessRules = RULES) -> DataFrame:
    best = best_scoring_rows(rank_scorings(scorings, applications, rules))
    return best.select("skf_approval_process_head", "product", "apl_bod0_offer_type", "apl_bod0_dtm",
                       "apl_f_bod0_approved", "ca_off_id", "id_limit_bulk", "apl_contract_num")


# ----------------------------------------------------------- scoring to offer

def scoring_to_offer(scorings: DataFrame, applications: DataFrame, offers: DataFrame, credit_limits: DataFrame,
                     staff: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, rules: BusinessRules = RULES,
                     visits: DataFrame | None = None) -> DataFrame:
    """Best scoring per request and product with its agent, limit, resulting offer and trigger.

    Inputs are the cleaned tables.  The ranking runs first, so limits, offers and
    triggers are looked up for the best scorings only.  Of several limits, and of
    several offers for a limit, the smallest id counts.  18 columns.
    """
    consult = agent_consult(scorings, staff, visits, rules).select(
        F.col("skf_approval_process_head").alias("_c_head"), "proc_f_onl_sa_consult", "proc_onl_sa_code")
    best = best_scoring_rows(rank_scorings(scorings, applications, rules))
    limits = (rolling_filter(credit_limits, "dtime_modified", as_of, rules.offer_horizon_days)
              .where(F.col("code_sub_type_limit").isin("ONLINE", "MASTER"))
              .groupBy(F.col("id_limit_bulk").alias("_l_bulk"), F.col("code_type_limit").alias("_l_type"))
              .agg(F.min("id_source").alias("onl_limit_id")))
    r = left_join_spread(best, limits, [("id_limit_bulk", "_l_bulk"), ("output_limit_type", "_l_type")],
                         extra=best["apl_f_bod0_approved"] == 1)
    # The consult applies to scorings from the online start date only.
    ccond = (r["skf_approval_process_head"] == consult["_c_head"]) & (r["apl_bod0_dtm"] >= ts_lit(rules.consult_start))
    r = r.join(consult, ccond, "left")
    partners = list(rules.partner_prefixes)
    channel = F.when((F.col("apl_bod0_channel") == "WEB") & F.substring("proc_onl_sa_code", 1, 3).isin(*partners),
                     F.lit("DSA")).otherwise(F.col("apl_bod0_channel"))
    r = r.withColumn("apl_bod0_channel", channel)
    # Resulting offer of the limit; a NULL flag or type fails the filter.
    o = (offers.where(~F.col("ca_f_orbp").like("%SCORING%")
                      & ((F.col("ca_type") != "BNPL") | ((F.col("ca_type") == "BNPL") & (F.col("ca_offer_type_code") == "BNPL_ACCOUNT_OFFER"))))
         .groupBy(F.col("ca_lim_id").alias("_o_lim")).agg(F.min("ca_off_id").alias("onl_offer_id")))
    b = left_join_spread(r, o, [("onl_limit_id", "_o_lim")])
    trig = trigger_map(scorings, applications).select(
        F.col("skf_approval_process_head").alias("_t_head"), F.col("apl_bod0_trigger_source").alias("_t_source"),
        F.col("apl_bod0_dtm").alias("_t_dtm"), "trigger_bod1_channel", "trigger_skp_credit_type")
    # One request can be scored several times: each scoring has a trigger of its own.
    b = b.join(trig, (b["skf_approval_process_head"] == trig["_t_head"])
               & b["apl_bod0_trigger_source"].eqNullSafe(trig["_t_source"])
               & b["apl_bod0_dtm"].eqNullSafe(trig["_t_dtm"]), "left")
    channel_label = recode("apl_bod0_channel", [
        ("TLS", "TLS"), ("SA", "SA"), ("MOB_APP", "Mobile App"), ("ACL_VIRTUAL", "ACL_VIRTUAL"), ("WEB", "Web"),
        ("WEB_TLS", "Web TLS"), ("WEB_CC", "Web CC"), ("Icash", "Auto")], default=F.col("apl_bod0_channel"))
    return b.select(
        day_of("apl_bod0_dtm").alias("date_bod0"),
        F.col("apl_bod0_dtm").alias("dtm_bod0"),
        F.col("id_cuid").alias("onl_id_cuid"),
        F.col("apl_bod0_trigger_source").alias("onl_bod0_trigger_source"),
        F.col("apl_bod0_trigger_type").alias("onl_bod0_trigger_type"),
        F.col("skf_approval_process_head").alias("onl_bod0_key"),
        F.col("product").alias("onl_bod0_offer_type"),
        F.col("apl_f_bod0_approved").alias("onl_bod0_f_approved"),
        F.col("apl_f_bod0_otp").alias("onl_bod0_f_otp"),
        F.col("trigger_bod1_channel"),
        channel_label.alias("proc_bod0_channel"),
        F.col("onl_offer_id"),
        F.when(F.col("apl_last_active_dt").isNull(), F.lit("New")).otherwise(F.lit("Existing"))
        .alias("cli_f_new_existent_bod0"),
        F.col("proc_f_onl_sa_consult"),
        F.col("proc_onl_sa_code"),
        F.col("skp_client").alias("key_skp_client"),
        F.coalesce(F.col("apl_f_bod0_base"), F.lit(1)).alias("onl_bod0_f_base"),
        F.col("trigger_skp_credit_type"),
    )


# ---------------------------------------------------------- application side

def application_links(offer_links: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                      rules: BusinessRules = RULES) -> DataFrame:
    """Offer-bridge rows whose campaign starts inside the link window."""
    lo = ts_lit(as_of - dt.timedelta(days=rules.link_window_back_days))
    hi = ts_lit(as_of + dt.timedelta(days=rules.link_window_ahead_days))
    start = F.col("ca_start_dt")
    rank_ok = F.when(start < ts_lit(rules.link_rank_cutover), F.col("rk_apl_by_ca_start_dt") == 1).otherwise(F.lit(True))
    return offer_links.where((start >= lo) & (start < hi) & rank_ok)


def _stage_applications(applications: DataFrame, rules: BusinessRules) -> DataFrame:
    return applications.where((F.col("skp_credit_type") > 0)
                              & (F.col("skp_credit_case") != F.lit(rules.excluded_credit_case)))


def application_scoring_link(applications: DataFrame, offer_links: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                             rules: BusinessRules = RULES) -> DataFrame:
    """Each recent application with the scoring request and offer it came from."""
    a = _stage_applications(applications, rules).select("skp_credit_case", "skp_client")
    ln = application_links(offer_links, as_of, rules).select(
        F.col("skp_credit_case").alias("_l_case"), "skf_approval_process_head", "ca_off_id", "apl_bod0_dtm")
    j = a.join(ln, a["skp_credit_case"] == ln["_l_case"], "left")
    return j.select("skp_credit_case", "skp_client", "skf_approval_process_head", "ca_off_id", "apl_bod0_dtm")


def sales_spans(applications: DataFrame, rules: BusinessRules = RULES) -> DataFrame:
    """Days from stage 1 to signing of each application sold by a shop agent (``SA``) or by phone (``TLS``)."""
    channel = recode("apl_bod01_channel", [("SA", "SA"), ("TLS", "TLS"), ("TLS_ACL", "TLS"), ("TLS_BT", "TLS")])
    return _stage_applications(applications, rules).select(
        F.col("id_cuid").alias("key_id_cuid"), day_of("apl_bod01_dtm").alias("date_bod01"),
        day_of("apl_sign_dtm").alias("date_sign"), channel.alias("proc_bod01_channel"))


def stage_duration_minutes(applications: DataFrame) -> DataFrame:
    return applications.select(
        "skp_credit_case", "apl_bod01_bod02_dtm", "apl_bod02_dtm",
        minutes_between("apl_bod01_bod02_dtm", "apl_bod02_dtm").alias("bod01_bod02_minutes"))


def application_stages(applications: DataFrame, offer_links: DataFrame, staff: DataFrame,
                       as_of: dt.datetime = DEFAULT_AS_OF, rules: BusinessRules = RULES) -> DataFrame:
    """Per application: stage days, stage-2 duration, labelled channels, consultant
    and linked scoring request.  ``applications`` is cleaned with ``extra=True``;
    of an application sent several times the last update counts.  25 columns."""
    a = top_per_group(_stage_applications(applications, rules), ["skp_credit_case"], [F.col("dtime_updated").desc_nulls_last()])
    ln = application_links(offer_links, as_of, rules).select(
        F.col("skp_credit_case").alias("_l_case"), F.col("ca_off_id").alias("apl_off_id"),
        F.col("skf_approval_process_head").alias("key_skf_head_bod0"))
    j = a.join(ln, a["skp_credit_case"] == ln["_l_case"], "left")
    emp = staff.select(F.col("skp_employee").alias("_e_id"), F.col("code_employee").alias("_e_code"))
    j = j.join(emp, j["apl_consult_skp_employee"] == emp["_e_id"], "left")
    partners = list(rules.partner_prefixes)
    ch1 = F.col("apl_bod01_channel")
    bod01 = (F.when((ch1 == "CLW_ONLINE") & F.substring("_e_code", 1, 3).isin(*partners), F.lit("DSA"))
             .otherwise(recode(ch1, [("CLW_ONLINE", "Web"), ("MOBILE_APP", "Mobile App"), ("OTHER", "Others"),
                                     ("TLS_ACL", "TLS"), ("TLS_BT", "TLS")], default=ch1)))
    bod02 = recode("apl_bod02_channel", [("CLW_ONLINE", "Web"), ("MOBILE_APP", "Mobile App"), ("OTHER", "Others")],
                   default=F.col("apl_bod02_channel"))
    sign = recode("apl_sign_channel", [("SA", "With_SA"), ("ESIGN", "Without_SA")])
    return j.select(
        F.col("skp_credit_case").alias("key_skp_credit_case"),
        F.col("skp_salesroom_appl_created").alias("key_skp_salesroom_appl_created"),
        F.col("id_cuid").alias("key_id_cuid"),
        F.col("apl_off_id"), F.col("key_skf_head_bod0"),
        F.col("apl_prod_code_gr").alias("prod_code_gr"),
        day_of("apl_bod01_bod02_dtm").alias("date_bod01_bod02"),
        day_of("apl_bod01_dtm").alias("date_bod01"),
        day_of("apl_bod02_dtm").alias("date_bod02"),
        day_of("apl_sign_dtm").alias("date_sign"),
        day_of("apl_cancel_dtm").alias("date_cancel"),
        minutes_between("apl_bod01_bod02_dtm", "apl_bod02_dtm").alias("mins_bod1_bod2"),
        "apl_f_bod1_base", "apl_f_bod1_approve", "apl_f_bod2_base", "apl_f_bod2_approve",
        F.col("apl_tenor").alias("fin_tenor"), F.col("apl_vol").alias("fin_final_volume"),
        bod01.alias("proc_bod01_channel"), bod02.alias("proc_bod02_channel"), sign.alias("proc_sign_channel"),
        F.col("apl_contract_num").alias("key_bsl_contract_number"),
        F.col("skp_client").alias("key_skp_client"),
        F.col("_e_code").alias("bod01_code_employee_consult"),
        F.col("apl_consult_channel"),
    )
