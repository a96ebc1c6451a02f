"""What a later funnel run has to build: only the keys whose inputs changed since the run before.

A table's row is seen by a run while its update lies within the run's horizon.  Between two runs
rows arrive and others fall out of the horizon; both kinds are changes.  From the
changed rows of the five growing tables the changes are followed to scoring requests and application
cases, and semi-joins on these reduce every input before anything is built.
Staff and landing visits are taken as unchanged.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.config import RULES, BusinessRules
from funnelkit.functions.columns import UNKNOWN_TEXT, indicator, ts_lit
from funnelkit.operators.storage import checkpointed
from funnelkit.operators.upsert import one_per_key
from funnelkit.plans import crm, funnel
from funnelkit.sources.tables import Tables

HEAD, CASE = "skf_approval_process_head", "skp_credit_case"
#: Stage days whose move downstream systems want to hear of.
STAGE_DAYS = ("date_bod01", "date_bod02", "date_sign", "date_cancel")
FUNNEL_IDS = ("onl_bod0_key", "onl_bod0_offer_type", "onl_offer_id", "key_skp_credit_case")


def crossed(ts: str, last_run: dt.datetime, as_of: dt.datetime, back_days: int, ahead_days: int | None = None) -> Column:
    """True for times that only one of the two runs sees, each looking ``back_days`` back and ``ahead_days`` (if given) ahead."""
    back = dt.timedelta(days=back_days)
    left = (F.col(ts) >= ts_lit(last_run - back)) & (F.col(ts) < ts_lit(as_of - back))
    if ahead_days is None:
        return left | (F.col(ts) >= ts_lit(last_run))
    ahead = dt.timedelta(days=ahead_days)
    return left | ((F.col(ts) >= ts_lit(last_run + ahead)) & (F.col(ts) < ts_lit(as_of + ahead)))


def _among(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``column`` is in the single column of ``keys``."""
    return rows.join(keys.select(F.col(keys.columns[0]).alias("_key")), F.col(column) == F.col("_key"), "left_semi")


def _union(*keys: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, keys).distinct()


@dataclass(frozen=True)
class ChangedKeys:
    """Requests and cases to build anew, and the further requests needed to tell how these cases match."""
    heads: DataFrame
    cases: DataFrame
    linked_heads: DataFrame


def changed_keys(t: Tables, last_run: dt.datetime, as_of: dt.datetime, rules: BusinessRules = RULES) -> ChangedKeys:
    """Follow the changes between two runs to scoring requests and application cases."""
    crm_days, offer_days = rules.crm_horizon_days, rules.offer_horizon_days
    scorings = t.scorings.select(HEAD, "id_limit_bulk", "text_apl_contract_num")
    limits = t.credit_limits.where(crossed("dtime_modified", last_run, as_of, offer_days)).select("id_limit_bulk")
    offers = t.offers.where(crossed("dtime_updated", last_run, as_of, offer_days)).select("id_ca_lim")
    limits = _union(limits, _among(t.credit_limits, "id_source", offers.distinct()).select("id_limit_bulk")).where(F.col("id_limit_bulk") != UNKNOWN_TEXT)
    applications = t.applications.where(crossed("dtime_updated", last_run, as_of, crm_days)).select(CASE, "num_apl_contract")
    # An application's contract number leads to the scorings that it triggered or that it helps to rank.
    contracts = applications.select("num_apl_contract").where(F.col("num_apl_contract") != UNKNOWN_TEXT).distinct()
    heads = _union(t.scorings.where(crossed("dtime_updated", last_run, as_of, crm_days)).select(HEAD),
                   _among(scorings, "id_limit_bulk", limits).select(HEAD), _among(scorings, "text_apl_contract_num", contracts).select(HEAD))
    links = t.offer_links.where(
        crossed("dtime_updated", last_run, as_of, crm_days)
        | crossed("date_ca_start", last_run, as_of, rules.link_window_back_days, rules.link_window_ahead_days)).select(CASE)
    cases = _union(applications.select(CASE), links)
    pairs = t.offer_links.select(HEAD, CASE).where(F.col(HEAD) != -1)
    heads = checkpointed(_union(heads, _among(pairs, CASE, cases).select(HEAD)))
    cases = checkpointed(_union(cases, _among(pairs, HEAD, heads).select(CASE)))
    return ChangedKeys(heads, cases, checkpointed(_union(heads, _among(pairs, CASE, cases).select(HEAD))))


def changed_funnel(t: Tables, keys: ChangedKeys, as_of: dt.datetime, rules: BusinessRules = RULES) -> DataFrame:
    """The funnel's rows of the changed keys, as a full build has them, one row per key."""
    scorings = _among(t.scorings, HEAD, keys.linked_heads)
    contracts = scorings.select("text_apl_contract_num").where(F.col("text_apl_contract_num") != UNKNOWN_TEXT).distinct()
    limits = _among(t.credit_limits, "id_limit_bulk", scorings.select("id_limit_bulk").distinct())
    offers = _among(t.offers, "id_ca_lim", limits.select("id_source").distinct())
    clean = lambda rows: crm.clean_applications(rows, as_of, rules, extra=True)
    scored = crm.scoring_to_offer(
        crm.clean_scorings(scorings, as_of, rules), clean(_among(t.applications, "num_apl_contract", contracts)),
        crm.clean_offers(offers, as_of, rules), limits, t.staff, as_of, rules, t.landing_visits)
    links = crm.clean_offer_links(_among(t.offer_links, CASE, keys.cases), as_of, rules)
    stages = crm.application_stages(clean(_among(t.applications, CASE, keys.cases)), links, t.staff, as_of, rules)
    rows = funnel.acquisition_funnel(scored, stages, rules)
    # Of the further requests, only matches with the cases are complete.
    unmatched = rows.where(F.col("key_skp_credit_case").isNull())
    rows = rows.where(F.col("key_skp_credit_case").isNotNull()).unionByName(_among(unmatched, "onl_bod0_key", keys.heads))
    return one_per_key(rows, [funnel.FUNNEL_KEY], funnel.newest_scoring())


def change_feed(old: DataFrame, new: DataFrame, keys: ChangedKeys, since: dt.datetime) -> DataFrame:
    """Funnel rows that appeared, moved on or went stale between two runs, of those with a date from ``since`` on.

    ``old`` is the stored funnel of the first run, ``new`` holds the changed keys as
    the second run builds them.  A stored row of a changed request or case whose
    key is not built any more is stale.
    """
    recent = lambda rows: rows.where((F.col("date_bod0") >= ts_lit(since)) | (F.col("date_bod01_bod02") >= ts_lit(since)))
    before = old.select(F.col(funnel.FUNNEL_KEY).alias("_key"), *[F.col(c).alias(f"_{c}") for c in STAGE_DAYS])
    both = recent(new).join(before, F.col(funnel.FUNNEL_KEY) == F.col("_key"), "left")
    moved = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"_{c}")) for c in STAGE_DAYS])
    change = F.when(F.col("_key").isNull(), F.lit("inserted")).when(moved, F.lit("changed"))
    built = both.select(*FUNNEL_IDS, change.alias("change"), *STAGE_DAYS[1:]).where(F.col("change").isNotNull())
    touched = [keys.heads.select(F.col(HEAD).alias("_head"), F.lit(1).alias("_by_head")), keys.cases.select(F.col(CASE).alias("_case"), F.lit(1).alias("_by_case"))]
    own = (recent(old).join(touched[0], F.col("onl_bod0_key") == F.col("_head"), "left").join(touched[1], F.col("key_skp_credit_case") == F.col("_case"), "left")
           .where((indicator(F.col("_by_head") == 1) + indicator(F.col("_by_case") == 1)) > 0))
    gone = own.join(new.select(F.col(funnel.FUNNEL_KEY).alias("_new")), F.col(funnel.FUNNEL_KEY) == F.col("_new"), "left_anti")
    return built.unionByName(gone.select(*FUNNEL_IDS, F.lit("stale").alias("change"), *[F.lit(None).cast("date").alias(c) for c in STAGE_DAYS[1:]]))
