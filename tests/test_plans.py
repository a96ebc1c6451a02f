"""Physical plans: no Cartesian products or nested-loop joins, no Python UDFs,
and filters pushed into the Parquet scans."""

from __future__ import annotations

import pytest

from funnelkit.plans import jobs

READ_ONLY_JOBS = (
    "clean_applications", "clean_scorings", "clean_offers", "clean_offer_links", "trigger_map", "agent_consult",
    "scoring_limit_match", "best_scoring_per_product", "pos_approval_before_scoring", "scoring_to_offer",
    "application_scoring_link", "stage_duration_minutes", "application_stages", "lower_funnel",
    "funnel_conversion_daily", "application_key_check", "channel_accepted_values", "feed_delivery_check",
    "device_latest_install", "install_login_rate", "top_campaigns_by_installs", "distinct_devices_approx",
    "first_app_login", "legacy_app_migration_flag", "install_attribution", "touchpoints", "touch_dedup_daily",
    "web_cash_loan_attribution", "web_card_attribution", "customer_journey_timeline", "paylater_leads",
    "lead_identity_match", "partner_funnel", "affiliate_app_clicks", "affiliate_leads", "affiliate_report",
    "google_campaigns", "ad_spend_daily", "cost_per_install", "campaign_hourly_spend", "source_freshness",
    "stage_duration_quantiles_approx",
)

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_cartesian_or_python(spark, data_root, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, f"{data_root}/sf0.001"))
    assert not [b for b in BANNED if b in plan], plan[:2000]


def test_rolling_window_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.clean_scorings_job(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(dtime_updated), GreaterThanOrEqual(dtime_updated" in plan


def test_feed_partitions_filter_reaches_the_scan(spark, data_root):
    from funnelkit.plans.mobile import feed_partitions
    from funnelkit.sources.tables import Tables
    df = feed_partitions(Tables(spark, f"{data_root}/sf0.001").af_events, "installs", jobs.DEFAULT_AS_OF)
    plan = _plan(df)
    assert "EqualTo(feed,installs)" in plan and "In(dt," in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.channel_accepted_values_job(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<text_apl_bod0_channel:string>" in plan


@pytest.mark.parametrize("rows", ["install_attribution_rows", "first_login_rows", "touchpoints_job", "top_campaigns_by_installs_job"])
def test_event_reports_leave_long_urls_unread(spark, data_root, rows):
    plan = _plan(getattr(jobs, rows)(spark, f"{data_root}/sf0.001"))
    assert "original_url" not in plan and not [b for b in BANNED if b in plan]
