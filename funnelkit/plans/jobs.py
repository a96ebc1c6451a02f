"""Jobs: each reads the source tables of one directory and runs a pipeline end to end.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
defaults of a regular run.  Jobs that publish tables write under the session's
shared work folder (``spark.checkpoint.dir``), one fresh folder per run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.config import DEFAULT_AS_OF, RULES, BusinessRules
from funnelkit.functions.columns import local_time
from funnelkit.operators import quality
from funnelkit.operators.publish import CheckedTable
from funnelkit.operators.storage import VersionedTable, checkpointed, new_run_dir
from funnelkit.operators.upsert import BucketedTable, PartitionedTable, merge_upsert, one_per_key
from funnelkit.plans import ad_store, ads, affiliate, changes, crm, funnel, mobile, touches
from funnelkit.sources.tables import Tables


# ------------------------------------------------------------ CRM staging

def clean_applications_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Recent applications with warehouse sentinels nulled, robot channels and stage flags repaired."""
    return crm.clean_applications(Tables(spark, tables_dir).applications, as_of)


def clean_scorings_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Recent scorings with sentinels nulled, bulk imports dropped, types and base flag corrected by business dates."""
    return crm.clean_scorings(Tables(spark, tables_dir).scorings, as_of)


def clean_offers_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The offer store over 190 days with unknown types and the placeholder scoring flag nulled."""
    return crm.clean_offers(Tables(spark, tables_dir).offers, as_of)


def clean_offer_links_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The application-to-offer bridge over 90 days with unknown request keys and far dates nulled."""
    return crm.clean_offer_links(Tables(spark, tables_dir).offer_links, as_of)


def _clean(spark, tables_dir, as_of, rules=RULES):
    t = Tables(spark, tables_dir)
    return (crm.clean_scorings(t.scorings, as_of, rules), crm.clean_applications(t.applications, as_of, rules, extra=True),
            t)


def trigger_map_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """For each automatic scoring, the channel, credit type, product and day of the application that triggered it."""
    s, a, _ = _clean(spark, tables_dir, as_of)
    return crm.trigger_map(s, a)


def agent_consult_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The sales agent or partner behind each online scoring request, with the consult type."""
    s, _, t = _clean(spark, tables_dir, as_of)
    return crm.agent_consult(s, t.staff, t.landing_visits)


def scoring_limit_match_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each approved recent scoring with the online or master credit limit it produced."""
    s, _, t = _clean(spark, tables_dir, as_of)
    return crm.scoring_limit_match(s, t.credit_limits, as_of)


def best_scoring_per_product_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One scoring per request and product: approved first, then newest, then a POS-approval match."""
    s, a, _ = _clean(spark, tables_dir, as_of)
    return crm.best_scoring_per_product(s, a)


def pos_approval_before_scoring_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Whether and when each scoring's client first had a POS loan approved, up to a minute after it."""
    s, a, _ = _clean(spark, tables_dir, as_of)
    return crm.pos_approval_before_scoring(s, a)


def _scored(spark, tables_dir, as_of, rules=RULES):
    s, a, t = _clean(spark, tables_dir, as_of, rules)
    offers = crm.clean_offers(t.offers, as_of, rules)
    return crm.scoring_to_offer(s, a, offers, t.credit_limits, t.staff, as_of, rules, t.landing_visits), s, a, t


def scoring_to_offer_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The scoring half of the funnel: best scoring per request and product with agent, limit, offer and trigger."""
    return _scored(spark, tables_dir, as_of)[0]


def application_scoring_link_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each recent application with the scoring request and offer it came from."""
    t = Tables(spark, tables_dir)
    return crm.application_scoring_link(crm.clean_applications(t.applications, as_of),
                                        crm.clean_offer_links(t.offer_links, as_of), as_of)


def stage_duration_minutes_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Minutes each recent application took from the stage-1-to-2 handover to stage 2."""
    return crm.stage_duration_minutes(crm.clean_applications(Tables(spark, tables_dir).applications, as_of))


def _stages(spark, tables_dir, as_of, rules=RULES):
    t = Tables(spark, tables_dir)
    a = crm.clean_applications(t.applications, as_of, rules, extra=True)
    return crm.application_stages(a, crm.clean_offer_links(t.offer_links, as_of, rules), t.staff, as_of, rules)


def application_stages_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The application half of the funnel: stage days, duration, labelled channels, consultant and scoring link."""
    return _stages(spark, tables_dir, as_of)


# ---------------------------------------------------------------- funnel

def build_funnel(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                 rules: BusinessRules = RULES) -> DataFrame:
    """The acquisition funnel's rows (before merging)."""
    scored = _scored(spark, tables_dir, as_of, rules)[0]
    return funnel.acquisition_funnel(scored, _stages(spark, tables_dir, as_of, rules), rules)


def funnel_table(spark: SparkSession, path: str | None = None) -> BucketedTable:
    """The stored funnel, dealt into buckets by its key."""
    return BucketedTable(spark, path or new_run_dir(spark, "acquisition_funnel"), [funnel.FUNNEL_KEY], RULES.funnel_buckets)


def acquisition_funnel_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                           table_path: str | None = None, rebuild: bool = False, last_run: dt.datetime | None = None,
                           lookback_days: int = 14) -> DataFrame:
    """The funnel merged into its keyed table; ``rebuild`` discards what the table held.

    The first run stores the full build.  Later runs merge the rows of the last
    ``lookback_days``.  With ``last_run``, the time of the run before, they build only keys whose
    inputs changed since then.
    """
    table = funnel_table(spark, table_path)
    if rebuild:
        return table.rebuild(one_per_key(build_funnel(spark, tables_dir, as_of), table.keys, funnel.newest_scoring()))
    if not table.exists():
        return table.upsert(build_funnel(spark, tables_dir, as_of), funnel.newest_scoring())
    if last_run is None:
        rows = build_funnel(spark, tables_dir, as_of)
    else:
        t = Tables(spark, tables_dir)
        rows = changes.changed_funnel(t, changes.changed_keys(t, last_run, as_of), as_of)
    return table.upsert(funnel.funnel_lookback(rows, as_of, lookback_days), funnel.newest_scoring())


def funnel_change_feed_job(spark: SparkSession, tables_dir: str, last_run: dt.datetime, run: dt.datetime, table_path: str,
                           lookback_days: int = 14) -> DataFrame:
    """Bring the stored funnel of ``last_run`` up to ``run`` and return what changed, so that other systems load just that.

    Both are instants; the tables hold local times.  Only keys whose inputs changed are built.
    """
    last_local, as_of = (local_time(instant, RULES.time_zone) for instant in (last_run, run))
    t, table = Tables(spark, tables_dir), funnel_table(spark, table_path)
    keys = changes.changed_keys(t, last_local, as_of)
    old, new = table.read(), checkpointed(changes.changed_funnel(t, keys, as_of))
    feed = checkpointed(changes.change_feed(old, new, keys, as_of - dt.timedelta(days=lookback_days)))
    table.upsert(funnel.funnel_lookback(new, as_of, lookback_days), funnel.newest_scoring())
    return feed


def lower_funnel_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Funnel rows of the marketed products labelled with platform, product family and online-sale flags."""
    return funnel.lower_funnel(build_funnel(spark, tables_dir, as_of))


def funnel_conversion_daily_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily requests, approved requests, linked applications and signed contracts per scoring channel."""
    t = Tables(spark, tables_dir)
    s = crm.clean_scorings(t.scorings, as_of)
    a = crm.clean_applications(t.applications, as_of)
    links = crm.application_scoring_link(a, crm.clean_offer_links(t.offer_links, as_of), as_of)
    return funnel.funnel_conversion_daily(s, links, a)


def application_key_check_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Quality check: recent application keys that are NULL or repeated (empty means clean)."""
    a = crm.clean_applications(Tables(spark, tables_dir).applications, as_of)
    return quality.key_check(a, "skp_credit_case").select("skp_credit_case", "n_rows", "problem")


def checked_application_publish_job(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Publish applications in daily batches, each only if no case is in it twice; one row per batch with what became of it."""
    rows = Tables(spark, tables_dir).applications.withColumn("batch_day", F.to_date("dtime_updated"))
    path = table_path or new_run_dir(spark, "checked_applications")
    return CheckedTable(spark, path, "skp_credit_case", "batch_day", "amt_apl_vol").add(rows)


def channel_accepted_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality check: scoring channels outside the accepted set, with row counts (empty means clean)."""
    s = Tables(spark, tables_dir).scorings
    return quality.accepted_values(s, "text_apl_bod0_channel", RULES.accepted_channels) \
        .withColumnRenamed("text_apl_bod0_channel", "apl_bod0_channel")


# ------------------------------------------------------------ mobile feed

def mobile_event_rows(spark: SparkSession, tables_dir: str, columns=None, part_of_key=None) -> DataFrame:
    """Flattened, de-duplicated event rows of the event feeds (not merged into a table).

    ``columns`` limits them to the event key and the columns named, ``part_of_key``
    to the different values of some columns of the key.
    """
    return mobile.mobile_events(Tables(spark, tables_dir).af_events, columns, part_of_key=part_of_key)


# What reports read of the events, beside their key.
INSTALL_COLUMNS = ("af_prt", "campaign", "platform")
LOGIN_COLUMNS = (*INSTALL_COLUMNS, "af_adset", "af_ad", "af_sub1")
TOUCH_COLUMNS = ("af_adset", "campaign", "af_ad")


def event_table(spark: SparkSession, root: str) -> PartitionedTable:
    """The keyed event table, kept by event day."""
    return PartitionedTable(spark, f"{root}/events", mobile.EVENT_DAY)


def mobile_events_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Flatten all delivered feed rows and merge them into the keyed event table."""
    table = event_table(spark, work_dir or new_run_dir(spark, "mobile_events"))
    rows = mobile.with_event_day(mobile_event_rows(spark, tables_dir))
    table.merge(rows, mobile.EVENT_KEY, unique=True)
    return table.read().select(*mobile.EVENT_COLUMNS)


def land_mobile_feed_job(spark: SparkSession, tables_dir: str, feed: str = "installs",
                         as_of: dt.datetime = DEFAULT_AS_OF, table_path: str | None = None) -> DataFrame:
    from funnelkit.sources.landing import land_raw_feed
    table = VersionedTable(spark, table_path or new_run_dir(spark, f"raw_{feed}"))
    return land_raw_feed(Tables(spark, tables_dir).af_events, feed, as_of, table)


def post_attribution_landing_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Land the post-attribution installs feed's last two complete days as raw documents."""
    return land_mobile_feed_job(spark, tables_dir, "post_attribution_installs", as_of)


def mobile_feed_daily_run_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                              work_dir: str | None = None) -> DataFrame:
    """Land the last two complete days of each event feed, flatten them and
    merge them into the keyed event table at once.  Each step publishes a
    complete version, so rerunning after a stop leaves the same table."""
    from funnelkit.sources.landing import land_raw_feed
    root = work_dir or new_run_dir(spark, "mobile_feed_daily")
    af = Tables(spark, tables_dir).af_events
    events = event_table(spark, root)
    landed = [mobile.parse_feed_documents(
        land_raw_feed(af, feed, as_of, VersionedTable(spark, f"{root}/raw_{feed}")), feed) for feed in mobile.EVENT_FEEDS]
    rows = mobile.with_event_key(mobile.dedup_events(mobile.flatten_events(reduce(DataFrame.unionByName, landed))))
    events.merge(mobile.with_event_day(rows), mobile.EVENT_KEY, unique=True)
    return events.read().select(*mobile.EVENT_COLUMNS)


def feed_delivery_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and delivery day: rows, distinct documents and late rows."""
    return mobile.feed_delivery_check(Tables(spark, tables_dir).af_events)


def device_latest_install_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest install per device and install day, its source falling back to the agency."""
    return mobile.device_latest_install(mobile_event_rows(spark, tables_dir, INSTALL_COLUMNS))


def install_login_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each day's installing devices per source that later logged in to the app."""
    return mobile.install_login_rate(mobile_event_rows(spark, tables_dir, INSTALL_COLUMNS))


def top_campaigns_by_installs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten campaigns with most installing devices on each day."""
    return mobile.top_campaigns_by_installs(mobile_event_rows(spark, tables_dir, ["campaign"]))


def distinct_devices_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct installing devices per day and media source."""
    return mobile.distinct_devices_approx(mobile_event_rows(spark, tables_dir, []))


def first_app_login_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First login day of each current-app user id, with its customer."""
    return mobile.first_app_login(Tables(spark, tables_dir).app_logins)


def legacy_app_migration_flag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-app customers flagged when they used the legacy app since 2023-01-01."""
    return mobile.legacy_app_migration_flag(Tables(spark, tables_dir).app_logins)


def app_login_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly retention of app users by the week of their first login."""
    return mobile.app_login_retention(Tables(spark, tables_dir).app_logins)


def first_login_rows(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                     since: dt.date | None = None) -> DataFrame:
    """First-login attribution rows before merging: first logins of all history, or those from ``since`` on.

    ``since`` also leaves out sales that began before it.
    """
    t = Tables(spark, tables_dir)
    spans = crm.sales_spans(crm.clean_applications(t.applications, as_of))
    if since:
        spans = spans.where(F.col("date_bod01") >= F.lit(since))
    rows = mobile.first_login_attribution(t.app_logins, mobile_event_rows(spark, tables_dir, LOGIN_COLUMNS), spans)
    return rows.where(F.col("login_date") >= F.lit(since)) if since else rows


def first_login_attribution_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                                table_path: str | None = None, lookback_days: int = 15) -> DataFrame:
    """First-login sources merged into their keyed table (key plus app user id).

    A user's recomputed rows replace all stored ones, so a touch that arrives
    late takes the place of the fallback source instead of standing beside it.
    """
    table = VersionedTable(spark, table_path or new_run_dir(spark, "first_login_attribution"))
    # Later runs rank first logins over all history too, and merge only the recent ones.
    since = (as_of - dt.timedelta(days=lookback_days)).date() if table.exists() else None
    rows = first_login_rows(spark, tables_dir, as_of, since)
    return merge_upsert(table, rows, ["first_login_key", "sourceid"], replace=["sourceid"])


def install_attribution_rows(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Install attribution rows before merging."""
    return mobile.install_attribution(mobile_event_rows(spark, tables_dir, LOGIN_COLUMNS),
                                      first_login_rows(spark, tables_dir, as_of))


def _merge_installs(table: PartitionedTable, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge installs into their table, which is kept by install day; returns its new content."""
    table.merge(rows, keys)
    return table.read().select(*rows.columns) if table.exists() else rows.limit(0)


def install_attribution_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                            table_path: str | None = None, lookback_days: int = 15) -> DataFrame:
    """Source of each install, from the first login when the install's own is unknown
    or organic, merged into a table with one row per device and install day.
    Later runs merge the installs of the last ``lookback_days`` and leave other days' files as they are."""
    table = PartitionedTable(spark, table_path or new_run_dir(spark, "install_attribution"), "install_date")
    rows = install_attribution_rows(spark, tables_dir, as_of)
    if table.exists():
        rows = rows.where(F.col("install_date") >= F.lit((as_of - dt.timedelta(days=lookback_days)).date()))
    return _merge_installs(table, rows, ["install_date", "appsflyer_id"])


def install_sources_job(spark: SparkSession, tables_dir: str, first_logins_path: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        table_path: str | None = None, lookback_days: int = 15) -> DataFrame:
    """Installs with their sources, one stored row per install day, device and own source.

    First logins come from the table that ``first_login_attribution_job`` keeps
    at ``first_logins_path``.  Later runs merge the installs of the last
    ``lookback_days`` and look at logins of those days only.
    """
    table = PartitionedTable(spark, table_path or new_run_dir(spark, "install_sources"), "install_date")
    logins = VersionedTable(spark, first_logins_path).read()
    events = mobile_event_rows(spark, tables_dir, INSTALL_COLUMNS)
    if not table.exists():
        return _merge_installs(table, mobile.install_sources(events, logins), mobile.INSTALL_KEY)
    since = F.lit((as_of - dt.timedelta(days=lookback_days)).date())
    rows = mobile.install_sources(events, logins.where(F.col("login_date") >= since))
    return _merge_installs(table, rows.where(F.col("install_date") >= since), mobile.INSTALL_KEY)


def event_rebuild_job(spark: SparkSession, feed_dir: str, work_dir: str) -> DataFrame:
    """Rebuild the event table of ``work_dir`` from every Parquet file below ``feed_dir``, whatever the folders' depth.

    Nothing of the old table stays, and it is read until the new rows are complete.
    """
    from funnelkit.sources.landing import recursive_scan
    table = event_table(spark, work_dir)
    table.replace(mobile.with_event_day(mobile.event_history(recursive_scan(spark, feed_dir))))
    return table.read().select(*mobile.EVENT_COLUMNS)


# ---------------------------------------------------------------- touches

def touchpoints_job(spark: SparkSession, tables_dir: str, last_only: bool = False) -> DataFrame:
    """Marketing touches of the app-login, cash-loan landing and card landing feeds in one shape."""
    t = Tables(spark, tables_dir)
    return touches.touchpoints(mobile_event_rows(spark, tables_dir, TOUCH_COLUMNS), t.app_logins, t.web_leads, last_only=last_only)


def touch_dedup_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last touch per customer, feed and day, the form attribution joins read."""
    return touches.touch_dedup_daily(touchpoints_job(spark, tables_dir, last_only=True))


def _best_rows(spark, tables_dir, as_of):
    s, a, _ = _clean(spark, tables_dir, as_of)
    return crm.best_scoring_rows(crm.rank_scorings(s, a))


def web_cash_loan_attribution_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Web cash-loan requests credited to the newest landing lead of the day or the three before."""
    t = Tables(spark, tables_dir)
    daily = touches.touch_dedup_daily(touches.cashloan_touches(t.web_leads))
    return touches.web_cash_loan_attribution(_best_rows(spark, tables_dir, as_of), daily)


def web_card_attribution_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Web card requests credited to the newest allow-listed card lead of the same day."""
    t = Tables(spark, tables_dir)
    daily = touches.touch_dedup_daily(touches.card_touches(t.web_leads))
    return touches.web_card_attribution(_best_rows(spark, tables_dir, as_of), daily)


def last_touch_attribution_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                               table_path: str | None = None) -> DataFrame:
    """Last-touch attribution of every funnel key, merged on the key (every run recomputes all keys)."""
    lower = funnel.lower_funnel(build_funnel(spark, tables_dir, as_of))
    daily = touch_dedup_daily_job(spark, tables_dir)
    rows = touches.last_touch_attribution(lower, daily)
    table = VersionedTable(spark, table_path or new_run_dir(spark, "last_touch_attribution"))
    return merge_upsert(table, rows, [funnel.FUNNEL_KEY])


def signed_contract_credit_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Signed contracts and volume credited in equal shares to the touches before them, per source."""
    t = Tables(spark, tables_dir)
    return touches.signed_contract_credit(crm.clean_applications(t.applications, as_of), touchpoints_job(spark, tables_dir),
                                          t.mkt_sources)


def marketing_return_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Monthly ad spend per platform against the contracts and loan volume of all applications ever sent."""
    t = Tables(spark, tables_dir)
    applications = crm.clean_applications(t.applications, as_of, replace(RULES, crm_horizon_days=(as_of - dt.datetime(1900, 1, 1)).days))
    return touches.marketing_return(ad_spend_daily_job(spark, tables_dir), touches.contract_shares(applications, touchpoints_job(spark, tables_dir)))


def customer_journey_timeline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tagged timeline per customer of leads, logins, scorings and applications."""
    t = Tables(spark, tables_dir)
    return funnel_timeline(t)


def funnel_timeline(t: Tables) -> DataFrame:
    """The customer journey timeline over the tables of ``t``."""
    from funnelkit.plans.journey import customer_journey_timeline
    return customer_journey_timeline(t.web_leads, t.app_logins, t.scorings, t.applications)


# -------------------------------------------------------------- affiliate

def paylater_leads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten typed lead columns parsed from each affiliate lead document."""
    return affiliate.paylater_leads(Tables(spark, tables_dir).lead_raw)


def lead_identity_match_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Affiliate leads resolved to customers by exact phone number."""
    t = Tables(spark, tables_dir)
    return affiliate.lead_identity_match(affiliate.paylater_leads(t.lead_raw), t.contacts)


def partner_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay-later scorings and contracts stitched on offer id, labelled by onboarding partner."""
    t = Tables(spark, tables_dir)
    return affiliate.partner_funnel(t.scorings, t.applications)


def affiliate_app_clicks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The affiliate network's last app-login click per customer and day."""
    return affiliate.affiliate_app_clicks(mobile_event_rows(spark, tables_dir, ["click_id"]),
                                          Tables(spark, tables_dir).app_logins)


def affiliate_leads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day's last eligible affiliate lead per customer, with its confirming click."""
    t = Tables(spark, tables_dir)
    return affiliate.affiliate_leads(affiliate.paylater_leads(t.lead_raw), t.contacts,
                                     affiliate_app_clicks_job(spark, tables_dir))


def affiliate_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily affiliate report: per confirmed lead click, whether it became a scoring, qualified lead and contract."""
    return affiliate.affiliate_report(partner_funnel_job(spark, tables_dir), affiliate_leads_job(spark, tables_dir))


def report_text_export_job(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Replace the shared affiliate report with a header row and every cell as text; returns it read back."""
    from funnelkit.sources.export import export_text_report
    target = VersionedTable(spark, report_path or new_run_dir(spark, "affiliate_report_text"))
    return export_text_report(affiliate_report_job(spark, tables_dir), target)


# -------------------------------------------------------------------- ads

def _ad_insights(spark: SparkSession, name: str, rows: DataFrame, table_path: str | None) -> DataFrame:
    """Merge flattened records into one insight table, of which only their reporting months are rewritten."""
    table = ad_store.ad_table(spark, table_path or new_run_dir(spark, name))
    ad_store.merge_insights(table, rows, ad_store.PLATFORMS[name], [F.col(ads.EXTRACTED_AT).desc_nulls_last()])
    return table.read().drop(ads.EXTRACTED_AT, ad_store.REPORT_DAY, ad_store.REPORT_MONTH)


def facebook_ad_insights_job(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Flatten the five accounts and merge into the keyed table; the latest extraction wins."""
    return _ad_insights(spark, "facebook_ad_insights", ads.facebook_records(Tables(spark, tables_dir).ad_raw), table_path)


def google_ad_insights_job(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Flatten Google ad-level records and merge them into the keyed table; the latest extraction wins."""
    return _ad_insights(spark, "google_ad_insights", ads.google_ad_records(Tables(spark, tables_dir).ad_raw), table_path)


def tiktok_ad_insights_job(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Flatten TikTok daily records and merge them into the keyed table; the latest extraction wins."""
    return _ad_insights(spark, "tiktok_ad_insights", ads.tiktok_records(Tables(spark, tables_dir).ad_raw), table_path)


def google_campaigns_job(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Google campaign hourly records (98 keys) merged into a table keyed by campaign, day, hour and
    network; the latest extraction wins."""
    return _ad_insights(spark, "google_campaigns", ads.google_campaign_records(Tables(spark, tables_dir).ad_raw), table_path)


def ad_refresh_replay_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Catch up on every nightly refresh of the four insight tables, and report the restatements that came too late for it.

    The records are landed by reporting day first.  One row per table and day.
    """
    root = work_dir or new_run_dir(spark, "ad_refresh")
    landed = ad_store.ad_table(spark, f"{root}/landed")
    ad_store.land_ad_records(landed, Tables(spark, tables_dir).ad_raw)
    first, last = landed.read().agg(F.min(ad_store.REPORT_DAY), F.max(ad_store.REPORT_DAY)).first()
    last += dt.timedelta(days=ad_store.WINDOW_DAYS)
    return ad_store.missed_restatements(landed, ad_store.refresh_ad_tables(landed, root, first, last), first, last)


def ad_spend_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily spend, clicks and impressions per ad platform and campaign."""
    return ads.ad_spend_daily(*ads.spend_inputs(Tables(spark, tables_dir).ad_raw))


def cost_per_install_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily ad spend against attributed installs per platform, and the cost per install."""
    return ads.cost_per_install(ad_spend_daily_job(spark, tables_dir), mobile_event_rows(spark, tables_dir, []))


def campaign_hourly_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly Google campaign spend, clicks and impressions summed over ad networks."""
    raw = Tables(spark, tables_dir).ad_raw
    return ads.campaign_hourly_spend(ads.google_campaign_stats(raw, ads.HOURLY_COLUMNS))


def facebook_refresh_window_job(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2024, 3, 1),
                                end: dt.date = dt.date(2024, 3, 31), table_path: str | None = None) -> DataFrame:
    """Refresh a date window of the Facebook table: re-read the window widened
    by seven days and merge restated rows; keys outside it are untouched.
    Without ``table_path`` the table starts empty."""
    low = start - dt.timedelta(days=7)
    # The day stands in the document's text as it is written, so other records are told apart without parsing them.
    days = [F.col("_airbyte_data").contains(str(low + dt.timedelta(days=i))) for i in range((end - low).days + 1)]
    raw = Tables(spark, tables_dir).ad_raw.where(reduce(lambda a, b: a | b, days))
    path = table_path or new_run_dir(spark, "facebook_ad_insights")
    merged = _ad_insights(spark, "facebook_ad_insights", ads.in_date_window(ads.facebook_records(raw), "date_start", start, end), path)
    return ads.in_date_window(merged, "date_start", start, end)


# ---------------------------------------------------------------- checks

def source_freshness_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Freshness status per source: error when its newest recent row is over two days old or missing."""
    t = Tables(spark, tables_dir)
    sources = [
        ("scorings.dtime_updated", t.scorings, F.col("dtime_updated")),
        ("applications.dtime_updated", t.applications, F.col("dtime_updated")),
        ("offers.dtime_updated", t.offers, F.col("dtime_updated")),
        ("offer_links.dtime_updated", t.offer_links, F.col("dtime_updated")),
        ("credit_limits.dtime_modified", t.credit_limits, F.col("dtime_modified")),
        ("ad_raw._ab_source_file_last_modified", t.ad_raw, F.col("_ab_source_file_last_modified")),
        ("app_logins.login_date", t.app_logins, F.col("login_date")),
        ("web_leads.created_on", t.web_leads, F.col("created_on")),
    ]
    return quality.source_freshness(sources, as_of)


# ------------------------------------------------------------- streaming

def mobile_events_stream_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the event feed into the keyed event table (see ``streaming.feeds.mobile_events_stream``)."""
    from funnelkit.streaming.feeds import mobile_events_stream
    return mobile_events_stream(spark, Tables(spark, tables_dir).path("af_events"),
                                work_dir or new_run_dir(spark, "mobile_events_stream"))


def install_counts_stream_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream hourly install counts per media source, counting late files too."""
    from funnelkit.streaming.feeds import install_counts_stream
    return install_counts_stream(spark, Tables(spark, tables_dir).path("af_events"),
                                 work_dir or new_run_dir(spark, "install_counts_stream"))


def ad_restatement_stream_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream Facebook records into the keyed table so restated metrics replace earlier ones."""
    from funnelkit.streaming.feeds import ad_restatement_stream
    return ad_restatement_stream(spark, Tables(spark, tables_dir).path("ad_raw"),
                                 work_dir or new_run_dir(spark, "ad_restatement_stream"))


def lead_stream_landing_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream affiliate lead documents into parsed rows, dropping exact re-deliveries."""
    from funnelkit.streaming.feeds import lead_stream_landing
    return lead_stream_landing(spark, Tables(spark, tables_dir).path("lead_raw"),
                               work_dir or new_run_dir(spark, "lead_stream_landing"))


# ------------------------------------------------------------- analytics

def device_user_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity clusters of devices, app user ids and customers linked by events and logins."""
    from funnelkit.plans.analytics import device_user_components
    pairs = mobile_event_rows(spark, tables_dir, part_of_key=("appsflyer_id", "customer_user_id"))
    return device_user_components(pairs, Tables(spark, tables_dir).app_logins)


def stage_duration_quantiles_approx_job(spark: SparkSession, tables_dir: str,
                                        as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Approximate median and 90th percentile of stage-2 handover minutes per stage-1 channel."""
    from funnelkit.plans.analytics import stage_duration_quantiles_approx
    a = crm.clean_applications(Tables(spark, tables_dir).applications, as_of)
    durations = a.select("apl_bod01_channel",
                         crm.minutes_between("apl_bod01_bod02_dtm", "apl_bod02_dtm").alias("bod01_bod02_minutes"))
    return stage_duration_quantiles_approx(durations)


def install_fraud_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fraud score in [0, 1] per install, learnt from blocked installs."""
    from funnelkit.plans.analytics import install_fraud_scores
    return install_fraud_scores(mobile_event_rows(spark, tables_dir))


# ------------------------------------------------------------- gate, runs

def _watched(rules: BusinessRules) -> dict[str, str]:
    return {"owner": rules.gate_owner, "name": rules.gate_object, "object_type": rules.gate_object_type}


def change_gate_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    rules: BusinessRules = RULES) -> DataFrame:
    """``exit_code`` 1 when the upstream scoring package changed in the last five days."""
    return quality.change_gate(Tables(spark, tables_dir).change_log, as_of, **_watched(rules))


def funnel_gate_history_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                            rules: BusinessRules = RULES) -> DataFrame:
    """Which runs of the funnel schedule up to ``as_of`` the gate stopped, and how old the funnel table then was."""
    return quality.gate_history(Tables(spark, tables_dir).change_log, rules.funnel_schedule_start, as_of,
                                rules.funnel_schedule_hours, **_watched(rules))


def funnel_build_run_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         table_path: str | None = None) -> DataFrame:
    """The five-hourly funnel job: check the change gate, then build the cleaned
    inputs and merge the acquisition funnel.  A closed gate (exit code 1)
    stops the run before anything is written."""
    gate = change_gate_job(spark, tables_dir, as_of).first()
    if gate["exit_code"] != 0:
        raise RuntimeError(f"change gate closed: {gate['n_changed']} upstream change(s) in the last 5 days")
    return acquisition_funnel_job(spark, tables_dir, as_of, table_path)


def audience_export_job(spark: SparkSession, tables_dir: str, sql_path: str | None = None,
                        target_path: str | None = None) -> DataFrame:
    """Run a stored audience query over the source tables and save its rows as Parquet."""
    import os
    from funnelkit.sources.export import export_query
    from funnelkit.sources.tables import SOURCE_TABLES
    t = Tables(spark, tables_dir)
    for name in SOURCE_TABLES:
        getattr(t, name).createOrReplaceTempView(name)
    sql_path = sql_path or os.path.join(os.path.dirname(os.path.dirname(__file__)), "audiences",
                                        "app_users_without_contract.sql")
    target = VersionedTable(spark, target_path or new_run_dir(spark, "audience_export"))
    return export_query(spark, sql_path, target)


def raw_feed_db_export_job(spark: SparkSession, tables_dir: str, url: str | None = None,
                           table: str = "RAW_AF_INSTALLS", as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Load the landed installs documents into an external database table in
    batches of 15,000, replacing its content.  Without ``url`` an embedded
    Derby database private to this process is created in the run folder."""
    from funnelkit.sources.landing import jdbc_load, jdbc_read, with_read_bucket
    raw = land_mobile_feed_job(spark, tables_dir, "installs", as_of)
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"} if url is None else {}
    if url is None:
        url = "jdbc:derby:" + new_run_dir(spark, "raw_feed_db").replace("file:", "") + "/db;create=true"
    jdbc_load(with_read_bucket(raw.select("json_data")), url, table, batch_size=15000, properties=props)
    return jdbc_read(spark, url, table, properties=props).select("json_data")
