"""Business constants of the pipelines, kept in one frozen object.

Every pipeline takes ``as_of`` explicitly.  The defaults below are the business
rules (cut-over dates, code lists, special ids) the pipelines apply; deployments
with other codes pass their own :class:`BusinessRules`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Reporting instant of the bundled sample tables; production runs pass their own.
DEFAULT_AS_OF = dt.datetime(2024, 4, 1, 0, 0, 0)


@dataclass(frozen=True)
class BusinessRules:
    # Look-back horizons of the CRM staging reads, in days.
    crm_horizon_days: int = 90
    offer_horizon_days: int = 190
    # Offer-bridge campaign window around the run instant: [as_of - 190 d, as_of + 100 d).
    link_window_back_days: int = 190
    link_window_ahead_days: int = 100
    link_rank_cutover: dt.datetime = dt.datetime(2019, 10, 9)
    # Oldest scoring considered by the scoring-to-offer step.
    scoring_start: dt.datetime = dt.datetime(2019, 10, 1)
    # Cut-over date of the card limit types and the bulk-import filter.
    card_cutover: dt.datetime = dt.datetime(2023, 4, 21)
    # Online agent consult: start of online scoring, and the date the agent code
    # moved from landing visits onto the scoring row.
    consult_start: dt.datetime = dt.datetime(2021, 5, 25)
    consult_code_cutover: dt.datetime = dt.datetime(2021, 7, 14)
    visits_start: dt.datetime = dt.datetime(2019, 10, 1)
    # Employee id of the app robot that signs and consults inside the mobile app.
    app_robot_employee: int = 900000001
    # Application case excluded from the application stages.
    excluded_credit_case: int = 80000000013
    # Three-letter prefixes of partner (direct-sales agency) agent codes.
    partner_prefixes: tuple = ("DSK", "FTL", "RNB", "MVL", "KIO", "ZAP", "QTE")
    # Scoring agent codes that are system users, not people; the first leaves no agent code at all.
    system_agent_codes: tuple = ("SYSAUTO", "SYSAPI", "SYSBATCH", "SYSWEB")
    # System user that onboards pay-later customers.
    onboarding_code: str = "SYSWEB"
    # Trigger sources of online scorings that can carry an agent consult.
    online_trigger_sources: tuple = ("WEB", "CAPP", "TLSLP", "GMA", "LP_CC")
    # Trigger sources counted as digitally initiated without a consult.
    digital_trigger_sources: tuple = ("WEB", "CAPP", "WEB_TLS", "GMA", "LP_CC")
    # API users of the e-POS channel, counted as digitally initiated.
    epos_api_users: tuple = ("SYSAPI",)
    # Offer types and product groups kept by the lower funnel.
    lower_funnel_products: tuple = ("ACL", "ACLX", "CLX", "CLX_CB", "CCX", "CC_SC", "CC_EC", "BNPL")
    cashloan_types: tuple = ("ACL", "ACLX", "CLX")
    card_types: tuple = ("CCX", "CC_SC", "CC_EC")
    paylater_label: str = "Pay Later"
    # Web allow-list of card landing-page sources (marketing source list, platform Web).
    web_card_sources: tuple = ("google", "facebook", "tiktok", "zalo", "coccoc_ads")
    # Accepted scoring channels.
    accepted_channels: tuple = ("TLS", "SA", "MOB_APP", "ACL_VIRTUAL", "WEB", "WEB_TLS", "WEB_CC", "Icash", "GMA")
    # Legacy-app logins counted for migration from this day on.
    legacy_since: dt.date = dt.date(2023, 1, 1)
    # Affiliate report.
    affiliate_since: dt.date = dt.date(2023, 1, 1)
    affiliate_media_source: str = "affnet_int"
    affiliate_partner: str = "NOVA"
    # Pay-later onboarding partners: salesroom or trigger code -> partner label.
    paylater_partners: tuple = (("AFF_NOVA", "NOVA"), ("AFF_ORBIT", "ORBIT"), ("AFF_PULSE", "PULSE"), ("AFF_QUILL", "QUILL"))
    # Lead sources meaning the app, and the one meaning the web.
    affiliate_app_sources: tuple = ("GMA", "HomeApp", "HAPP_BLOGPOST", "MKT_HAPP")
    affiliate_web_source: str = "AC"
    # Buckets of a new funnel table; for larger funnels as many as give a bucket some hundred megabytes.
    funnel_buckets: int = 4
    # Zone of all local times in the tables.
    time_zone: str = "Asia/Ho_Chi_Minh"
    # Mobile attribution: hours from the feed's UTC text to business time.
    feed_utc_offset_hours: int = 7
    # Media sources of the ad platforms, for cost per install.
    platform_media_sources: tuple = (
        ("Facebook Ads", "facebook"),
        ("googleadwords_int", "google"),
        ("tiktokglobal_int", "tiktok"),
        ("bytedanceglobal_int", "tiktok"),
    )
    # Sources of touches that each ad platform is paid for, in any case of letters.
    paid_touch_sources: tuple = (
        ("facebook", "facebook"), ("facebook ads", "facebook"), ("google", "google"), ("googleadwords_int", "google"),
        ("tiktok", "tiktok"), ("tiktokglobal_int", "tiktok"), ("bytedanceglobal_int", "tiktok"),
    )
    # The upstream package whose changes stop the funnel build, as its database's change log names it.
    gate_owner: str = "CRM_CORE"
    gate_object: str = "SCORING_PACKAGE"
    gate_object_type: str = "PACKAGE"
    # First run of the five-hourly funnel schedule.
    funnel_schedule_start: dt.datetime = dt.datetime(2023, 10, 8)
    funnel_schedule_hours: int = 5
    extra: dict = field(default_factory=dict)


RULES = BusinessRules()
