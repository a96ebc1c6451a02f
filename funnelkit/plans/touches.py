"""Marketing touches and last-touch attribution of funnel conversions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.config import RULES, BusinessRules
from funnelkit.functions.columns import UNKNOWN_TEXT, day_of, null_if, recode
from funnelkit.operators.joins import left_join_spread
from funnelkit.operators.ranking import top_per_group

TOUCH_COLUMNS = ("source_system", "lead_timestamp", "cuid", "media_source", "utm_medium", "utm_campaign",
                 "utm_term", "utm_content", "page")
TOUCH_DETAIL = ("lead_timestamp", "cuid", "media_source", "utm_medium", "utm_campaign", "utm_term",
                "utm_content", "page")

APP_FEED, CASHLOAN_FEED, CARD_FEED = "appsflyer", "cashloan_ldp", "cc_ldp"


def _null_str() -> Column:
    return F.lit(None).cast("string")


def app_touches(events: DataFrame, app_logins: DataFrame, last_only: bool = False) -> DataFrame:
    """Paid app-login events resolved to a customer by a same-day current-app login.

    ``last_only`` keeps the last event of each app user and day and each login
    once, so a busy user brings one row a day to the join instead of all pairs.
    """
    e = events.where((F.col("event_name") == "DAS001") & F.col("media_source").isNotNull()
                     & (F.col("media_source") != "organic")).select(
        "customer_user_id", "event_time", "media_source", "af_adset", "campaign", "af_ad",
        day_of("event_time").alias("_day"))
    lg = app_logins.where((F.col("app") == "GMA") & F.col("cuid").isNotNull()).select("sourceid", "login_date", "cuid")
    if last_only:
        e = top_per_group(e.where(F.col("customer_user_id").isNotNull()), ["customer_user_id", "_day"],
                          [F.col("event_time").desc_nulls_last()], ties=("media_source", "af_adset", "campaign", "af_ad"))
        lg = lg.distinct()
    j = e.join(lg, (e["customer_user_id"] == lg["sourceid"]) & (e["_day"] == lg["login_date"]))
    return j.select(F.lit(APP_FEED).alias("source_system"), F.col("event_time").alias("lead_timestamp"),
                    F.col("cuid").cast("string").alias("cuid"), "media_source",
                    F.col("af_adset").alias("utm_medium"), F.col("campaign").alias("utm_campaign"),
                    _null_str().alias("utm_term"), F.col("af_ad").alias("utm_content"), _null_str().alias("page"))


def cashloan_touches(web_leads: DataFrame) -> DataFrame:
    w = web_leads.where((F.col("product") == "cashloan") & F.col("utm_source").isNotNull()
                        & (F.col("utm_source") != UNKNOWN_TEXT))
    return w.select(F.lit(CASHLOAN_FEED).alias("source_system"), F.col("created_on").alias("lead_timestamp"),
                    F.col("id_cuid").alias("cuid"), F.col("utm_source").alias("media_source"),
                    *[null_if(c, UNKNOWN_TEXT).alias(c) for c in ("utm_medium", "utm_campaign", "utm_term", "utm_content")],
                    F.col("page"))


def card_touches(web_leads: DataFrame, rules: BusinessRules = RULES) -> DataFrame:
    allowed = [s.upper() for s in rules.web_card_sources]
    w = web_leads.where((F.col("product") == "card") & F.col("utm_source").isNotNull()
                        & (F.col("utm_source") != UNKNOWN_TEXT) & F.upper("utm_source").isin(*allowed))
    return w.select(F.lit(CARD_FEED).alias("source_system"), F.col("created_on").alias("lead_timestamp"),
                    F.col("id_cuid").alias("cuid"), F.col("utm_source").alias("media_source"),
                    "utm_medium", "utm_campaign", "utm_term", "utm_content", _null_str().alias("page")).distinct()


def touchpoints(events: DataFrame, app_logins: DataFrame, web_leads: DataFrame, rules: BusinessRules = RULES,
                last_only: bool = False) -> DataFrame:
    """Touches of the three feeds in one nine-column shape; ``last_only`` is that of ``app_touches``."""
    return (app_touches(events, app_logins, last_only).unionByName(cashloan_touches(web_leads))
            .unionByName(card_touches(web_leads, rules)))


def touch_dedup_daily(touches: DataFrame) -> DataFrame:
    """The last touch per customer, feed and day: all that last-touch attribution needs."""
    t = touches.where(F.col("cuid").isNotNull()).withColumn("touch_date", day_of("lead_timestamp"))
    last = top_per_group(t, ["source_system", "cuid", "touch_date"], [F.col("lead_timestamp").desc_nulls_first()],
                         ties=("media_source", "utm_medium", "utm_campaign", "utm_content"))
    return last.select("source_system", "cuid", "touch_date", "lead_timestamp", "media_source", "utm_medium",
                       "utm_campaign", "utm_term", "utm_content", "page")


def attribute(conversions: DataFrame, daily_touches: DataFrame, keys: list[str]) -> DataFrame:
    """Credit each conversion with the newest touch of its route.

    ``conversions`` carries ``keys`` plus the route: ``_feed`` (NULL for none),
    ``_cuid``, and the inclusive day window ``_lo``..``_hi``.  The window is
    expanded into its days (a few per conversion), so the join is a plain
    equi-join on (feed, customer, day); a busy customer's touches spread
    over many join keys instead of one.  Conversions without a match keep
    their key with NULL touch columns.
    """
    days = conversions.withColumn("_day", F.explode_outer(F.sequence(F.col("_lo"), F.col("_hi"))))
    t = daily_touches.select(F.col("source_system").alias("_t_feed"), F.col("touch_date").alias("_t_day"),
                             *[F.col(c).alias("_t_" + c) for c in TOUCH_DETAIL])
    j = left_join_spread(days, t, [("_feed", "_t_feed"), ("_cuid", "_t_cuid"), ("_day", "_t_day")])
    best = top_per_group(j, keys, [F.col("_t_feed").asc_nulls_last(), F.col("_t_lead_timestamp").desc_nulls_first()])
    return best.select(*keys, F.col("_t_feed").alias("source_system"),
                       *[F.col("_t_" + c).alias(c) for c in TOUCH_DETAIL])


def _web_conversions(best_rows: DataFrame, products: tuple, feed: str, lookback_days: int) -> DataFrame:
    c = best_rows.where(F.col("product").isin(*products) & F.col("apl_bod0_channel").isin("WEB", "WEB_CC")
                        & F.col("apl_bod0_sa_code").isNull())
    day = day_of("apl_bod0_dtm")
    return c.select("skf_approval_process_head", "product", F.lit(feed).alias("_feed"),
                    F.col("id_cuid").alias("_cuid"), F.date_sub(day, lookback_days).alias("_lo"), day.alias("_hi"))


def web_cash_loan_attribution(best_rows: DataFrame, daily_touches: DataFrame, rules: BusinessRules = RULES) -> DataFrame:
    """Web cash-loan requests credited to the newest landing lead of the conversion day or the 3 days before."""
    conv = _web_conversions(best_rows, rules.cashloan_types, CASHLOAN_FEED, 3)
    return attribute(conv, daily_touches, ["skf_approval_process_head", "product"])


def web_card_attribution(best_rows: DataFrame, daily_touches: DataFrame, rules: BusinessRules = RULES) -> DataFrame:
    """Web card requests credited to the newest allow-listed card lead of the same day."""
    conv = _web_conversions(best_rows, rules.card_types, CARD_FEED, 0)
    return attribute(conv, daily_touches, ["skf_approval_process_head", "product"])


def last_touch_attribution(lower: DataFrame, daily_touches: DataFrame) -> DataFrame:
    """Exactly one row per funnel key naming the touch credited with it.

    Each lower-funnel row has at most one route, derived from its product and
    sales platform, so the touches are joined once (not once per route):

    * Cashloan or Card on the current app: app touches on the app touch day;
    * Cashloan on the web: cash-loan leads on the funnel day or the 3 days before;
    * Card on the web: card leads on the funnel day;
    * Cashloan on the legacy app: 'capp'; Cashloan elsewhere: 'others', no touch;
    * anything else, or no match: the key with NULL columns.
    """
    prod, plat = F.col("product_type"), F.col("platform_onl_sale")
    feed = (F.when(prod.isin("Cashloan", "Card") & (plat == "HAPP"), F.lit(APP_FEED))
            .when((prod == "Cashloan") & (plat == "Web"), F.lit(CASHLOAN_FEED))
            .when((prod == "Card") & (plat == "Web"), F.lit(CARD_FEED)))
    lo = (F.when(plat == "HAPP", F.col("date_gma_first_touchpoint"))
          .when(prod == "Cashloan", F.date_sub(F.col("date_bod0"), 3)).otherwise(F.col("date_bod0")))
    hi = F.when(plat == "HAPP", F.col("date_gma_first_touchpoint")).otherwise(F.col("date_bod0"))
    fixed = (F.when((prod == "Cashloan") & (plat == "CAPP"), F.lit("capp"))
             .when((prod == "Cashloan") & ~plat.isin("CAPP", "HAPP", "Web"), F.lit("others")))
    conv = lower.select("funnel_key", feed.alias("_feed"), F.col("cuid").alias("_cuid"),
                        F.when(feed.isNotNull(), lo).alias("_lo"), F.when(feed.isNotNull(), hi).alias("_hi"),
                        fixed.alias("_fixed")).distinct()
    # Rows without a feed find no touch in the join and keep their fixed label.
    days = conv.withColumn("_day", F.explode_outer(F.sequence(F.col("_lo"), F.col("_hi"))))
    t = daily_touches.select(F.col("source_system").alias("_t_feed"), F.col("touch_date").alias("_t_day"),
                             *[F.col(c).alias("_t_" + c) for c in TOUCH_DETAIL])
    # Most funnel rows have no route (NULL feed); they spread instead of sharing one partition.
    j = left_join_spread(days, t, [("_feed", "_t_feed"), ("_cuid", "_t_cuid"), ("_day", "_t_day")])
    both = j.select("funnel_key", F.coalesce(F.col("_t_feed"), F.col("_fixed")).alias("source_system"),
                    *[F.col("_t_" + c).alias(c) for c in TOUCH_DETAIL])
    return top_per_group(both, ["funnel_key"], [F.col("source_system").asc_nulls_last(),
                                                F.col("lead_timestamp").desc_nulls_first()])


def contract_shares(applications: DataFrame, touches: DataFrame, lookback_days: int = 3) -> DataFrame:
    """Signed contracts with the touches that came before: ``_signed_day``, ``source_system``, ``source``, ``_share`` and ``_volume``.

    A touch counts for a contract of the same customer from its own day to
    ``lookback_days`` later, and all touches of a contract share it equally.  Contracts without a touch stand in a row without
    source.  ``applications`` are cleaned.  Touches are counted per customer, day and source before the join,
    so a busy customer brings a few rows to it, not every touch.
    """
    contract = ["skp_credit_case", "id_cuid", "_signed_day", "apl_vol"]
    signed = (applications.where(F.col("apl_sign_dtm").isNotNull() & F.col("apl_bod01_bod02_dtm").isNotNull())
              .select("skp_credit_case", "id_cuid", day_of("apl_bod01_bod02_dtm").alias("_signed_day"), "apl_vol").distinct())
    counted = (touches.where(F.col("cuid").isNotNull()).distinct()
               .groupBy(F.col("cuid").alias("_cuid"), day_of("lead_timestamp").alias("_touch_day"), "source_system",
                        F.upper("media_source").alias("source")).agg(F.count("*").alias("_n")))
    days = signed.withColumn("_day", F.explode(F.sequence(F.date_sub("_signed_day", lookback_days), F.col("_signed_day"))))
    matched = days.join(counted, (days["id_cuid"] == counted["_cuid"]) & (days["_day"] == counted["_touch_day"]), "left")
    # Days without a touch give rows without source; they count only if the contract has no touch at all.
    touched = matched.groupBy(*contract, "source_system", "source").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_n"))
    touched = touched.withColumn("_all", F.sum("_n").over(Window.partitionBy(*contract)))
    share = F.when(F.col("_all") == 0, F.lit(1.0)).otherwise(F.col("_n") / F.col("_all"))
    return (touched.where((F.col("_n") > 0) | (F.col("_all") == 0)).withColumn("_share", share)
            .withColumn("_volume", F.col("_share") * F.coalesce(F.col("apl_vol").cast("double"), F.lit(0.0)))
            .select("_signed_day", "source_system", "source", "_share", "_volume"))


def signed_contract_credit(applications: DataFrame, touches: DataFrame, sources: DataFrame, lookback_days: int = 3) -> DataFrame:
    """Signed contracts and their volume, shared equally among the touches that came before, in total per source.

    ``sources`` names the platform of each source; the rest is that of ``contract_shares``.
    """
    credit = (contract_shares(applications, touches, lookback_days).groupBy("source_system", "source")
              .agg(F.sum("_share").alias("contracts"), F.sum("_volume").alias("volume")))
    platforms = sources.groupBy(F.upper("utm_source").alias("source")).agg(F.max("platform").alias("platform"))
    return credit.join(platforms, "source", "left").select("source_system", "source", "platform", "contracts", "volume")


def marketing_return(spend_daily: DataFrame, shares: DataFrame, rules: BusinessRules = RULES) -> DataFrame:
    """Monthly ad spend of each platform against the contracts and volume that its touches brought in.

    ``spend_daily`` is the daily spend by platform, ``shares`` that of ``contract_shares``.
    """
    platform = recode("source", [(source.upper(), name) for source, name in rules.paid_touch_sources])
    credit = (shares.select(F.trunc("_signed_day", "month").alias("month"), platform.alias("platform"), "_share", "_volume")
              .where(F.col("platform").isNotNull()).groupBy("month", "platform").agg(F.sum("_share").alias("_contracts"), F.sum("_volume").alias("_volume")))
    spend = spend_daily.groupBy(F.trunc("day", "month").alias("month"), "platform").agg(F.sum("spend").alias("spend"))
    both = spend.join(credit, ["month", "platform"], "full").select(
        "month", "platform", "spend", F.coalesce("_contracts", F.lit(0.0)).alias("contracts"), F.coalesce("_volume", F.lit(0.0)).alias("volume"))
    return both.withColumns({"cost_per_contract": F.try_divide("spend", "contracts"), "return_on_spend": F.try_divide("volume", "spend")})
