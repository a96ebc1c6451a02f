"""Mobile-attribution feed: landing raw documents, flattening them into keyed
events, and the install and login attribution built on those events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.config import RULES, BusinessRules
from funnelkit.functions.columns import (
    UNKNOWN_TEXT, day_of, extract_click_id, indicator, parse_timestamp, shift_hours,
    surrogate_key,
)
from funnelkit.operators.ranking import top_per_group

# The 43 text keys of a feed document, in the order the feed delivers them.
FEED_KEYS = (
    "event_time", "install_time", "event_name", "appsflyer_id", "customer_user_id", "media_source",
    "af_prt", "campaign", "af_adset", "af_ad", "af_sub1", "platform", "original_url", "advertising_id",
    "idfa", "idfv", "af_channel", "app_id", "af_ad_type", "is_retargeting", "retargeting_conversion_type",
    "is_primary_attribution", "af_attribution_lookback", "af_reengagement_window", "blocked_reason",
    "blocked_reason_value", "blocked_reason_rule", "blocked_sub_reason", "media_type", "utm_source",
    "utm_medium", "utm_term", "utm_content", "utm_campaign", "media_channel", "utm_id", "conversion_type",
    "campaign_type", "validation_reason_value", "rejected_reason", "fraud_reason", "fraud_sub_reason",
    "is_organic",
)

# Feeds flattened into the event table.
EVENT_FEEDS = ("installs", "inapps", "inapps_retargeting")

# Output columns of the flattened event table, in order.
EVENT_TEXT_COLUMNS = (
    "media_source", "idfa", "idfv", "af_prt", "af_channel", "advertising_id", "platform", "app_id",
    "af_sub1", "af_adset", "af_ad_type", "is_retargeting", "retargeting_conversion_type",
    "is_primary_attribution", "af_attribution_lookback", "af_reengagement_window", "blocked_reason_value",
    "blocked_reason_rule", "blocked_sub_reason", "media_type", "utm_source", "utm_medium", "utm_term",
    "utm_content", "utm_campaign", "media_channel", "utm_id", "conversion_type", "campaign_type",
    "validation_reason_value", "rejected_reason", "fraud_reason", "fraud_sub_reason", "is_organic",
    "blocked_reason", "event_name", "campaign", "appsflyer_id", "af_ad", "customer_user_id",
)

# Key of the event table; it includes the event name so that different events
# of one device at one instant stay apart.
EVENT_KEY = ("feed", "appsflyer_id", "customer_user_id", "advertising_id", "install_time", "event_time",
             "media_source", "is_primary_attribution", "event_name")

FEED_SCHEMA = ", ".join(f"{k} string" for k in FEED_KEYS)


# ------------------------------------------------------------------ landing

def rows_to_json(df: DataFrame, keys=FEED_KEYS) -> DataFrame:
    """One ``json_data`` document per row holding exactly ``keys``; NULL is written as JSON null."""
    return df.select(F.to_json(F.struct(*[F.col(k) for k in keys]), {"ignoreNullFields": "false"})
                     .alias("json_data"))


def feed_partitions(af_events: DataFrame, feed: str, as_of: dt.datetime, days: int = 2) -> DataFrame:
    """Rows of one feed delivered on the ``days`` complete days before ``as_of``'s day.

    The filter is on the partition columns ``feed`` and ``dt`` only, so a
    dataset partitioned by them is pruned to those folders.
    """
    day = as_of.date()
    wanted = [day - dt.timedelta(days=i) for i in range(1, days + 1)]
    return af_events.where((F.col("feed") == feed) & F.col("dt").isin(*wanted))


def parse_feed_documents(raw: DataFrame, feed: str) -> DataFrame:
    """The 43 text keys of landed feed documents, plus the feed name."""
    parsed = raw.select(F.from_json("json_data", FEED_SCHEMA).alias("d"))
    return parsed.select(F.lit(feed).alias("feed"), *[F.col(f"d.{k}").alias(k) for k in FEED_KEYS])


# --------------------------------------------------------------- flattening

def flatten_events(rows: DataFrame, rules: BusinessRules = RULES, keep: tuple = ()) -> DataFrame:
    """Typed event rows from feed text rows (``feed`` plus the 43 keys).

    Times move from the feed's UTC text to business time; the click id comes
    from the original URL, which is not kept.  ``keep`` names further columns to
    pass on.
    """
    h = rules.feed_utc_offset_hours
    return rows.select(
        F.col("feed"), *[F.col(c) for c in EVENT_TEXT_COLUMNS],
        extract_click_id("original_url").alias("click_id"),
        shift_hours(parse_timestamp("event_time"), h).alias("event_time"),
        shift_hours(parse_timestamp("install_time"), h).alias("install_time"),
        *keep,
    )


def with_event_key(events: DataFrame) -> DataFrame:
    return events.withColumn("event_key", surrogate_key(*EVENT_KEY))


def dedup_events(events: DataFrame, key: tuple = EVENT_KEY) -> DataFrame:
    """One row per event key (null-safe).  Exact repeats collapse map-side
    before the shuffle; of distinct rows sharing a key a fixed one is kept."""
    from funnelkit.operators.upsert import pick_per_key
    return pick_per_key(events, key)


EVENT_DAY = "event_date"
EVENT_COLUMNS = ("feed", *EVENT_TEXT_COLUMNS, "click_id", "event_time", "install_time", "event_key")


def with_event_day(events: DataFrame) -> DataFrame:
    """Adds the partition column of the event table: the event's local day,
    which the key (through ``event_time``) determines."""
    return events.withColumn(EVENT_DAY, day_of("event_time"))


def mobile_events(af_events: DataFrame, columns=None, rules: BusinessRules = RULES, part_of_key=None) -> DataFrame:
    """Flattened, de-duplicated, keyed events of the installs, in-app and retargeting feeds.

    ``columns`` names what a report reads beside the key, so that the scan and
    the shuffle leave the other columns (long URLs above all) out.
    ``part_of_key`` is for reports that only ask which values some columns of
    the key have together: it gives each combination once, and no event key.
    """
    rows = flatten_events(af_events.where(F.col("feed").isin(*EVENT_FEEDS)), rules)
    if part_of_key:
        return dedup_events(rows.select(*part_of_key), part_of_key)
    if columns is not None:
        rows = rows.select(*dict.fromkeys([*EVENT_KEY, *columns]))
    return with_event_key(dedup_events(rows))


def event_history(af_events: DataFrame, rules: BusinessRules = RULES) -> DataFrame:
    """Keyed events of all deliveries ever made: of rows sharing a key, the one delivered last.

    That is what merging the deliveries day by day leaves.  Rows of one day
    that differ are settled by their least values.
    """
    rows = flatten_events(af_events.where(F.col("feed").isin(*EVENT_FEEDS)), rules, keep=("dt",))
    # Rows meet before they are sorted, in parts that follow the number of file splits: a task
    # then sorts a sixth of a split's rows, however many files there are.
    rows = rows.repartition(6 * rows.rdd.getNumPartitions(), *EVENT_KEY)
    last = top_per_group(rows, EVENT_KEY, [F.col("dt").desc_nulls_last()], ties=EVENT_COLUMNS[:-1])
    return with_event_key(last.drop("dt"))


# --------------------------------------------------------------- delivery

def feed_delivery_check(af_events: DataFrame, rules: BusinessRules = RULES) -> DataFrame:
    """Per feed and delivery day: rows, distinct documents and late rows.

    A document is identified by a SHA-256 digest of its 43 keys (NULL written
    as JSON null), so the shuffle carries 32 bytes per document instead of the
    whole row, and rows are pre-counted per digest map-side.
    """
    doc = F.sha2(F.to_json(F.struct(*[F.col(k) for k in FEED_KEYS]), {"ignoreNullFields": "false"}), 256)
    local_day = day_of(shift_hours(parse_timestamp("event_time"), rules.feed_utc_offset_hours))
    late = local_day < F.date_sub(F.col("dt"), 1)
    per_doc = (af_events.select("feed", "dt", doc.alias("_doc"), indicator(late).alias("_late"))
               .groupBy("feed", "dt", "_doc")
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("_late").alias("_late")))
    return per_doc.groupBy("feed", "dt").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum("_late").cast("bigint").alias("n_late"),
    )


# ------------------------------------------------------------ installs

def _unknown_source(ms: Column) -> Column:
    return F.nullif(ms, F.lit(UNKNOWN_TEXT))


def device_latest_install(events: DataFrame) -> DataFrame:
    """Newest install record per device and install day, source falling back to the agency."""
    inst = events.where(F.col("event_name") == "install").select(
        "appsflyer_id", day_of("event_time").alias("install_date"), "install_time", "event_time",
        F.coalesce(_unknown_source(F.col("media_source")), F.col("af_prt")).alias("media_source"),
        "campaign", "platform")
    return top_per_group(inst, ["appsflyer_id", "install_date"], [F.col("event_time").desc_nulls_first()])


def install_login_rate(events: DataFrame) -> DataFrame:
    """Share of each day's installing devices that later logged in to the app.

    Only the device's latest login matters for "a login at or after the
    install", so logins reduce to one maximum per device before the join.
    """
    inst = device_latest_install(events)
    last_login = (events.where(F.col("event_name") == "DAS001").groupBy("appsflyer_id")
                  .agg(F.max("event_time").alias("_last_login")))
    j = inst.join(last_login, "appsflyer_id", "left")
    logged = indicator(F.col("_last_login") >= F.col("event_time"))
    return (j.groupBy("install_date", "media_source")
            .agg(F.count(F.lit(1)).alias("installs"), F.sum(logged).cast("bigint").alias("logged_in"))
            .withColumn("login_rate", F.col("logged_in") / F.col("installs")))


def top_campaigns_by_installs(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` campaigns with most installing devices on each day (a top-k report)."""
    inst = events.where((F.col("event_name") == "install") & F.col("campaign").isNotNull())
    counts = (inst.select(day_of("event_time").alias("install_date"), "campaign", "appsflyer_id").distinct()
              .groupBy("install_date", "campaign").agg(F.count(F.lit(1)).alias("installs")))
    w = Window.partitionBy("install_date").orderBy(F.col("installs").desc(), F.col("campaign").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("install_date", "rank", "campaign", "installs")


def distinct_devices_approx(events: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct installing devices per day and media source.

    By default the count is exact: (day, source, device) triples are
    de-duplicated map-side, so the shuffle carries at most one row per device
    and group.  HyperLogLog++ sketches (``rsd`` given) are smaller still but
    can miscount tiny groups by a register collision, which the report must
    not do for groups of up to 100 devices.
    """
    inst = events.where(F.col("event_name") == "install").select(
        day_of("event_time").alias("install_date"), "media_source", "appsflyer_id")
    if rsd is not None:
        return inst.groupBy("install_date", "media_source").agg(
            F.approx_count_distinct("appsflyer_id", rsd).alias("devices"))
    return (inst.distinct().groupBy("install_date", "media_source")
            .agg(F.count("appsflyer_id").alias("devices")))


# ------------------------------------------------------------- logins

def first_app_login(app_logins: DataFrame) -> DataFrame:
    """First login day of each current-app user id, with its customer."""
    gma = app_logins.where((F.col("app") == "GMA") & F.col("sourceid").isNotNull()) \
        .select("sourceid", "cuid", "login_date").distinct()
    first = top_per_group(gma, ["sourceid"], [F.col("login_date").asc_nulls_last()])
    return first.select("sourceid", "cuid", F.col("login_date").alias("first_login_date"))


def legacy_app_migration_flag(app_logins: DataFrame, rules: BusinessRules = RULES) -> DataFrame:
    """Current-app customers flagged when they used the legacy app since the cut-off."""
    gma = app_logins.where(F.col("app") == "GMA").select("cuid").distinct()
    legacy = (app_logins.where((F.col("app") == "CAPP") & (F.col("login_date") >= F.lit(rules.legacy_since)))
              .groupBy("cuid").agg(F.max("login_date").alias("last_legacy_login")))
    j = gma.join(legacy, "cuid", "left")
    return j.select("cuid", "last_legacy_login", indicator(F.col("last_legacy_login").isNotNull()).alias("f_capp_to_gma"))


def login_touch_candidates(events: DataFrame) -> DataFrame:
    """Per app user and day, the paid app-login event that explains the day's logins.

    Candidates are 'DAS001' events whose source (or agency, when the source is
    unknown) is known and not 'organic'; android is preferred to ios, then the
    earliest event.
    """
    ms = F.coalesce(_unknown_source(F.col("media_source")), F.col("af_prt"))
    c = events.where(F.col("customer_user_id").isNotNull() & (F.col("event_name") == "DAS001")
                     & ms.isNotNull() & (ms != "organic")).select(
        ms.alias("media_source"), "event_time", "appsflyer_id", "customer_user_id",
        *[F.nullif(F.col(x), F.lit(UNKNOWN_TEXT)).alias(x) for x in ("campaign", "af_adset", "af_ad", "af_sub1", "platform")],
        day_of("event_time").alias("event_date")).distinct()
    pref = F.when(F.col("platform") == "android", F.lit(0)).when(F.col("platform") == "ios", F.lit(1)).otherwise(F.lit(9))
    return top_per_group(c, ["event_date", "customer_user_id"], [pref.asc(), F.col("event_time").asc_nulls_last()],
                         ties=("platform", "media_source", "campaign", "af_adset", "af_ad", "af_sub1", "appsflyer_id"))


def first_login_attribution(app_logins: DataFrame, events: DataFrame, funnel: DataFrame,
                            rules: BusinessRules = RULES) -> DataFrame:
    """Source of each app user's first login: the day's paid touch, else the
    point-of-sale (SA), telesales or store-organic (ASO) fallback.

    ``funnel`` holds the application stage columns ``key_id_cuid``,
    ``date_bod01``, ``date_sign`` and ``proc_bod01_channel``: the acquisition
    funnel, the application stages or just ``crm.sales_spans``.  A login inside the
    stage-1-to-signing span of an SA or TLS application takes that channel; a
    customer with both kinds gets two rows.  14 columns; the
    app user id (``sourceid``) makes the key unique.
    """
    logins = app_logins.where((F.col("app") == "GMA") & F.col("sourceid").isNotNull())
    first = top_per_group(logins, ["sourceid"], [F.col("login_date").asc_nulls_last()],
                          ties=("customer_type", "contract_status", "cuid"))
    legacy = (app_logins.where((F.col("app") == "CAPP") & (F.col("login_date") >= F.lit(rules.legacy_since)))
              .groupBy(F.col("cuid").cast("string").alias("_l_cuid")).agg(F.max("login_date").alias("_last_capp")))
    spans = (funnel.where(F.col("proc_bod01_channel").isin("TLS", "SA"))
             .select(F.col("key_id_cuid").cast("string").alias("_s_cuid"), "date_bod01", "date_sign",
                     "proc_bod01_channel").distinct())
    g = first.join(legacy, F.col("cuid").cast("string") == F.col("_l_cuid"), "left")
    g = g.join(spans, (F.col("cuid").cast("string") == F.col("_s_cuid"))
               & F.col("login_date").between(F.col("date_bod01"), F.col("date_sign")), "left")
    touch = login_touch_candidates(events).select(
        F.col("event_date").alias("_t_date"), F.col("customer_user_id").alias("_t_user"),
        F.col("media_source").alias("_t_source"), "appsflyer_id", "campaign", "af_adset", "af_ad", "af_sub1", "platform")
    j = g.join(touch, (g["login_date"] == touch["_t_date"]) & (g["sourceid"] == touch["_t_user"]), "left")
    fallback = (F.when(F.col("proc_bod01_channel") == "SA", F.lit("POS"))
                .when(F.col("proc_bod01_channel") == "TLS", F.lit("TLS"))
                .when(F.col("proc_bod01_channel").isNull(), F.lit("ASO")))
    source = F.coalesce(F.col("_t_source"), fallback)
    out = j.select(
        "login_date", "platform", "customer_type", "contract_status", source.alias("media_source"),
        "campaign", "af_adset", "af_ad", "af_sub1", indicator(F.col("_last_capp").isNotNull()).alias("capp_to_gma"),
        "cuid", "appsflyer_id", "sourceid").distinct()
    return out.withColumn("first_login_key", surrogate_key("login_date", "appsflyer_id", "media_source"))


def install_attribution(events: DataFrame, first_logins: DataFrame) -> DataFrame:
    """Source of each install, taken from the first login when the install's own
    source is unknown or organic, and whether the device logged in.

    One row per device and install day (its newest install record).  Of several
    users who first logged in on one device, the earliest speaks for it.
    """
    inst = device_latest_install(events)
    device_logins = top_per_group(first_logins.where(F.col("appsflyer_id").isNotNull()), ["appsflyer_id"],
                                  [F.col("login_date").asc_nulls_last()])
    fl = device_logins.select(
        F.col("appsflyer_id").alias("_f_device"), F.col("media_source").alias("_f_source"),
        F.col("campaign").alias("_f_campaign"), "customer_type", "contract_status", "capp_to_gma", "cuid")
    j = inst.join(fl, inst["appsflyer_id"] == fl["_f_device"], "left")
    own = F.col("media_source")
    return j.select(
        "install_date", "appsflyer_id",
        F.coalesce(F.when(own.isin(UNKNOWN_TEXT, "organic"), F.lit(None)).otherwise(own), F.col("_f_source")).alias("media_source"),
        F.coalesce(F.nullif(F.col("campaign"), F.lit(UNKNOWN_TEXT)), F.col("_f_campaign")).alias("campaign"),
        indicator(F.col("_f_device").isNotNull()).alias("has_logged_in"),
        "platform", "customer_type", "contract_status", "capp_to_gma", "cuid",
        surrogate_key("install_date", "appsflyer_id", own).alias("install_key"),
    )


FIRST_LOGIN_COLUMNS = ("login_date", "platform", "customer_type", "contract_status", "media_source", "campaign", "af_adset",
                       "af_ad", "af_sub1", "capp_to_gma", "cuid", "appsflyer_id", "sourceid")
INSTALL_KEY = ("install_date", "appsflyer_id", "own_source")


def install_sources(events: DataFrame, first_logins: DataFrame) -> DataFrame:
    """One row per install day, device and the source the install itself names.

    Where that source is missing or organic, ``media_source`` is that of the
    device's earliest first login, and so is a missing campaign.  Of several
    records of an install the newest counts.
    """
    inst = events.where(F.col("event_name") == "install").select(
        day_of("event_time").alias("install_date"), "appsflyer_id",
        F.coalesce(_unknown_source(F.col("media_source")), F.col("af_prt")).alias("own_source"),
        "event_time", "campaign", "platform")
    age = F.rank().over(Window.partitionBy(*INSTALL_KEY).orderBy(F.col("event_time").desc_nulls_last()))
    newest = inst.withColumn("_age", age).where(F.col("_age") == 1).drop("_age", "event_time").distinct()
    login = top_per_group(first_logins.where(F.col("appsflyer_id").isNotNull()), ["appsflyer_id"],
                          [F.col("login_date").asc_nulls_last()], ties=FIRST_LOGIN_COLUMNS).select(
        F.col("appsflyer_id").alias("_device"), F.col("media_source").alias("_source"), F.col("campaign").alias("_campaign"),
        "customer_type", "contract_status", "capp_to_gma", "cuid")
    rows = newest.join(login, newest["appsflyer_id"] == login["_device"], "left").select(
        *INSTALL_KEY, F.coalesce(F.nullif(F.col("own_source"), F.lit("organic")), F.col("_source")).alias("media_source"),
        F.coalesce(F.nullif(F.col("campaign"), F.lit(UNKNOWN_TEXT)), F.col("_campaign")).alias("campaign"), "platform",
        indicator(F.col("_device").isNotNull()).alias("has_logged_in"),
        "customer_type", "contract_status", "capp_to_gma", "cuid")
    return top_per_group(rows, INSTALL_KEY, [], ties=("media_source", "campaign", "platform"))


def app_login_retention(app_logins: DataFrame) -> DataFrame:
    """Per week of first login and week since then: how many of the users logged in, and their share.

    A user's weeks are counted from the own first login day.  Each user shrinks
    to one row holding the distinct login days before anything is counted.
    """
    users = (app_logins.where((F.col("app") == "GMA") & F.col("sourceid").isNotNull())
             .groupBy("sourceid").agg(F.min("login_date").alias("first"), F.collect_set("login_date").alias("days")))
    weeks = F.array_distinct(F.transform("days", lambda day: F.floor(F.datediff(day, F.col("first")) / 7).cast("int")))
    counts = (users.select(F.trunc("first", "week").alias("cohort_week"), F.explode(weeks).alias("week_no"))
              .groupBy("cohort_week", "week_no").agg(F.count("*").alias("users")))
    cohort = F.max(F.when(F.col("week_no") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return (counts.withColumn("cohort_users", cohort)
            .withColumn("retention", F.col("users") / F.col("cohort_users")))
