"""Analytics on the event and funnel tables: identity clusters, approximate
quantiles and an install-fraud score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.columns import epoch_seconds
from funnelkit.operators.graph import connected_components

# Columns a fraud score may not read: they carry the verdict itself.
FRAUD_LABEL_COLUMNS = ("blocked_reason", "blocked_reason_value", "blocked_reason_rule", "blocked_sub_reason",
                       "fraud_reason", "fraud_sub_reason", "rejected_reason", "validation_reason_value")

# Categorical event columns the fraud score reads.
FRAUD_CATEGORICAL = ("media_source", "af_prt", "platform", "af_channel", "app_id", "af_ad_type", "is_retargeting",
                     "retargeting_conversion_type", "is_primary_attribution", "af_attribution_lookback",
                     "media_type", "conversion_type", "campaign_type", "is_organic", "campaign", "af_adset",
                     "utm_source", "media_channel")


def identity_edges(events: DataFrame, app_logins: DataFrame) -> DataFrame:
    """Undirected links device-user (events) and user-customer (current-app logins)."""
    ev = events.where(F.col("appsflyer_id").isNotNull() & F.col("customer_user_id").isNotNull()).select(
        F.concat(F.lit("device:"), "appsflyer_id").alias("src"), F.concat(F.lit("user:"), "customer_user_id").alias("dst"))
    lg = app_logins.where((F.col("app") == "GMA") & F.col("sourceid").isNotNull() & F.col("cuid").isNotNull()).select(
        F.concat(F.lit("user:"), "sourceid").alias("src"), F.concat(F.lit("customer:"), F.col("cuid").cast("string")).alias("dst"))
    return ev.unionByName(lg).distinct()


def device_user_components(events: DataFrame, app_logins: DataFrame) -> DataFrame:
    """Identity clusters: each node with its component (smallest node text) and size."""
    comps = connected_components(identity_edges(events, app_logins))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select("node", "component", "component_size")


def stage_duration_quantiles_approx(durations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of stage-2 handover minutes per stage-1 channel.

    ``durations`` holds ``apl_bod01_channel`` and ``bod01_bod02_minutes``.
    """
    d = durations.where(F.col("bod01_bod02_minutes").isNotNull())
    q = F.percentile_approx(F.col("bod01_bod02_minutes").cast("double"), [0.5, 0.9], accuracy)
    return d.groupBy("apl_bod01_channel").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "apl_bod01_channel", "n", F.col("_q")[0].alias("p50_minutes"), F.col("_q")[1].alias("p90_minutes"))


def holdout_fold(event_key) -> object:
    """Deterministic fifth of the examples (by key digest) held out from training."""
    return F.pmod(F.conv(F.substring(event_key, 1, 8), 16, 10).cast("bigint"), F.lit(5)) == 0


def fraud_features(events: DataFrame) -> DataFrame:
    """Label and model inputs for each install of the installs feed."""
    ins = events.where(F.col("feed") == "installs")
    delay = (epoch_seconds("event_time") - epoch_seconds("install_time")).cast("double")
    return ins.select(
        "event_key",
        F.when(F.col("blocked_reason").isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
        *[F.coalesce(F.col(c), F.lit("<null>")).alias(c) for c in FRAUD_CATEGORICAL],
        F.coalesce(F.log1p(F.abs(delay)), F.lit(-1.0)).alias("log_delay"),
        F.coalesce(F.hour("event_time").cast("double"), F.lit(-1.0)).alias("event_hour"),
        F.when(F.col("click_id").isNull(), F.lit(1.0)).otherwise(F.lit(0.0)).alias("no_click"),
        F.when(F.col("customer_user_id").isNull(), F.lit(1.0)).otherwise(F.lit(0.0)).alias("no_user"),
        F.when(F.col("advertising_id").isNull() & F.col("idfa").isNull(), F.lit(1.0)).otherwise(F.lit(0.0)).alias("no_ad_id"),
        holdout_fold(F.col("event_key")).alias("is_holdout"),
    )


def install_fraud_model(events: DataFrame, num_features: int = 1 << 16):
    """Fit a logistic-regression fraud score on the training folds and score every install.

    Returns ``(scores, model, features)``; ``scores`` has ``event_key`` and
    ``fraud_score`` in [0, 1].
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import FeatureHasher
    from pyspark.ml.functions import vector_to_array

    feats = fraud_features(events)
    hasher = FeatureHasher(inputCols=[*FRAUD_CATEGORICAL, "log_delay", "event_hour", "no_click", "no_user", "no_ad_id"],
                           outputCol="features", numFeatures=num_features,
                           categoricalCols=list(FRAUD_CATEGORICAL))
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[hasher, lr]).fit(feats.where(~F.col("is_holdout")))
    scored = model.transform(feats)
    scores = scored.select("event_key", vector_to_array("probability")[1].alias("fraud_score"))
    return scores, model, scored


def install_fraud_scores(events: DataFrame) -> DataFrame:
    scores, _, _ = install_fraud_model(events)
    # Repeated deliveries of one event share a key; keep one score per key.
    return scores.groupBy("event_key").agg(F.max("fraud_score").alias("fraud_score"))
