-- Rows, distinct documents and late rows per feed and delivery day.
SELECT feed, dt, count(*) AS n_rows,
  count(DISTINCT (event_time, install_time, event_name, appsflyer_id, customer_user_id, media_source, af_prt, campaign,
    af_adset, af_ad, af_sub1, platform, original_url, advertising_id, idfa, idfv, af_channel, app_id, af_ad_type,
    is_retargeting, retargeting_conversion_type, is_primary_attribution, af_attribution_lookback, af_reengagement_window,
    blocked_reason, blocked_reason_value, blocked_reason_rule, blocked_sub_reason, media_type, utm_source, utm_medium,
    utm_term, utm_content, utm_campaign, media_channel, utm_id, conversion_type, campaign_type, validation_reason_value,
    rejected_reason, fraud_reason, fraud_sub_reason, is_organic)) AS n_distinct,
  sum(CASE WHEN CAST(strptime(event_time, '%Y-%m-%d %H:%M:%S') + INTERVAL 7 HOUR AS DATE) < dt - INTERVAL 1 DAY THEN 1 ELSE 0 END) AS n_late
FROM af_events GROUP BY 1, 2
