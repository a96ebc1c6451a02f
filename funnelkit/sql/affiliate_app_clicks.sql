-- The affiliate network's last app-login click per customer and day; compared on the key.
WITH ev AS (
  SELECT DISTINCT feed, media_source, idfa, idfv, af_prt, af_channel, advertising_id, platform, app_id, af_sub1, af_adset,
    af_ad_type, is_retargeting, retargeting_conversion_type, is_primary_attribution, af_attribution_lookback,
    af_reengagement_window, blocked_reason_value, blocked_reason_rule, blocked_sub_reason, media_type, utm_source,
    utm_medium, utm_term, utm_content, utm_campaign, media_channel, utm_id, conversion_type, campaign_type,
    validation_reason_value, rejected_reason, fraud_reason, fraud_sub_reason, is_organic, blocked_reason, event_name,
    campaign, appsflyer_id, af_ad, customer_user_id,
    NULLIF(regexp_extract(original_url, 'clickid=([^&]*)', 1), '') AS click_id,
    strptime(event_time, '%Y-%m-%d %H:%M:%S') + INTERVAL 7 HOUR AS event_time,
    strptime(install_time, '%Y-%m-%d %H:%M:%S') + INTERVAL 7 HOUR AS install_time
  FROM af_events WHERE feed IN ('installs', 'inapps', 'inapps_retargeting')),
clk AS (
  SELECT CAST(e.event_time AS DATE) AS dateid, l.cuid, e.event_time, e.media_source, e.click_id,
    row_number() OVER (PARTITION BY l.cuid, CAST(e.event_time AS DATE) ORDER BY e.event_time DESC) AS rn
  FROM ev e JOIN app_logins l ON l.sourceid = e.customer_user_id AND l.login_date = CAST(e.event_time AS DATE)
  WHERE e.event_name = 'DAS001' AND e.media_source = 'affnet_int' AND CAST(e.event_time AS DATE) >= DATE '2023-01-01'
    AND l.app = 'GMA' AND l.cuid IS NOT NULL),
clicks AS (SELECT dateid, cuid, NULLIF(media_source, 'XNA') AS media_source, NULLIF(click_id, 'XNA') AS clickid
           FROM clk WHERE rn = 1 AND length(cuid) < 13)
SELECT dateid, cuid, media_source FROM clicks
