-- Signed contracts and volume shared equally among the touches of the day and the three days before.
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
  FROM af_events WHERE feed IN ('installs', 'inapps', 'inapps_retargeting'))
,
app AS (
  SELECT 'appsflyer' AS source_system, e.event_time AS lead_timestamp, CAST(l.cuid AS VARCHAR) AS cuid, e.media_source,
    e.af_adset AS utm_medium, e.campaign AS utm_campaign, CAST(NULL AS VARCHAR) AS utm_term, e.af_ad AS utm_content,
    CAST(NULL AS VARCHAR) AS page
  FROM ev e JOIN app_logins l ON l.sourceid = e.customer_user_id AND l.login_date = CAST(e.event_time AS DATE)
  WHERE e.event_name = 'DAS001' AND e.media_source IS NOT NULL AND e.media_source <> 'organic'
    AND l.app = 'GMA' AND l.cuid IS NOT NULL),
cl AS (
  SELECT 'cashloan_ldp', created_on, id_cuid, utm_source, NULLIF(utm_medium, 'XNA'), NULLIF(utm_campaign, 'XNA'),
    NULLIF(utm_term, 'XNA'), NULLIF(utm_content, 'XNA'), page
  FROM web_leads WHERE product = 'cashloan' AND utm_source IS NOT NULL AND utm_source <> 'XNA'),
cc AS (
  SELECT DISTINCT 'cc_ldp', created_on, id_cuid, utm_source, utm_medium, utm_campaign, utm_term, utm_content, CAST(NULL AS VARCHAR)
  FROM web_leads WHERE product = 'card' AND utm_source IS NOT NULL AND utm_source <> 'XNA'
    AND upper(utm_source) IN ('GOOGLE', 'FACEBOOK', 'TIKTOK', 'ZALO', 'COCCOC_ADS')),
touches AS (SELECT * FROM app UNION ALL SELECT * FROM cl UNION ALL SELECT * FROM cc),
contract AS (
  SELECT row_number() OVER () AS id, * FROM (
    SELECT DISTINCT skp_credit_case, id_cuid, CAST(dtime_apl_bod01_bod02 AS DATE) AS signed_day, amt_apl_vol
    FROM applications
    WHERE dtime_updated >= TIMESTAMP '2024-01-02 00:00:00' AND dtime_apl_sign <> TIMESTAMP '3000-01-01'
      AND dtime_apl_bod01_bod02 <> TIMESTAMP '3000-01-01')),
touch AS (SELECT DISTINCT * FROM touches),
pair AS (
  SELECT c.id, c.amt_apl_vol, t.source_system, upper(t.media_source) AS source, count(*) OVER (PARTITION BY c.id) AS n
  FROM contract c LEFT JOIN touch t ON t.cuid = c.id_cuid
    AND CAST(t.lead_timestamp AS DATE) BETWEEN c.signed_day - 3 AND c.signed_day)
SELECT source_system, source, (SELECT max(platform) FROM mkt_sources m WHERE upper(m.utm_source) = source) AS platform,
  sum(1.0::DOUBLE / n) AS contracts, sum(coalesce(amt_apl_vol, 0)::DOUBLE / n) AS volume
FROM pair GROUP BY source_system, source
