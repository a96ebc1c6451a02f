-- Monthly spend from the latest ad records against contracts shared equally among the touches of the three days before.
WITH rec AS (
  SELECT _airbyte_extracted_at AS x, try_cast(_airbyte_data AS JSON) AS d, CASE WHEN stream LIKE 'face%' THEN 'facebook' WHEN stream LIKE 'goo%' THEN 'google' ELSE 'tiktok' END AS platform
  FROM ad_raw WHERE json_valid(_airbyte_data) AND stream <> 'google_campaigns'),
flat AS (
  SELECT x, platform, CASE platform
      WHEN 'google' THEN [d->>'$."ad_group_ad.ad.id"', d->>'$."segments.date"', d->>'$."segments.ad_network_type"']
      WHEN 'facebook' THEN [d->>'$.ad_id', d->>'$.date_start'] ELSE [d->>'$.ad_id', d->>'$.stat_time_day'] END AS k,
    CASE platform WHEN 'google' THEN try_cast(d->>'$."metrics.cost_micros"' AS DOUBLE) / 1000000
      WHEN 'facebook' THEN try_cast(d->>'$.spend' AS DOUBLE) ELSE try_cast(d->>'$.metrics.spend' AS DOUBLE) END AS spent
  FROM rec),
spend AS (
  SELECT CAST(date_trunc('month', CAST(left(k[2], 10) AS DATE)) AS DATE) AS month, platform, sum(spent) AS spend
  FROM (SELECT * FROM flat QUALIFY row_number() OVER (PARTITION BY platform, k ORDER BY x DESC) = 1)
  WHERE regexp_full_match(left(k[2], 10), '\d{4}-\d{2}-\d{2}') GROUP BY ALL),
touch AS (
  SELECT DISTINCT 'appsflyer' AS feed, strptime(e.event_time, '%Y-%m-%d %H:%M:%S') + INTERVAL 7 HOUR AS at, l.cuid, e.media_source,
    e.af_adset AS medium, e.campaign, NULL AS term, e.af_ad AS content, NULL AS page
  FROM af_events e JOIN app_logins l ON l.sourceid = e.customer_user_id
    AND l.login_date = CAST(strptime(e.event_time, '%Y-%m-%d %H:%M:%S') + INTERVAL 7 HOUR AS DATE)
  WHERE e.feed IN ('installs', 'inapps', 'inapps_retargeting') AND e.event_name = 'DAS001' AND e.media_source <> 'organic' AND l.app = 'GMA'
  UNION SELECT 'cash', created_on, id_cuid, utm_source, NULLIF(utm_medium, 'XNA'), NULLIF(utm_campaign, 'XNA'), NULLIF(utm_term, 'XNA'),
    NULLIF(utm_content, 'XNA'), page FROM web_leads WHERE product = 'cashloan' AND utm_source <> 'XNA'
  UNION SELECT 'card', created_on, id_cuid, utm_source, utm_medium, utm_campaign, utm_term, utm_content, NULL
  FROM web_leads WHERE product = 'card' AND upper(utm_source) IN ('GOOGLE', 'FACEBOOK', 'TIKTOK', 'ZALO', 'COCCOC_ADS')),
contract AS (
  SELECT row_number() OVER () AS id, * FROM (
    SELECT DISTINCT skp_credit_case, id_cuid, CAST(dtime_apl_bod01_bod02 AS DATE) AS day, amt_apl_vol FROM applications
    WHERE dtime_apl_sign <> TIMESTAMP '3000-01-01' AND dtime_apl_bod01_bod02 <> TIMESTAMP '3000-01-01')),
share AS (
  SELECT c.day, amt_apl_vol, upper(t.media_source) AS source, count(*) OVER (PARTITION BY c.id) AS n
  FROM contract c JOIN touch t ON t.cuid = c.id_cuid AND CAST(t.at AS DATE) BETWEEN c.day - 3 AND c.day),
paid AS (
  SELECT *, CAST(date_trunc('month', day) AS DATE) AS month, CASE WHEN source IN ('FACEBOOK', 'FACEBOOK ADS') THEN 'facebook' WHEN source IN ('GOOGLE', 'GOOGLEADWORDS_INT') THEN 'google'
      WHEN source IN ('TIKTOK', 'TIKTOKGLOBAL_INT', 'BYTEDANCEGLOBAL_INT') THEN 'tiktok' END AS platform
  FROM share),
credit AS (
  SELECT month, platform, sum(1.0::DOUBLE / n) AS contracts, sum(coalesce(amt_apl_vol, 0)::DOUBLE / n) AS volume
  FROM paid WHERE platform IS NOT NULL GROUP BY month, platform)
SELECT month, platform, spend, coalesce(contracts, 0) AS contracts, coalesce(volume, 0) AS volume,
  spend / nullif(contracts, 0) AS cost_per_contract, coalesce(volume, 0) / nullif(spend, 0) AS return_on_spend
FROM spend FULL JOIN credit USING (month, platform)
