-- Top ten campaigns by installing devices per day.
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
c AS (SELECT CAST(event_time AS DATE) AS install_date, campaign, count(DISTINCT appsflyer_id) AS installs
      FROM ev WHERE event_name = 'install' AND campaign IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY install_date ORDER BY installs DESC, campaign COLLATE "C" ASC) AS rank FROM c)
SELECT install_date, CAST(rank AS INTEGER) AS rank, campaign, installs FROM r WHERE rank <= 10
