-- Last eligible affiliate lead per customer and day with its confirming click; compared on key, platform and source.
WITH leads AS (SELECT
  CASE WHEN NOT coalesce(json_valid(json_data), FALSE) THEN NULL WHEN json_type(try_cast(json_data AS JSON), '$.phone_number') = 'VARCHAR' THEN NULLIF(json_extract_string(json_data, '$.phone_number'), '') WHEN json_type(try_cast(json_data AS JSON), '$.phone_number') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(json_data, '$.phone_number') WHEN json_type(try_cast(json_data AS JSON), '$.phone_number') = 'DOUBLE' THEN NULLIF(regexp_extract(json_data, '"phone_number"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(json_data AS JSON), '$.phone_number') = 'BOOLEAN' THEN json_extract_string(json_data, '$.phone_number') END AS phone_number,
  strptime(CASE WHEN NOT coalesce(json_valid(json_data), FALSE) THEN NULL WHEN json_type(try_cast(json_data AS JSON), '$.lead_timestamp') = 'VARCHAR' THEN NULLIF(json_extract_string(json_data, '$.lead_timestamp'), '') WHEN json_type(try_cast(json_data AS JSON), '$.lead_timestamp') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(json_data, '$.lead_timestamp') WHEN json_type(try_cast(json_data AS JSON), '$.lead_timestamp') = 'DOUBLE' THEN NULLIF(regexp_extract(json_data, '"lead_timestamp"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(json_data AS JSON), '$.lead_timestamp') = 'BOOLEAN' THEN json_extract_string(json_data, '$.lead_timestamp') END, '%Y-%m-%d %H:%M:%S') AS lead_timestamp,
  CASE WHEN NOT coalesce(json_valid(json_data), FALSE) THEN NULL WHEN json_type(try_cast(json_data AS JSON), '$.system_source') = 'VARCHAR' THEN NULLIF(json_extract_string(json_data, '$.system_source'), '') WHEN json_type(try_cast(json_data AS JSON), '$.system_source') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(json_data, '$.system_source') WHEN json_type(try_cast(json_data AS JSON), '$.system_source') = 'DOUBLE' THEN NULLIF(regexp_extract(json_data, '"system_source"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(json_data AS JSON), '$.system_source') = 'BOOLEAN' THEN json_extract_string(json_data, '$.system_source') END AS system_source,
  CASE WHEN NOT coalesce(json_valid(json_data), FALSE) THEN NULL WHEN json_type(try_cast(json_data AS JSON), '$.utm_id') = 'VARCHAR' THEN NULLIF(json_extract_string(json_data, '$.utm_id'), '') WHEN json_type(try_cast(json_data AS JSON), '$.utm_id') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(json_data, '$.utm_id') WHEN json_type(try_cast(json_data AS JSON), '$.utm_id') = 'DOUBLE' THEN NULLIF(regexp_extract(json_data, '"utm_id"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(json_data AS JSON), '$.utm_id') = 'BOOLEAN' THEN json_extract_string(json_data, '$.utm_id') END AS utm_id,
  CASE WHEN NOT coalesce(json_valid(json_data), FALSE) THEN NULL WHEN json_type(try_cast(json_data AS JSON), '$.utm_source') = 'VARCHAR' THEN NULLIF(json_extract_string(json_data, '$.utm_source'), '') WHEN json_type(try_cast(json_data AS JSON), '$.utm_source') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(json_data, '$.utm_source') WHEN json_type(try_cast(json_data AS JSON), '$.utm_source') = 'DOUBLE' THEN NULLIF(regexp_extract(json_data, '"utm_source"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(json_data AS JSON), '$.utm_source') = 'BOOLEAN' THEN json_extract_string(json_data, '$.utm_source') END AS utm_source,
  CASE WHEN NOT coalesce(json_valid(json_data), FALSE) THEN NULL WHEN json_type(try_cast(json_data AS JSON), '$.utm_medium') = 'VARCHAR' THEN NULLIF(json_extract_string(json_data, '$.utm_medium'), '') WHEN json_type(try_cast(json_data AS JSON), '$.utm_medium') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(json_data, '$.utm_medium') WHEN json_type(try_cast(json_data AS JSON), '$.utm_medium') = 'DOUBLE' THEN NULLIF(regexp_extract(json_data, '"utm_medium"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(json_data AS JSON), '$.utm_medium') = 'BOOLEAN' THEN json_extract_string(json_data, '$.utm_medium') END AS utm_medium,
  CASE WHEN NOT coalesce(json_valid(json_data), FALSE) THEN NULL WHEN json_type(try_cast(json_data AS JSON), '$.utm_campaign') = 'VARCHAR' THEN NULLIF(json_extract_string(json_data, '$.utm_campaign'), '') WHEN json_type(try_cast(json_data AS JSON), '$.utm_campaign') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(json_data, '$.utm_campaign') WHEN json_type(try_cast(json_data AS JSON), '$.utm_campaign') = 'DOUBLE' THEN NULLIF(regexp_extract(json_data, '"utm_campaign"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(json_data AS JSON), '$.utm_campaign') = 'BOOLEAN' THEN json_extract_string(json_data, '$.utm_campaign') END AS utm_campaign,
  CASE WHEN NOT coalesce(json_valid(json_data), FALSE) THEN NULL WHEN json_type(try_cast(json_data AS JSON), '$.utm_term') = 'VARCHAR' THEN NULLIF(json_extract_string(json_data, '$.utm_term'), '') WHEN json_type(try_cast(json_data AS JSON), '$.utm_term') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(json_data, '$.utm_term') WHEN json_type(try_cast(json_data AS JSON), '$.utm_term') = 'DOUBLE' THEN NULLIF(regexp_extract(json_data, '"utm_term"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(json_data AS JSON), '$.utm_term') = 'BOOLEAN' THEN json_extract_string(json_data, '$.utm_term') END AS utm_term,
  CASE WHEN NOT coalesce(json_valid(json_data), FALSE) THEN NULL WHEN json_type(try_cast(json_data AS JSON), '$.utm_content') = 'VARCHAR' THEN NULLIF(json_extract_string(json_data, '$.utm_content'), '') WHEN json_type(try_cast(json_data AS JSON), '$.utm_content') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(json_data, '$.utm_content') WHEN json_type(try_cast(json_data AS JSON), '$.utm_content') = 'DOUBLE' THEN NULLIF(regexp_extract(json_data, '"utm_content"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(json_data AS JSON), '$.utm_content') = 'BOOLEAN' THEN json_extract_string(json_data, '$.utm_content') END AS utm_content,
  CASE WHEN NOT coalesce(json_valid(json_data), FALSE) THEN NULL WHEN json_type(try_cast(json_data AS JSON), '$.clickid') = 'VARCHAR' THEN NULLIF(json_extract_string(json_data, '$.clickid'), '') WHEN json_type(try_cast(json_data AS JSON), '$.clickid') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(json_data, '$.clickid') WHEN json_type(try_cast(json_data AS JSON), '$.clickid') = 'DOUBLE' THEN NULLIF(regexp_extract(json_data, '"clickid"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(json_data AS JSON), '$.clickid') = 'BOOLEAN' THEN json_extract_string(json_data, '$.clickid') END AS clickid
FROM lead_raw),
ev AS (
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
           FROM clk WHERE rn = 1 AND length(cuid) < 13),
m AS (SELECT l.*, c.id_cuid FROM leads l JOIN contacts c ON c.text_phone_mobile_primary = l.phone_number),
d AS (SELECT DISTINCT lead_timestamp,
        CASE WHEN replace(utm_source, 'direct_', '') IN ('GMA', 'HomeApp', 'HAPP_BLOGPOST', 'MKT_HAPP') THEN 'HAPP'
             WHEN replace(utm_source, 'direct_', '') = 'AC' THEN 'Web' END AS platform,
        replace(utm_source, 'direct_', '') AS src, clickid AS lead_clickid, utm_term, utm_content, id_cuid AS cuid
      FROM m WHERE CAST(lead_timestamp AS DATE) >= DATE '2023-01-01'),
d2 AS (SELECT *, CAST(lead_timestamp AS DATE) AS lead_date,
         row_number() OVER (PARTITION BY cuid, CAST(lead_timestamp AS DATE) ORDER BY lead_timestamp DESC) AS rn
       FROM d WHERE platform IS NOT NULL),
al AS (
  SELECT d2.lead_date, d2.cuid, d2.platform, d2.src AS utm_source, k.media_source, d2.utm_term, d2.utm_content,
    CASE WHEN d2.platform = 'HAPP' THEN k.clickid ELSE d2.lead_clickid END AS clickid
  FROM d2 LEFT JOIN clicks k ON k.cuid = d2.cuid AND k.dateid = d2.lead_date AND d2.platform = 'HAPP'
  WHERE d2.rn = 1 AND d2.cuid <> '-1' AND (d2.src = 'AC' OR (d2.platform = 'HAPP' AND k.media_source = 'affnet_int')))

SELECT lead_date, cuid, platform, utm_source, media_source FROM al
