-- Hourly Google campaign spend, clicks and impressions summed over networks.
WITH c AS (SELECT campaign_id, CASE WHEN regexp_full_match(segments_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(segments_date AS DATE) END AS segments_date,
             CASE WHEN regexp_full_match(segments_hour, '\s*-?\d+\s*') THEN try_cast(trim(segments_hour) AS INTEGER) END AS segments_hour,
             try_cast(metrics_cost_micros AS DOUBLE) / 1000000 AS spend, try_cast(metrics_clicks AS DOUBLE) AS clicks,
             try_cast(metrics_impressions AS DOUBLE) AS impressions FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY campaign_id, segments_date, segments_hour, segments_ad_network_type ORDER BY x DESC) AS rn FROM (SELECT
  CASE WHEN NOT coalesce(json_valid(_airbyte_data), FALSE) THEN NULL WHEN json_type(try_cast(_airbyte_data AS JSON), '$."segments.hour"') = 'VARCHAR' THEN NULLIF(json_extract_string(_airbyte_data, '$."segments.hour"'), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."segments.hour"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(_airbyte_data, '$."segments.hour"') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."segments.hour"') = 'DOUBLE' THEN NULLIF(regexp_extract(_airbyte_data, '"segments\.hour"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."segments.hour"') = 'BOOLEAN' THEN json_extract_string(_airbyte_data, '$."segments.hour"') END AS segments_hour,
  CASE WHEN NOT coalesce(json_valid(_airbyte_data), FALSE) THEN NULL WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics.cost_micros"') = 'VARCHAR' THEN NULLIF(json_extract_string(_airbyte_data, '$."metrics.cost_micros"'), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics.cost_micros"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(_airbyte_data, '$."metrics.cost_micros"') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics.cost_micros"') = 'DOUBLE' THEN NULLIF(regexp_extract(_airbyte_data, '"metrics\.cost_micros"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics.cost_micros"') = 'BOOLEAN' THEN json_extract_string(_airbyte_data, '$."metrics.cost_micros"') END AS metrics_cost_micros,
  CASE WHEN NOT coalesce(json_valid(_airbyte_data), FALSE) THEN NULL WHEN json_type(try_cast(_airbyte_data AS JSON), '$."segments.date"') = 'VARCHAR' THEN NULLIF(json_extract_string(_airbyte_data, '$."segments.date"'), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."segments.date"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(_airbyte_data, '$."segments.date"') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."segments.date"') = 'DOUBLE' THEN NULLIF(regexp_extract(_airbyte_data, '"segments\.date"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."segments.date"') = 'BOOLEAN' THEN json_extract_string(_airbyte_data, '$."segments.date"') END AS segments_date,
  CASE WHEN NOT coalesce(json_valid(_airbyte_data), FALSE) THEN NULL WHEN json_type(try_cast(_airbyte_data AS JSON), '$."campaign.id"') = 'VARCHAR' THEN NULLIF(json_extract_string(_airbyte_data, '$."campaign.id"'), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."campaign.id"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(_airbyte_data, '$."campaign.id"') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."campaign.id"') = 'DOUBLE' THEN NULLIF(regexp_extract(_airbyte_data, '"campaign\.id"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."campaign.id"') = 'BOOLEAN' THEN json_extract_string(_airbyte_data, '$."campaign.id"') END AS campaign_id,
  CASE WHEN NOT coalesce(json_valid(_airbyte_data), FALSE) THEN NULL WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics.impressions"') = 'VARCHAR' THEN NULLIF(json_extract_string(_airbyte_data, '$."metrics.impressions"'), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics.impressions"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(_airbyte_data, '$."metrics.impressions"') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics.impressions"') = 'DOUBLE' THEN NULLIF(regexp_extract(_airbyte_data, '"metrics\.impressions"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics.impressions"') = 'BOOLEAN' THEN json_extract_string(_airbyte_data, '$."metrics.impressions"') END AS metrics_impressions,
  CASE WHEN NOT coalesce(json_valid(_airbyte_data), FALSE) THEN NULL WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics.clicks"') = 'VARCHAR' THEN NULLIF(json_extract_string(_airbyte_data, '$."metrics.clicks"'), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics.clicks"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(_airbyte_data, '$."metrics.clicks"') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics.clicks"') = 'DOUBLE' THEN NULLIF(regexp_extract(_airbyte_data, '"metrics\.clicks"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics.clicks"') = 'BOOLEAN' THEN json_extract_string(_airbyte_data, '$."metrics.clicks"') END AS metrics_clicks,
  CASE WHEN NOT coalesce(json_valid(_airbyte_data), FALSE) THEN NULL WHEN json_type(try_cast(_airbyte_data AS JSON), '$."segments.ad_network_type"') = 'VARCHAR' THEN NULLIF(json_extract_string(_airbyte_data, '$."segments.ad_network_type"'), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."segments.ad_network_type"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(_airbyte_data, '$."segments.ad_network_type"') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."segments.ad_network_type"') = 'DOUBLE' THEN NULLIF(regexp_extract(_airbyte_data, '"segments\.ad_network_type"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."segments.ad_network_type"') = 'BOOLEAN' THEN json_extract_string(_airbyte_data, '$."segments.ad_network_type"') END AS segments_ad_network_type, _airbyte_extracted_at AS x FROM ad_raw WHERE stream = 'google_campaigns')) WHERE rn = 1))
SELECT campaign_id, segments_date, segments_hour, sum(spend) AS spend, CAST(sum(clicks) AS BIGINT) AS clicks,
  CAST(sum(impressions) AS BIGINT) AS impressions
FROM c WHERE segments_date IS NOT NULL AND segments_hour BETWEEN 0 AND 23 GROUP BY 1, 2, 3
