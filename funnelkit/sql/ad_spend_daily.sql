-- Daily spend, clicks and impressions per platform and campaign from the latest ad records.
WITH u AS (
  SELECT 'facebook' AS platform, CASE WHEN regexp_full_match(date_start, '\d{4}-\d{2}-\d{2}') THEN try_cast(date_start AS DATE) END AS day, campaign_id, try_cast(spend AS DOUBLE) AS spend,
         try_cast(clicks AS DOUBLE) AS clicks, try_cast(impressions AS DOUBLE) AS impressions FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ad_id, date_start ORDER BY x DESC) AS rn FROM (SELECT
  CASE WHEN NOT coalesce(json_valid(_airbyte_data), FALSE) THEN NULL WHEN json_type(try_cast(_airbyte_data AS JSON), '$."ad_id"') = 'VARCHAR' THEN NULLIF(json_extract_string(_airbyte_data, '$."ad_id"'), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."ad_id"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(_airbyte_data, '$."ad_id"') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."ad_id"') = 'DOUBLE' THEN NULLIF(regexp_extract(_airbyte_data, '"ad_id"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."ad_id"') = 'BOOLEAN' THEN json_extract_string(_airbyte_data, '$."ad_id"') END AS ad_id,
  CASE WHEN NOT coalesce(json_valid(_airbyte_data), FALSE) THEN NULL WHEN json_type(try_cast(_airbyte_data AS JSON), '$."campaign_id"') = 'VARCHAR' THEN NULLIF(json_extract_string(_airbyte_data, '$."campaign_id"'), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."campaign_id"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(_airbyte_data, '$."campaign_id"') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."campaign_id"') = 'DOUBLE' THEN NULLIF(regexp_extract(_airbyte_data, '"campaign_id"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."campaign_id"') = 'BOOLEAN' THEN json_extract_string(_airbyte_data, '$."campaign_id"') END AS campaign_id,
  CASE WHEN NOT coalesce(json_valid(_airbyte_data), FALSE) THEN NULL WHEN json_type(try_cast(_airbyte_data AS JSON), '$."clicks"') = 'VARCHAR' THEN NULLIF(json_extract_string(_airbyte_data, '$."clicks"'), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."clicks"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(_airbyte_data, '$."clicks"') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."clicks"') = 'DOUBLE' THEN NULLIF(regexp_extract(_airbyte_data, '"clicks"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."clicks"') = 'BOOLEAN' THEN json_extract_string(_airbyte_data, '$."clicks"') END AS clicks,
  CASE WHEN NOT coalesce(json_valid(_airbyte_data), FALSE) THEN NULL WHEN json_type(try_cast(_airbyte_data AS JSON), '$."date_start"') = 'VARCHAR' THEN NULLIF(json_extract_string(_airbyte_data, '$."date_start"'), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."date_start"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(_airbyte_data, '$."date_start"') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."date_start"') = 'DOUBLE' THEN NULLIF(regexp_extract(_airbyte_data, '"date_start"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."date_start"') = 'BOOLEAN' THEN json_extract_string(_airbyte_data, '$."date_start"') END AS date_start,
  CASE WHEN NOT coalesce(json_valid(_airbyte_data), FALSE) THEN NULL WHEN json_type(try_cast(_airbyte_data AS JSON), '$."impressions"') = 'VARCHAR' THEN NULLIF(json_extract_string(_airbyte_data, '$."impressions"'), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."impressions"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(_airbyte_data, '$."impressions"') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."impressions"') = 'DOUBLE' THEN NULLIF(regexp_extract(_airbyte_data, '"impressions"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."impressions"') = 'BOOLEAN' THEN json_extract_string(_airbyte_data, '$."impressions"') END AS impressions,
  CASE WHEN NOT coalesce(json_valid(_airbyte_data), FALSE) THEN NULL WHEN json_type(try_cast(_airbyte_data AS JSON), '$."spend"') = 'VARCHAR' THEN NULLIF(json_extract_string(_airbyte_data, '$."spend"'), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."spend"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(_airbyte_data, '$."spend"') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."spend"') = 'DOUBLE' THEN NULLIF(regexp_extract(_airbyte_data, '"spend"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."spend"') = 'BOOLEAN' THEN json_extract_string(_airbyte_data, '$."spend"') END AS spend, _airbyte_extracted_at AS x FROM ad_raw WHERE stream LIKE 'facebook\_ads\_%' ESCAPE '\')) WHERE rn = 1)
  UNION ALL
  SELECT 'google', CASE WHEN regexp_full_match(segments_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(segments_date AS DATE) END, campaign_id, try_cast(metrics_cost_micros AS DOUBLE) / 1000000,
         try_cast(metrics_clicks AS DOUBLE), try_cast(metrics_impressions AS DOUBLE) FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ad_group_ad_id, segments_date, segments_ad_network_type ORDER BY x DESC) AS rn FROM (SELECT
  CASE WHEN NOT coalesce(json_valid(_airbyte_data), FALSE) THEN NULL WHEN json_type(try_cast(_airbyte_data AS JSON), '$."campaign.id"') = 'VARCHAR' THEN NULLIF(json_extract_string(_airbyte_data, '$."campaign.id"'), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."campaign.id"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(_airbyte_data, '$."campaign.id"') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."campaign.id"') = 'DOUBLE' THEN NULLIF(regexp_extract(_airbyte_data, '"campaign\.id"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."campaign.id"') = 'BOOLEAN' THEN json_extract_string(_airbyte_data, '$."campaign.id"') END AS campaign_id,
  CASE WHEN NOT coalesce(json_valid(_airbyte_data), FALSE) THEN NULL WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics.clicks"') = 'VARCHAR' THEN NULLIF(json_extract_string(_airbyte_data, '$."metrics.clicks"'), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics.clicks"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(_airbyte_data, '$."metrics.clicks"') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics.clicks"') = 'DOUBLE' THEN NULLIF(regexp_extract(_airbyte_data, '"metrics\.clicks"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics.clicks"') = 'BOOLEAN' THEN json_extract_string(_airbyte_data, '$."metrics.clicks"') END AS metrics_clicks,
  CASE WHEN NOT coalesce(json_valid(_airbyte_data), FALSE) THEN NULL WHEN json_type(try_cast(_airbyte_data AS JSON), '$."ad_group_ad.ad.id"') = 'VARCHAR' THEN NULLIF(json_extract_string(_airbyte_data, '$."ad_group_ad.ad.id"'), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."ad_group_ad.ad.id"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(_airbyte_data, '$."ad_group_ad.ad.id"') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."ad_group_ad.ad.id"') = 'DOUBLE' THEN NULLIF(regexp_extract(_airbyte_data, '"ad_group_ad\.ad\.id"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."ad_group_ad.ad.id"') = 'BOOLEAN' THEN json_extract_string(_airbyte_data, '$."ad_group_ad.ad.id"') END AS ad_group_ad_id,
  CASE WHEN NOT coalesce(json_valid(_airbyte_data), FALSE) THEN NULL WHEN json_type(try_cast(_airbyte_data AS JSON), '$."segments.ad_network_type"') = 'VARCHAR' THEN NULLIF(json_extract_string(_airbyte_data, '$."segments.ad_network_type"'), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."segments.ad_network_type"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(_airbyte_data, '$."segments.ad_network_type"') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."segments.ad_network_type"') = 'DOUBLE' THEN NULLIF(regexp_extract(_airbyte_data, '"segments\.ad_network_type"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."segments.ad_network_type"') = 'BOOLEAN' THEN json_extract_string(_airbyte_data, '$."segments.ad_network_type"') END AS segments_ad_network_type,
  CASE WHEN NOT coalesce(json_valid(_airbyte_data), FALSE) THEN NULL WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics.impressions"') = 'VARCHAR' THEN NULLIF(json_extract_string(_airbyte_data, '$."metrics.impressions"'), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics.impressions"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(_airbyte_data, '$."metrics.impressions"') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics.impressions"') = 'DOUBLE' THEN NULLIF(regexp_extract(_airbyte_data, '"metrics\.impressions"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics.impressions"') = 'BOOLEAN' THEN json_extract_string(_airbyte_data, '$."metrics.impressions"') END AS metrics_impressions,
  CASE WHEN NOT coalesce(json_valid(_airbyte_data), FALSE) THEN NULL WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics.cost_micros"') = 'VARCHAR' THEN NULLIF(json_extract_string(_airbyte_data, '$."metrics.cost_micros"'), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics.cost_micros"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(_airbyte_data, '$."metrics.cost_micros"') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics.cost_micros"') = 'DOUBLE' THEN NULLIF(regexp_extract(_airbyte_data, '"metrics\.cost_micros"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics.cost_micros"') = 'BOOLEAN' THEN json_extract_string(_airbyte_data, '$."metrics.cost_micros"') END AS metrics_cost_micros,
  CASE WHEN NOT coalesce(json_valid(_airbyte_data), FALSE) THEN NULL WHEN json_type(try_cast(_airbyte_data AS JSON), '$."segments.date"') = 'VARCHAR' THEN NULLIF(json_extract_string(_airbyte_data, '$."segments.date"'), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."segments.date"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(_airbyte_data, '$."segments.date"') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."segments.date"') = 'DOUBLE' THEN NULLIF(regexp_extract(_airbyte_data, '"segments\.date"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."segments.date"') = 'BOOLEAN' THEN json_extract_string(_airbyte_data, '$."segments.date"') END AS segments_date, _airbyte_extracted_at AS x FROM ad_raw WHERE stream = 'google_ad_insights')) WHERE rn = 1)
  UNION ALL
  SELECT 'tiktok', CASE WHEN regexp_full_match(substr(stat_time_day, 1, 10), '\d{4}-\d{2}-\d{2}') THEN try_cast(substr(stat_time_day, 1, 10) AS DATE) END, campaign_id, try_cast(spend AS DOUBLE),
         try_cast(clicks AS DOUBLE), try_cast(impressions AS DOUBLE) FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ad_id, stat_time_day ORDER BY x DESC) AS rn FROM (SELECT
  CASE WHEN NOT coalesce(json_valid(_airbyte_data), FALSE) THEN NULL WHEN json_type(try_cast(_airbyte_data AS JSON), '$."ad_id"') = 'VARCHAR' THEN NULLIF(json_extract_string(_airbyte_data, '$."ad_id"'), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."ad_id"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(_airbyte_data, '$."ad_id"') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."ad_id"') = 'DOUBLE' THEN NULLIF(regexp_extract(_airbyte_data, '"ad_id"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."ad_id"') = 'BOOLEAN' THEN json_extract_string(_airbyte_data, '$."ad_id"') END AS ad_id,
  CASE WHEN NOT coalesce(json_valid(_airbyte_data), FALSE) THEN NULL WHEN json_type(try_cast(_airbyte_data AS JSON), '$."stat_time_day"') = 'VARCHAR' THEN NULLIF(json_extract_string(_airbyte_data, '$."stat_time_day"'), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."stat_time_day"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(_airbyte_data, '$."stat_time_day"') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."stat_time_day"') = 'DOUBLE' THEN NULLIF(regexp_extract(_airbyte_data, '"stat_time_day"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."stat_time_day"') = 'BOOLEAN' THEN json_extract_string(_airbyte_data, '$."stat_time_day"') END AS stat_time_day,
  CASE WHEN NOT coalesce(json_valid(_airbyte_data), FALSE) THEN NULL WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics"."campaign_id"') = 'VARCHAR' THEN NULLIF(json_extract_string(_airbyte_data, '$."metrics"."campaign_id"'), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics"."campaign_id"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(_airbyte_data, '$."metrics"."campaign_id"') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics"."campaign_id"') = 'DOUBLE' THEN NULLIF(regexp_extract(_airbyte_data, '"campaign_id"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics"."campaign_id"') = 'BOOLEAN' THEN json_extract_string(_airbyte_data, '$."metrics"."campaign_id"') END AS campaign_id,
  CASE WHEN NOT coalesce(json_valid(_airbyte_data), FALSE) THEN NULL WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics"."spend"') = 'VARCHAR' THEN NULLIF(json_extract_string(_airbyte_data, '$."metrics"."spend"'), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics"."spend"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(_airbyte_data, '$."metrics"."spend"') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics"."spend"') = 'DOUBLE' THEN NULLIF(regexp_extract(_airbyte_data, '"spend"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics"."spend"') = 'BOOLEAN' THEN json_extract_string(_airbyte_data, '$."metrics"."spend"') END AS spend,
  CASE WHEN NOT coalesce(json_valid(_airbyte_data), FALSE) THEN NULL WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics"."impressions"') = 'VARCHAR' THEN NULLIF(json_extract_string(_airbyte_data, '$."metrics"."impressions"'), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics"."impressions"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(_airbyte_data, '$."metrics"."impressions"') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics"."impressions"') = 'DOUBLE' THEN NULLIF(regexp_extract(_airbyte_data, '"impressions"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics"."impressions"') = 'BOOLEAN' THEN json_extract_string(_airbyte_data, '$."metrics"."impressions"') END AS impressions,
  CASE WHEN NOT coalesce(json_valid(_airbyte_data), FALSE) THEN NULL WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics"."clicks"') = 'VARCHAR' THEN NULLIF(json_extract_string(_airbyte_data, '$."metrics"."clicks"'), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics"."clicks"') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(_airbyte_data, '$."metrics"."clicks"') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics"."clicks"') = 'DOUBLE' THEN NULLIF(regexp_extract(_airbyte_data, '"clicks"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1), '') WHEN json_type(try_cast(_airbyte_data AS JSON), '$."metrics"."clicks"') = 'BOOLEAN' THEN json_extract_string(_airbyte_data, '$."metrics"."clicks"') END AS clicks, _airbyte_extracted_at AS x FROM ad_raw WHERE stream = 'tiktok_ad_insights')) WHERE rn = 1)),
sd AS (SELECT platform, day, campaign_id, sum(spend) AS spend, CAST(sum(clicks) AS BIGINT) AS clicks,
              CAST(sum(impressions) AS BIGINT) AS impressions FROM u WHERE day IS NOT NULL GROUP BY 1, 2, 3)
SELECT * FROM sd
