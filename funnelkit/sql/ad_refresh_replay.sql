-- Insight rows that nightly runs (day D at 01:15, reporting days D - 8 to D) leave, against all records.
WITH doc AS (
  SELECT _airbyte_raw_id AS id, _airbyte_extracted_at AS extracted, try_cast(_airbyte_data AS JSON) AS d,
    CASE WHEN stream LIKE 'facebook_ads_%' THEN 'facebook_ad_insights' ELSE stream END AS table_name
  FROM ad_raw WHERE json_valid(_airbyte_data)),
rec AS (
  SELECT *, CASE table_name
      WHEN 'facebook_ad_insights' THEN [d->>'$."ad_id"', d->>'$."date_start"']
      WHEN 'google_ad_insights' THEN [d->>'$."ad_group_ad.ad.id"', d->>'$."segments.date"', d->>'$."segments.ad_network_type"']
      WHEN 'google_campaigns' THEN [d->>'$."campaign.id"', d->>'$."segments.date"', d->>'$."segments.hour"', d->>'$."segments.ad_network_type"']
      ELSE [d->>'$."ad_id"', d->>'$."stat_time_day"'] END AS k,
    CASE WHEN table_name LIKE 'google%' THEN try_cast(d->>'$."metrics.cost_micros"' AS DOUBLE) / 1000000
      WHEN table_name LIKE 'face%' THEN try_cast(d->>'$.spend' AS DOUBLE) ELSE try_cast(d->>'$.metrics.spend' AS DOUBLE) END AS spent
  FROM doc),
dated AS (
  SELECT *, try_cast(left(k[2], 10) AS DATE) AS day, extracted < CAST(left(k[2], 10) AS DATE) + INTERVAL '8 days 75 minutes' AS seen
  FROM rec WHERE regexp_full_match(left(k[2], 10), '\d{4}-\d{2}-\d{2}')),
stored AS (
  SELECT table_name, day, count(*) AS keys, sum(spent) AS spend FROM (
    SELECT * FROM dated WHERE seen QUALIFY row_number() OVER (PARTITION BY table_name, k ORDER BY extracted DESC, id DESC) = 1) GROUP BY ALL),
latest AS (
  SELECT table_name, day, sum(spent) AS latest_spend FROM (
    SELECT * FROM dated QUALIFY row_number() OVER (PARTITION BY table_name, k ORDER BY extracted DESC, id DESC) = 1) GROUP BY ALL)
SELECT table_name, day, coalesce(keys, 0) AS keys, missed, spend, latest_spend
FROM (SELECT table_name, day, count(*) FILTER (NOT seen) AS missed FROM dated GROUP BY ALL)
JOIN latest USING (table_name, day) LEFT JOIN stored USING (table_name, day)
