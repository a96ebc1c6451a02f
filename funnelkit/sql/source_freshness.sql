-- Newest recent row and pass/error status per source.
WITH t AS (
  SELECT 'scorings.dtime_updated' AS source, max(dtime_updated) FILTER (WHERE dtime_updated >= TIMESTAMP '2024-03-29') AS newest FROM scorings
  UNION ALL SELECT 'applications.dtime_updated', max(dtime_updated) FILTER (WHERE dtime_updated >= TIMESTAMP '2024-03-29') FROM applications
  UNION ALL SELECT 'offers.dtime_updated', max(dtime_updated) FILTER (WHERE dtime_updated >= TIMESTAMP '2024-03-29') FROM offers
  UNION ALL SELECT 'offer_links.dtime_updated', max(dtime_updated) FILTER (WHERE dtime_updated >= TIMESTAMP '2024-03-29') FROM offer_links
  UNION ALL SELECT 'credit_limits.dtime_modified', max(dtime_modified) FILTER (WHERE dtime_modified >= TIMESTAMP '2024-03-29') FROM credit_limits
  UNION ALL SELECT 'ad_raw._ab_source_file_last_modified', max(_ab_source_file_last_modified) FILTER (WHERE _ab_source_file_last_modified >= TIMESTAMP '2024-03-29') FROM ad_raw
  UNION ALL SELECT 'app_logins.login_date', max(CAST(login_date AS TIMESTAMP)) FILTER (WHERE login_date >= DATE '2024-03-29') FROM app_logins
  UNION ALL SELECT 'web_leads.created_on', max(created_on) FILTER (WHERE created_on >= TIMESTAMP '2024-03-29') FROM web_leads)
SELECT source, newest, CASE WHEN newest IS NOT NULL AND newest >= TIMESTAMP '2024-03-30' THEN 'pass' ELSE 'error' END AS status FROM t
