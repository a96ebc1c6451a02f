-- Distinct tagged customer events of leads, logins, scorings and applications.
SELECT DISTINCT * FROM (
  SELECT CAST(id_cuid AS VARCHAR) AS cuid, created_on AS event_ts, 'web_lead' AS kind, product AS ref FROM web_leads
  UNION ALL SELECT CAST(cuid AS VARCHAR), CAST(login_date AS TIMESTAMP), 'app_login', app FROM app_logins
  UNION ALL SELECT CAST(id_cuid AS VARCHAR), dtime_apl_bod0, 'scoring', CAST(skf_approval_process_head AS VARCHAR) FROM scorings
  UNION ALL SELECT CAST(id_cuid AS VARCHAR), dtime_apl_bod01, 'application', CAST(skp_credit_case AS VARCHAR) FROM applications
    WHERE dtime_apl_bod01 <> TIMESTAMP '3000-01-01')
WHERE cuid IS NOT NULL AND cuid <> 'XNA'
