-- Each run of the five-hourly funnel schedule: whether a recent package change stopped it, and the age of the funnel table.
WITH run AS (
  SELECT unnest(generate_series(TIMESTAMP '2023-10-08', TIMESTAMP '2024-04-01', INTERVAL 5 HOUR)) AS run_at),
judged AS (
  SELECT run_at, count(DISTINCT last_ddl_time) AS n_changes, max(last_ddl_time) AS last_change
  FROM run LEFT JOIN change_log ON owner = 'CRM_CORE' AND object_name = 'SCORING_PACKAGE' AND object_type = 'PACKAGE'
    AND status = 'VALID' AND last_ddl_time BETWEEN date_trunc('day', run_at) - INTERVAL 5 DAY AND run_at
  GROUP BY run_at)
SELECT run_at, CAST(n_changes > 0 AS INT) AS exit_code, n_changes, last_change,
  max(CASE WHEN n_changes = 0 THEN run_at END) OVER (ORDER BY run_at) AS table_as_of
FROM judged
