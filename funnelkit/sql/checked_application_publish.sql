-- Daily batches of applications: those without a repeated case are published, in order of day.
WITH batch AS (
  SELECT CAST(dtime_updated AS DATE) AS batch_day, skp_credit_case AS id, count(*) AS copies, any_value(amt_apl_vol) AS vol FROM applications GROUP BY ALL),
audit AS (
  SELECT batch_day, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) FILTER (copies > 1) AS repeated_keys,
    CAST(count(*) FILTER (copies > 1) = 0 AS INT) AS published FROM batch GROUP BY ALL),
good AS (SELECT b.* FROM batch b JOIN audit USING (batch_day) WHERE published = 1),
state AS (
  SELECT a.batch_day AS after, g.id, arg_max(coalesce(g.vol, 0), g.batch_day) AS vol
  FROM audit a JOIN good g ON g.batch_day <= a.batch_day GROUP BY ALL)
SELECT batch_day, n_rows, repeated_keys, published, count(id) AS table_rows, coalesce(sum(vol), 0) AS table_volume
FROM audit LEFT JOIN state ON after = batch_day GROUP BY ALL
