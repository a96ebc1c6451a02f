-- Users of each first-login week who log in again, by seven-day period since their own first login.
WITH login AS (SELECT DISTINCT sourceid, login_date FROM app_logins WHERE app = 'GMA' AND sourceid IS NOT NULL),
first AS (SELECT sourceid, min(login_date) AS first_day FROM login GROUP BY sourceid),
cohort AS (SELECT CAST(date_trunc('week', first_day) AS DATE) AS cohort_week, count(*) AS cohort_users FROM first GROUP BY 1),
seen AS (
  SELECT CAST(date_trunc('week', first_day) AS DATE) AS cohort_week, CAST((login_date - first_day) // 7 AS INT) AS week_no,
    count(DISTINCT sourceid) AS users
  FROM login JOIN first USING (sourceid) GROUP BY 1, 2)
SELECT cohort_week, week_no, users, cohort_users, users / cohort_users AS retention FROM seen JOIN cohort USING (cohort_week)
