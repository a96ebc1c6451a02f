-- Current-app customers with their last legacy login since 2023-01-01.
WITH g AS (SELECT DISTINCT cuid FROM app_logins WHERE app = 'GMA'),
c AS (SELECT cuid, max(login_date) AS d FROM app_logins WHERE app = 'CAPP' AND login_date >= DATE '2023-01-01' GROUP BY 1)
SELECT g.cuid, c.d AS last_legacy_login, CASE WHEN c.d IS NOT NULL THEN 1 ELSE 0 END AS f_capp_to_gma
FROM g LEFT JOIN c ON c.cuid = g.cuid
