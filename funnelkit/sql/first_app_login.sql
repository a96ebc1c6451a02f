-- First login day per current-app user id; compared on the user and day.
SELECT sourceid, min(login_date) AS first_login_date FROM app_logins
WHERE app = 'GMA' AND sourceid IS NOT NULL GROUP BY 1
