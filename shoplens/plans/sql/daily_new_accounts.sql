, acc AS (SELECT * FROM launches WHERE uid_ok),
firsts AS (SELECT uid, min(log_date) AS first_day FROM acc GROUP BY uid)
SELECT a.log_date, count(DISTINCT a.uid) FILTER (WHERE a.log_date = f.first_day) AS new_accounts, count(DISTINCT a.uid) AS accounts
FROM acc a JOIN firsts f USING (uid) GROUP BY a.log_date
