-- Rows per calendar quarter of the activity log.
SELECT CAST(year(datetime) AS VARCHAR) || 'q' || CAST(quarter(datetime) AS VARCHAR) AS quarter, count(*) AS rows
FROM user_logs GROUP BY 1
