-- Log ids delivered more than once.
SELECT log_id, count(*) AS copies FROM user_logs GROUP BY log_id HAVING count(*) > 1
