-- The five statements with the largest total run time; spellings of one statement count together.
SELECT min(query) AS query, count(*) AS calls, sum(duration_us) / 1000 AS total_time, avg(duration_us) / 1000 AS avg_time,
       max(duration_us) / 1000 AS max_time, sum(rows) AS rows
FROM statement_log
GROUP BY rtrim(trim(regexp_replace(lower(query), '\s+', ' ', 'g')), ' ;')
ORDER BY sum(duration_us) DESC NULLS LAST, 1 LIMIT 5
