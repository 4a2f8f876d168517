-- Mean run time per statement before and after the tuning date; failed calls do not count.
WITH calls AS (
    SELECT rtrim(trim(regexp_replace(lower(query), '[\s\v\x{85}\p{Z}]+', ' ', 'g')), ' ;') AS statement,
           started_at < TIMESTAMP '2021-08-15' AS early, duration_us / 1000 AS ms
    FROM statement_log WHERE duration_us IS NOT NULL
), means AS (
    SELECT statement, count(*) FILTER (early) AS calls_before, count(*) FILTER (NOT early) AS calls_after,
           avg(ms) FILTER (early) AS mean_before_ms, avg(ms) FILTER (NOT early) AS mean_after_ms
    FROM calls GROUP BY statement
)
SELECT *, mean_before_ms / nullif(mean_after_ms, 0) AS speedup FROM means
