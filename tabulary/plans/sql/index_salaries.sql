-- Two sequential updates: below the old mean +7 percent, then at or above it +5 percent (p = 5).
WITH s AS (SELECT sum(rate) AS total, count(rate) AS n FROM employees),
step1 AS (
    SELECT e.id, e.name,
           CASE WHEN e.rate * s.n < s.total THEN CAST((e.rate * 107 + 50) // 100 AS INTEGER) ELSE e.rate END AS rate,
           s.total, s.n
    FROM employees e, s
)
SELECT id, name,
       CASE WHEN rate * n >= total THEN CAST((rate * 105 + 50) // 100 AS INTEGER) ELSE rate END AS rate
FROM step1
