-- History rows of a p = 5 indexing run: one per update that changed a rate.
WITH s AS (SELECT sum(rate) AS total, count(rate) AS n FROM employees),
step1 AS (
    SELECT e.id, e.rate AS r0,
           CASE WHEN e.rate * s.n < s.total THEN CAST((e.rate * 107 + 50) // 100 AS INTEGER) ELSE e.rate END AS r1,
           s.total, s.n
    FROM employees e, s
), step2 AS (
    SELECT *, CASE WHEN r1 * n >= total THEN CAST((r1 * 105 + 50) // 100 AS INTEGER) ELSE r1 END AS r2 FROM step1
)
SELECT id AS employee_id, r1 AS rate, DATE '2024-01-15' AS from_date FROM step2 WHERE r1 IS DISTINCT FROM r0
UNION ALL
SELECT id, r2, DATE '2024-01-15' FROM step2 WHERE r2 IS DISTINCT FROM r1
