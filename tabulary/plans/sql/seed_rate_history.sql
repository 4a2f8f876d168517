-- One history row per employee with a rate, dated 2020-12-26.
WITH h AS (SELECT *, md5(id || chr(31) || '2020-12-26') AS x FROM employees WHERE rate IS NOT NULL)
SELECT substr(x, 1, 8) || '-' || substr(x, 9, 4) || '-' || substr(x, 13, 4) || '-' || substr(x, 17, 4)
       || '-' || substr(x, 21, 12) AS id, id AS employee_id, rate, DATE '2020-12-26' AS from_date
FROM h
