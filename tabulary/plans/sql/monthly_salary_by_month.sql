-- The monthly pay rule for every month of 2023.
WITH hrs AS (
    SELECT CAST(date_trunc('month', work_date) AS DATE) AS month, employee_id, sum(work_hours) AS h FROM work_logs
    WHERE required_review = false AND is_paid = false AND year(work_date) = 2023
    GROUP BY 1, 2
)
SELECT month, hrs.employee_id, e.name AS employee_name, CAST(h AS BIGINT) AS worked_hours,
       CASE WHEN h <= 160 THEN CAST(h * e.rate AS DECIMAL(38,2))
            ELSE CAST(160 * e.rate + (h - 160) * e.rate * 1.25 AS DECIMAL(38,2)) END AS salary
FROM hrs JOIN employees e ON e.id = hrs.employee_id
