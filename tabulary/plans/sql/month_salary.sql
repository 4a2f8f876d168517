-- October 2023 pay for unpaid, unflagged hours; overtime past 160 hours at 1.25x.
WITH hrs AS (
    SELECT employee_id, sum(work_hours) AS h FROM work_logs
    WHERE required_review = false AND is_paid = false AND work_date BETWEEN DATE '2023-10-01' AND DATE '2023-10-31'
    GROUP BY employee_id
)
SELECT hrs.employee_id, e.name AS employee_name, CAST(h AS BIGINT) AS worked_hours,
       CASE WHEN h <= 160 THEN CAST(h * e.rate AS DECIMAL(38,2))
            ELSE CAST(160 * e.rate + (h - 160) * e.rate * 1.25 AS DECIMAL(38,2)) END AS salary
FROM hrs JOIN employees e ON e.id = hrs.employee_id
