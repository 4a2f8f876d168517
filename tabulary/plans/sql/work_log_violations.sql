-- Timesheet rule violations.
WITH v AS (
    SELECT 'unknown_employee' AS rule, employee_id AS key, count(*) AS n FROM work_logs
    WHERE employee_id NOT IN (SELECT id FROM employees) GROUP BY 2
    UNION ALL
    SELECT 'unknown_project', project_id, count(*) FROM work_logs
    WHERE project_id NOT IN (SELECT id FROM projects) GROUP BY 2
    UNION ALL
    SELECT 'hours_out_of_range', CAST(work_hours AS VARCHAR), count(*) FROM work_logs
    WHERE work_hours < 1 OR work_hours > 24 GROUP BY 2
    UNION ALL
    SELECT 'null_hours', '', count(*) FROM work_logs WHERE work_hours IS NULL
    UNION ALL
    SELECT 'repeated_row', employee_id, sum(m - 1) FROM (
        SELECT employee_id, count(*) AS m FROM work_logs
        GROUP BY employee_id, project_id, work_date, work_hours, required_review, is_paid HAVING count(*) > 1)
    GROUP BY 2
)
SELECT rule, key, CAST(n AS BIGINT) AS n FROM v WHERE n > 0
