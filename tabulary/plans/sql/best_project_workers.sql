-- Top three employee names by hours per project.
WITH t AS (
    SELECT w.project_id, e.name AS employee_name, sum(w.work_hours) AS total_work_hours
    FROM work_logs w JOIN employees e ON e.id = w.employee_id
    GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY total_work_hours DESC NULLS FIRST, employee_name) AS rn
    FROM t
)
SELECT project_id, employee_name, CAST(total_work_hours AS BIGINT) AS total_work_hours FROM r WHERE rn <= 3
