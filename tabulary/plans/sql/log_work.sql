-- Each submission checked at 2023-12-20.
SELECT w.employee_id, w.project_id, w.work_date, w.work_hours,
       CASE WHEN p.is_active = false THEN 'rejected_closed'
            WHEN w.work_hours < 1 OR w.work_hours > 24 THEN 'rejected_hours'
            ELSE 'accepted' END AS outcome,
       CASE WHEN p.is_active = false OR w.work_hours < 1 OR w.work_hours > 24 THEN NULL
            ELSE coalesce(w.work_hours > 16, false) OR w.work_date > DATE '2023-12-20'
                 OR w.work_date < DATE '2023-12-20' - INTERVAL 7 DAY END AS required_review
FROM work_logs w LEFT JOIN projects p ON p.id = w.project_id
