-- Distinct statuses at each order's latest status time.
SELECT DISTINCT s.order_id, s.status_id, s.status_dt FROM order_statuses s
WHERE s.status_dt = (SELECT max(x.status_dt) FROM order_statuses x WHERE x.order_id = s.order_id)
