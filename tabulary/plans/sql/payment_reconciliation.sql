-- Orders against their payments and paid statuses.
WITH received AS (SELECT order_id, count(*) AS n, sum(payment_sum) AS paid FROM payments GROUP BY 1),
marked AS (SELECT DISTINCT order_id FROM order_statuses WHERE status_id = 2)
SELECT coalesce(o.order_id, r.order_id) AS order_id, o.final_cost AS due, coalesce(r.n, 0) AS payments,
       coalesce(r.paid, 0) AS paid, m.order_id IS NOT NULL AS has_paid_status,
       CASE WHEN o.order_id IS NULL THEN 'unknown_order'
            WHEN r.n IS NULL THEN CASE WHEN m.order_id IS NULL THEN 'unpaid' ELSE 'missing_payment' END
            WHEN m.order_id IS NULL THEN 'missing_status'
            WHEN r.paid <> o.final_cost THEN CASE WHEN r.paid < o.final_cost THEN 'underpaid' ELSE 'overpaid' END
            ELSE 'settled' END AS finding
FROM food_orders o FULL JOIN received r ON r.order_id = o.order_id
LEFT JOIN marked m ON m.order_id = coalesce(o.order_id, r.order_id)
