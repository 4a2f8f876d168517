-- Distinct visitors per day at each funnel stage.
SELECT CAST(datetime AS DATE) AS day,
       count(DISTINCT visitor_uuid) FILTER (WHERE event = 'view_menu') AS view_menu_visitors,
       count(DISTINCT visitor_uuid) FILTER (WHERE event = 'add_to_cart') AS add_to_cart_visitors,
       count(DISTINCT visitor_uuid) FILTER (WHERE event = 'checkout') AS checkout_visitors,
       count(DISTINCT visitor_uuid) FILTER (WHERE event = 'payment') AS payment_visitors
FROM user_logs WHERE event IN ('view_menu', 'add_to_cart', 'checkout', 'payment')
GROUP BY 1
