-- Visitors reachable from each other through shared users, found by walking from every visitor.
WITH RECURSIVE logins AS (SELECT DISTINCT visitor_uuid AS v, user_id AS u FROM user_logs WHERE user_id IS NOT NULL),
steps AS (SELECT DISTINCT a.v AS a, b.v AS b FROM logins a JOIN logins b USING (u) WHERE a.v <> b.v),
reach AS (
    SELECT DISTINCT visitor_uuid AS a, visitor_uuid AS b FROM user_logs
    UNION SELECT r.a, s.b FROM reach r JOIN steps s ON s.a = r.b
), person AS (SELECT a AS visitor_uuid, min(b) AS person_id FROM reach GROUP BY a),
visits AS (
    SELECT p.person_id, count(DISTINCT l.visitor_uuid) AS visitors, count(DISTINCT l.user_id) AS users,
           min(l.datetime) AS first_seen
    FROM user_logs l JOIN person p USING (visitor_uuid) GROUP BY 1
), bought AS (
    SELECT m.person_id, count(*) AS orders
    FROM (SELECT DISTINCT p.person_id, l.u FROM logins l JOIN person p ON p.visitor_uuid = l.v) m
    JOIN food_orders o ON o.user_id = m.u GROUP BY 1
)
SELECT p.visitor_uuid, p.person_id, v.visitors, v.users, v.first_seen, coalesce(b.orders, 0) AS orders
FROM person p JOIN visits v USING (person_id) LEFT JOIN bought b USING (person_id)
