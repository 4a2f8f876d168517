-- Visits separated by more than 30 minutes without events.
WITH e AS (SELECT DISTINCT log_id, visitor_uuid, datetime FROM user_logs),
flagged AS (SELECT *, datetime - lag(datetime) OVER w > INTERVAL 30 MINUTE AS is_new FROM e
            WINDOW w AS (PARTITION BY visitor_uuid ORDER BY datetime, log_id)),
numbered AS (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY visitor_uuid ORDER BY datetime, log_id) AS s FROM flagged)
SELECT visitor_uuid, min(datetime) AS session_start, max(datetime) AS session_end, count(*) AS events,
       floor(epoch_us(max(datetime) - min(datetime)) / 1000000)::BIGINT AS duration_seconds
FROM numbered GROUP BY visitor_uuid, s
