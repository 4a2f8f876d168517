-- One row per distinct log id (rows sharing a log id are copies).
SELECT DISTINCT log_id, visitor_uuid, user_id, event, datetime, page FROM user_logs
