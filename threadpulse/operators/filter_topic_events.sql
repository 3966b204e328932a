-- Topic create and delete events, failed ones included.
SELECT action, user_id, event_time, target_type, target_id, success
FROM logs
WHERE action IN (5, 7)
