-- The action log as read back from its CSV export: times cut to the whole second.
SELECT action, user_id, date_trunc('second', event_time) AS timestamp,
       target_type, target_id, success
FROM logs
