-- Every log row with its UTC calendar date.
SELECT action, user_id, event_time, target_type, target_id, success,
       CAST(timezone('UTC', event_time) AS DATE) AS day
FROM logs
