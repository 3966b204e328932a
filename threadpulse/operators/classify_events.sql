-- Every log row with the five never-NULL metric flags.
SELECT action, user_id, event_time, target_type, target_id, success,
       COALESCE(action = 2, FALSE) AS is_register,
       COALESCE(action = 8, FALSE) AS is_message,
       COALESCE(action = 8 AND user_id IS NULL, FALSE) AS is_anon_message,
       COALESCE(action = 5 AND success, FALSE) AS is_topic_created,
       COALESCE(action = 7 AND success, FALSE) AS is_topic_deleted
FROM logs
