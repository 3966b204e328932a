-- Step by step: the earliest fitting row at or after the time of the step before.
WITH rows AS (SELECT user_id, event_time AS t, action, success FROM logs WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
s1 AS (SELECT user_id, min(t) AS registered_at FROM rows WHERE action = 2 GROUP BY user_id),
s2 AS (SELECT s.*, (SELECT min(t) FROM rows r WHERE r.user_id = s.user_id AND action = 3 AND success AND t >= registered_at) AS login_at FROM s1 s),
s3 AS (SELECT s.*, (SELECT min(t) FROM rows r WHERE r.user_id = s.user_id AND action = 6 AND success AND t >= login_at) AS visit_at FROM s2 s),
s4 AS (SELECT s.*, (SELECT min(t) FROM rows r WHERE r.user_id = s.user_id AND action = 8 AND t >= visit_at) AS message_at FROM s3 s),
s5 AS (SELECT s.*, (SELECT min(t) FROM rows r WHERE r.user_id = s.user_id AND action = 5 AND success AND t >= message_at) AS topic_at FROM s4 s)
SELECT *, CAST(1 + (login_at IS NOT NULL)::INT + (visit_at IS NOT NULL)::INT + (message_at IS NOT NULL)::INT + (topic_at IS NOT NULL)::INT AS INT) AS steps_done
FROM s5
