-- The latest successful creation or deletion of each message's topic up to the message.
WITH events AS (
    SELECT target_id AS topic, event_time AS since, max(action) AS action FROM logs
    WHERE success AND action IN (5, 7) AND target_type = 2 AND target_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL)
SELECT m.id, m.topic, m.created_at, CASE e.action WHEN 5 THEN 'open' WHEN 7 THEN 'deleted' ELSE 'none' END AS state, e.since
FROM (SELECT DISTINCT id, topic, created_at FROM messages) m
ASOF LEFT JOIN events e ON m.topic = e.topic AND m.created_at >= e.since
