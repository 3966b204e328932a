-- The 20 topics with the most message events from 2026-01-01 to 2026-03-31.
WITH m AS (
  SELECT id, any_value(topic) AS topic FROM messages
  WHERE id IS NOT NULL AND topic IS NOT NULL GROUP BY id
), e AS (
  SELECT target_id AS message_id, COUNT(*) AS n FROM logs
  WHERE action = 8 AND target_type = 1 AND target_id IS NOT NULL
    AND event_time >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND event_time < TIMESTAMPTZ '2026-04-01 00:00:00+00'
  GROUP BY 1
)
SELECT m.topic, CAST(SUM(e.n) AS BIGINT) AS message_events, COUNT(*) AS messages_touched
FROM e JOIN m ON e.message_id = m.id
GROUP BY m.topic
ORDER BY message_events DESC, m.topic
LIMIT 20
