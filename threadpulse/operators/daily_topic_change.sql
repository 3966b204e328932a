-- Successful creations minus successful deletions per UTC day with a topic event.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
       COUNT(*) FILTER (WHERE action = 5 AND success)
         - COUNT(*) FILTER (WHERE action = 7 AND success) AS change
FROM logs
WHERE action IN (5, 7) AND event_time IS NOT NULL
GROUP BY 1
