-- Successful topic creations per UTC day with any dated log row.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
       COUNT(*) FILTER (WHERE action = 5 AND success) AS new_topics
FROM logs
WHERE event_time IS NOT NULL
GROUP BY 1
