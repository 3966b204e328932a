-- Anonymous message events per UTC day with any dated log row.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
       COUNT(*) FILTER (WHERE action = 8 AND user_id IS NULL) AS anon_messages
FROM logs
WHERE event_time IS NOT NULL
GROUP BY 1
