-- The four daily report counts per UTC day with any dated log row.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
       COUNT(DISTINCT CASE WHEN action = 2 THEN user_id END) AS new_accounts,
       COUNT(*) FILTER (WHERE action = 8 AND user_id IS NULL) AS anon_messages,
       COUNT(*) FILTER (WHERE action = 8) AS total_messages,
       COUNT(*) FILTER (WHERE action = 5 AND success) AS new_topics
FROM logs
WHERE event_time IS NOT NULL
GROUP BY 1
