-- Distinct registering accounts per UTC day with any dated log row.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
       COUNT(DISTINCT CASE WHEN action = 2 THEN user_id END) AS new_accounts
FROM logs
WHERE event_time IS NOT NULL
GROUP BY 1
