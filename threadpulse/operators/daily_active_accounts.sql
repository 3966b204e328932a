-- Distinct acting accounts and account-attributed rows per UTC day with any dated row.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
       COUNT(DISTINCT user_id) AS active_accounts,
       COUNT(user_id) AS account_actions
FROM logs
WHERE event_time IS NOT NULL
GROUP BY 1
