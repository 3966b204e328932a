-- Exact distinct accounts over the 30 days up to each date of the report period.
WITH days AS (SELECT unnest(generate_series(DATE '2025-12-28', DATE '2026-04-05', INTERVAL 1 DAY))::DATE AS day),
active AS (SELECT DISTINCT user_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS on_day FROM logs
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
SELECT day, count(DISTINCT user_id) AS active_accounts
FROM days LEFT JOIN active ON on_day BETWEEN day - 29 AND day
GROUP BY day
