-- Per UTC registration day: registering accounts and those active again within 7 and 30 days.
WITH d AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS day, action
  FROM logs WHERE event_time IS NOT NULL AND user_id IS NOT NULL
), ends AS (
  SELECT CAST(timezone('UTC', MAX(event_time)) AS DATE) AS last_day FROM logs
), regs AS (
  SELECT DISTINCT user_id, day FROM d WHERE action = 2
), act AS (
  SELECT DISTINCT user_id, day FROM d
), nxt AS (
  SELECT r.user_id, r.day, MIN(a.day) AS next_day
  FROM regs AS r LEFT JOIN act AS a ON a.user_id = r.user_id AND a.day > r.day
  GROUP BY r.user_id, r.day
)
SELECT day, COUNT(*) AS new_accounts,
       CASE WHEN day + 7 <= MAX(last_day) THEN COUNT(*) FILTER (WHERE next_day <= day + 7) END AS retained_7d,
       CASE WHEN day + 30 <= MAX(last_day) THEN COUNT(*) FILTER (WHERE next_day <= day + 30) END AS retained_30d,
       CASE WHEN day + 7 <= MAX(last_day) THEN CAST(CAST((20000 * COUNT(*) FILTER (WHERE next_day <= day + 7) + COUNT(*))
                 // (2 * COUNT(*)) AS DOUBLE) / 100 AS DECIMAL(26, 2)) END AS retention_7d_pct
FROM nxt CROSS JOIN ends
GROUP BY day
