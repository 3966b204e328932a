-- Report counts on every date from 2026-02-01 to 2026-04-10, zeros on quiet days.
WITH period AS (
  SELECT CAST(g.d AS DATE) AS day
  FROM generate_series(DATE '2026-02-01', DATE '2026-04-10', INTERVAL 1 DAY) AS g(d)
), s AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
         COUNT(DISTINCT CASE WHEN action = 2 THEN user_id END) AS new_accounts,
         COUNT(*) FILTER (WHERE action = 8 AND user_id IS NULL) AS anon_messages,
         COUNT(*) FILTER (WHERE action = 8) AS total_messages,
         COUNT(*) FILTER (WHERE action = 5 AND success) AS new_topics
  FROM logs
  WHERE event_time IS NOT NULL
  GROUP BY 1
)
SELECT p.day,
       COALESCE(s.new_accounts, 0) AS new_accounts,
       CASE WHEN COALESCE(s.total_messages, 0) = 0 THEN CAST(0 AS DECIMAL(26, 2))
            ELSE CAST(CAST((20000 * s.anon_messages + s.total_messages)
                           // (2 * s.total_messages) AS DOUBLE) / 100 AS DECIMAL(26, 2))
       END AS anon_messages_pct,
       COALESCE(s.total_messages, 0) AS total_messages,
       COALESCE(s.new_topics, 0) AS new_topics
FROM period AS p LEFT JOIN s ON p.day = s.day
