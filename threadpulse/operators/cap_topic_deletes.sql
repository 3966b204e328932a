-- Day by day: creates, delete attempts, attempts kept under the live-topic cap,
-- successful kept deletes and the balance carried to the next day.
WITH RECURSIVE ev AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, action, user_id, event_time,
         target_id, success
  FROM logs
  WHERE action IN (5, 7) AND event_time IS NOT NULL
), bounds AS (
  SELECT MIN(day) AS lo, MAX(day) AS hi FROM ev
), days AS (
  SELECT CAST(g.d AS DATE) AS day, ROW_NUMBER() OVER (ORDER BY g.d) AS k
  FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) AS g(d)
  WHERE bounds.lo IS NOT NULL
), dels AS (
  SELECT day, COALESCE(success, FALSE) AS ok,
         ROW_NUMBER() OVER (PARTITION BY day ORDER BY event_time NULLS LAST, user_id NULLS LAST,
                                                      target_id NULLS LAST, success NULLS LAST) AS r
  FROM ev WHERE action = 7
), prefix AS (
  SELECT day, r, CAST(SUM(CASE WHEN ok THEN 1 ELSE 0 END) OVER (PARTITION BY day ORDER BY r) AS BIGINT) AS s
  FROM dels
), per AS (
  SELECT d.k, d.day,
         COALESCE((SELECT COUNT(*) FROM ev WHERE ev.day = d.day AND action = 5 AND success), 0) AS creates,
         COALESCE((SELECT COUNT(*) FROM dels WHERE dels.day = d.day), 0) AS attempts
  FROM days AS d
), rec AS (
  SELECT CAST(0 AS BIGINT) AS k, CAST(NULL AS DATE) AS day, CAST(0 AS BIGINT) AS creates,
         CAST(0 AS BIGINT) AS attempts, CAST(0 AS BIGINT) AS kept, CAST(0 AS BIGINT) AS deletes,
         CAST(0 AS BIGINT) AS balance
  UNION ALL
  SELECT p.k, p.day, p.creates, p.attempts,
         LEAST(p.attempts, GREATEST(rec.balance + p.creates, 0)) AS kept,
         COALESCE(pr.s, 0) AS deletes,
         rec.balance + p.creates - COALESCE(pr.s, 0) AS balance
  FROM rec
  JOIN per AS p ON p.k = rec.k + 1
  LEFT JOIN prefix AS pr
    ON pr.day = p.day AND pr.r = LEAST(p.attempts, GREATEST(rec.balance + p.creates, 0))
)
SELECT day, creates, attempts, kept, deletes, balance FROM rec WHERE k > 0
