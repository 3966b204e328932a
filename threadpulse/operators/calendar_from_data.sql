-- Every date between the first and last UTC day with a topic event.
WITH b AS (
  SELECT MIN(CAST(timezone('UTC', event_time) AS DATE)) AS lo,
         MAX(CAST(timezone('UTC', event_time) AS DATE)) AS hi
  FROM logs
  WHERE action IN (5, 7) AND event_time IS NOT NULL
)
SELECT CAST(g.d AS DATE) AS day
FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
WHERE b.lo IS NOT NULL
