-- First and last UTC day with a topic create or delete event.
SELECT MIN(CAST(timezone('UTC', event_time) AS DATE)) AS first_day,
       MAX(CAST(timezone('UTC', event_time) AS DATE)) AS last_day
FROM logs
WHERE action IN (5, 7) AND event_time IS NOT NULL
