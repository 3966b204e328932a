-- Counts the accounts online after every login, logout, timeout and midnight by looking at all visits.
WITH events AS (
    SELECT user_id, event_time AS t, max(action) AS action FROM logs
    WHERE success AND action IN (3, 4) AND user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL),
visits AS (
    SELECT t AS from_at, least(t + INTERVAL 12 HOUR, coalesce(lead(t) OVER (PARTITION BY user_id ORDER BY t), t + INTERVAL 12 HOUR)) AS to_at, action
    FROM events QUALIFY action = 3),
days AS (SELECT unnest(generate_series(TIMESTAMPTZ '2025-12-28 00:00:00+00', TIMESTAMPTZ '2026-04-05 00:00:00+00', INTERVAL 24 HOUR)) AS t),
instants AS (SELECT from_at AS t FROM visits UNION SELECT t FROM days),
counts AS (SELECT i.t, (SELECT count(*) FROM visits v WHERE v.from_at <= i.t) - (SELECT count(*) FROM visits v WHERE v.to_at <= i.t) AS n FROM instants i)
SELECT CAST(t AT TIME ZONE 'UTC' AS DATE) AS day, max(n) AS peak_accounts, arg_max(t, (n, -epoch_us(t))) AS peak_at
FROM counts WHERE t >= TIMESTAMPTZ '2025-12-28 00:00:00+00' AND t < TIMESTAMPTZ '2026-04-06 00:00:00+00'
GROUP BY day
