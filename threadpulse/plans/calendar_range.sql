-- Every date from 2025-12-28 to 2026-04-05, whatever the log holds.
SELECT CAST(g.d AS DATE) AS day
FROM generate_series(DATE '2025-12-28', DATE '2026-04-05', INTERVAL 1 DAY) AS g(d)
