-- Last log day against the last day of a growth series just built from the same log.
WITH last_log AS (
  SELECT MAX(CAST(timezone('UTC', event_time) AS DATE)) AS last_log_day FROM logs
), last_snapshot AS (
  SELECT MAX(CAST(timezone('UTC', event_time) AS DATE)) AS last_snapshot_day
  FROM logs WHERE action IN (5, 7) AND event_time IS NOT NULL
)
SELECT last_log_day, last_snapshot_day, last_log_day = last_snapshot_day AS dates_are_equal
FROM last_log, last_snapshot
