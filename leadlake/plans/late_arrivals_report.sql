-- Row versions landed later than the first run that could carry them.
WITH runs AS (
  SELECT DISTINCT run_timestamp AS rt FROM (
  SELECT run_timestamp FROM users
  UNION
  SELECT run_timestamp FROM counselors
  UNION
  SELECT run_timestamp FROM opportunities
  UNION
  SELECT run_timestamp FROM lead_status_history
  UNION
  SELECT run_timestamp FROM activities
  UNION
  SELECT run_timestamp FROM calls
  UNION
  SELECT run_timestamp FROM sessions
  UNION
  SELECT run_timestamp FROM session_attendance
  UNION
  SELECT run_timestamp FROM refunds)
)
SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS rows, count(*) AS late_rows,
       max((epoch_us(run_timestamp) - epoch_us(v)) / 3600000000.0) AS max_late_hours
FROM (SELECT updated_at AS v, run_timestamp,
             min(run_timestamp) OVER (PARTITION BY user_id, updated_at) AS first_ts
      FROM users WHERE user_id IS NOT NULL AND updated_at IS NOT NULL) x
WHERE run_timestamp = first_ts
  AND EXISTS (SELECT 1 FROM runs r WHERE r.rt > x.v AND r.rt < x.run_timestamp)
UNION ALL
SELECT 'counselors' AS table_name, (SELECT count(*) FROM counselors) AS rows, count(*) AS late_rows,
       max((epoch_us(run_timestamp) - epoch_us(v)) / 3600000000.0) AS max_late_hours
FROM (SELECT updated_at AS v, run_timestamp,
             min(run_timestamp) OVER (PARTITION BY counselor_id, updated_at) AS first_ts
      FROM counselors WHERE counselor_id IS NOT NULL AND updated_at IS NOT NULL) x
WHERE run_timestamp = first_ts
  AND EXISTS (SELECT 1 FROM runs r WHERE r.rt > x.v AND r.rt < x.run_timestamp)
UNION ALL
SELECT 'opportunities' AS table_name, (SELECT count(*) FROM opportunities) AS rows, count(*) AS late_rows,
       max((epoch_us(run_timestamp) - epoch_us(v)) / 3600000000.0) AS max_late_hours
FROM (SELECT updated_at AS v, run_timestamp,
             min(run_timestamp) OVER (PARTITION BY opportunity_id, updated_at) AS first_ts
      FROM opportunities WHERE opportunity_id IS NOT NULL AND updated_at IS NOT NULL) x
WHERE run_timestamp = first_ts
  AND EXISTS (SELECT 1 FROM runs r WHERE r.rt > x.v AND r.rt < x.run_timestamp)
UNION ALL
SELECT 'lead_status_history' AS table_name, (SELECT count(*) FROM lead_status_history) AS rows, count(*) AS late_rows,
       max((epoch_us(run_timestamp) - epoch_us(v)) / 3600000000.0) AS max_late_hours
FROM (SELECT updated_at AS v, run_timestamp,
             min(run_timestamp) OVER (PARTITION BY id, updated_at) AS first_ts
      FROM lead_status_history WHERE id IS NOT NULL AND updated_at IS NOT NULL) x
WHERE run_timestamp = first_ts
  AND EXISTS (SELECT 1 FROM runs r WHERE r.rt > x.v AND r.rt < x.run_timestamp)
UNION ALL
SELECT 'activities' AS table_name, (SELECT count(*) FROM activities) AS rows, count(*) AS late_rows,
       max((epoch_us(run_timestamp) - epoch_us(v)) / 3600000000.0) AS max_late_hours
FROM (SELECT activity_date AS v, run_timestamp,
             min(run_timestamp) OVER (PARTITION BY activity_id, activity_date) AS first_ts
      FROM activities WHERE activity_id IS NOT NULL AND activity_date IS NOT NULL) x
WHERE run_timestamp = first_ts
  AND EXISTS (SELECT 1 FROM runs r WHERE r.rt > x.v AND r.rt < x.run_timestamp)
UNION ALL
SELECT 'calls' AS table_name, (SELECT count(*) FROM calls) AS rows, count(*) AS late_rows,
       max((epoch_us(run_timestamp) - epoch_us(v)) / 3600000000.0) AS max_late_hours
FROM (SELECT call_datetime AS v, run_timestamp,
             min(run_timestamp) OVER (PARTITION BY call_id, call_datetime) AS first_ts
      FROM calls WHERE call_id IS NOT NULL AND call_datetime IS NOT NULL) x
WHERE run_timestamp = first_ts
  AND EXISTS (SELECT 1 FROM runs r WHERE r.rt > x.v AND r.rt < x.run_timestamp)
UNION ALL
SELECT 'sessions' AS table_name, (SELECT count(*) FROM sessions) AS rows, count(*) AS late_rows,
       max((epoch_us(run_timestamp) - epoch_us(v)) / 3600000000.0) AS max_late_hours
FROM (SELECT session_datetime AS v, run_timestamp,
             min(run_timestamp) OVER (PARTITION BY session_id, session_datetime) AS first_ts
      FROM sessions WHERE session_id IS NOT NULL AND session_datetime IS NOT NULL) x
WHERE run_timestamp = first_ts
  AND EXISTS (SELECT 1 FROM runs r WHERE r.rt > x.v AND r.rt < x.run_timestamp)
UNION ALL
SELECT 'session_attendance' AS table_name, (SELECT count(*) FROM session_attendance) AS rows, count(*) AS late_rows,
       max((epoch_us(run_timestamp) - epoch_us(v)) / 3600000000.0) AS max_late_hours
FROM (SELECT joined_at AS v, run_timestamp,
             min(run_timestamp) OVER (PARTITION BY attendance_id, joined_at) AS first_ts
      FROM session_attendance WHERE attendance_id IS NOT NULL AND joined_at IS NOT NULL) x
WHERE run_timestamp = first_ts
  AND EXISTS (SELECT 1 FROM runs r WHERE r.rt > x.v AND r.rt < x.run_timestamp)
UNION ALL
SELECT 'refunds' AS table_name, (SELECT count(*) FROM refunds) AS rows, count(*) AS late_rows,
       max((epoch_us(run_timestamp) - epoch_us(v)) / 3600000000.0) AS max_late_hours
FROM (SELECT refund_datetime AS v, run_timestamp,
             min(run_timestamp) OVER (PARTITION BY refund_id, refund_datetime) AS first_ts
      FROM refunds WHERE refund_id IS NOT NULL AND refund_datetime IS NOT NULL) x
WHERE run_timestamp = first_ts
  AND EXISTS (SELECT 1 FROM runs r WHERE r.rt > x.v AND r.rt < x.run_timestamp)
