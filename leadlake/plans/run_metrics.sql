-- Per table and run: rows landed, distinct keys, rows without a key.
SELECT 'users' AS table_name, run_id, max(run_timestamp) AS run_timestamp, count(*) AS rows_extracted,
       count(DISTINCT user_id) AS rows_after_dedup, count(*) FILTER (WHERE user_id IS NULL) AS null_keys
FROM users GROUP BY run_id
UNION ALL
SELECT 'counselors' AS table_name, run_id, max(run_timestamp) AS run_timestamp, count(*) AS rows_extracted,
       count(DISTINCT counselor_id) AS rows_after_dedup, count(*) FILTER (WHERE counselor_id IS NULL) AS null_keys
FROM counselors GROUP BY run_id
UNION ALL
SELECT 'opportunities' AS table_name, run_id, max(run_timestamp) AS run_timestamp, count(*) AS rows_extracted,
       count(DISTINCT opportunity_id) AS rows_after_dedup, count(*) FILTER (WHERE opportunity_id IS NULL) AS null_keys
FROM opportunities GROUP BY run_id
UNION ALL
SELECT 'lead_status_history' AS table_name, run_id, max(run_timestamp) AS run_timestamp, count(*) AS rows_extracted,
       count(DISTINCT id) AS rows_after_dedup, count(*) FILTER (WHERE id IS NULL) AS null_keys
FROM lead_status_history GROUP BY run_id
UNION ALL
SELECT 'activities' AS table_name, run_id, max(run_timestamp) AS run_timestamp, count(*) AS rows_extracted,
       count(DISTINCT activity_id) AS rows_after_dedup, count(*) FILTER (WHERE activity_id IS NULL) AS null_keys
FROM activities GROUP BY run_id
UNION ALL
SELECT 'calls' AS table_name, run_id, max(run_timestamp) AS run_timestamp, count(*) AS rows_extracted,
       count(DISTINCT call_id) AS rows_after_dedup, count(*) FILTER (WHERE call_id IS NULL) AS null_keys
FROM calls GROUP BY run_id
UNION ALL
SELECT 'sessions' AS table_name, run_id, max(run_timestamp) AS run_timestamp, count(*) AS rows_extracted,
       count(DISTINCT session_id) AS rows_after_dedup, count(*) FILTER (WHERE session_id IS NULL) AS null_keys
FROM sessions GROUP BY run_id
UNION ALL
SELECT 'session_attendance' AS table_name, run_id, max(run_timestamp) AS run_timestamp, count(*) AS rows_extracted,
       count(DISTINCT attendance_id) AS rows_after_dedup, count(*) FILTER (WHERE attendance_id IS NULL) AS null_keys
FROM session_attendance GROUP BY run_id
UNION ALL
SELECT 'refunds' AS table_name, run_id, max(run_timestamp) AS run_timestamp, count(*) AS rows_extracted,
       count(DISTINCT refund_id) AS rows_after_dedup, count(*) FILTER (WHERE refund_id IS NULL) AS null_keys
FROM refunds GROUP BY run_id
