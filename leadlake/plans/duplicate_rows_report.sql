-- Exact repeats, keys landed in several runs, rows without a key.
SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS distinct_rows,
       (SELECT count(*) FROM users) - (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT user_id FROM users WHERE user_id IS NOT NULL GROUP BY user_id
                              HAVING count(DISTINCT run_id) > 1)) AS keys_in_several_runs,
       (SELECT count(*) FROM users WHERE user_id IS NULL) AS null_key_rows
UNION ALL
SELECT 'counselors' AS table_name, (SELECT count(*) FROM counselors) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM counselors)) AS distinct_rows,
       (SELECT count(*) FROM counselors) - (SELECT count(*) FROM (SELECT DISTINCT * FROM counselors)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT counselor_id FROM counselors WHERE counselor_id IS NOT NULL GROUP BY counselor_id
                              HAVING count(DISTINCT run_id) > 1)) AS keys_in_several_runs,
       (SELECT count(*) FROM counselors WHERE counselor_id IS NULL) AS null_key_rows
UNION ALL
SELECT 'opportunities' AS table_name, (SELECT count(*) FROM opportunities) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM opportunities)) AS distinct_rows,
       (SELECT count(*) FROM opportunities) - (SELECT count(*) FROM (SELECT DISTINCT * FROM opportunities)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT opportunity_id FROM opportunities WHERE opportunity_id IS NOT NULL GROUP BY opportunity_id
                              HAVING count(DISTINCT run_id) > 1)) AS keys_in_several_runs,
       (SELECT count(*) FROM opportunities WHERE opportunity_id IS NULL) AS null_key_rows
UNION ALL
SELECT 'lead_status_history' AS table_name, (SELECT count(*) FROM lead_status_history) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM lead_status_history)) AS distinct_rows,
       (SELECT count(*) FROM lead_status_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lead_status_history)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT id FROM lead_status_history WHERE id IS NOT NULL GROUP BY id
                              HAVING count(DISTINCT run_id) > 1)) AS keys_in_several_runs,
       (SELECT count(*) FROM lead_status_history WHERE id IS NULL) AS null_key_rows
UNION ALL
SELECT 'activities' AS table_name, (SELECT count(*) FROM activities) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM activities)) AS distinct_rows,
       (SELECT count(*) FROM activities) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activities)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT activity_id FROM activities WHERE activity_id IS NOT NULL GROUP BY activity_id
                              HAVING count(DISTINCT run_id) > 1)) AS keys_in_several_runs,
       (SELECT count(*) FROM activities WHERE activity_id IS NULL) AS null_key_rows
UNION ALL
SELECT 'calls' AS table_name, (SELECT count(*) FROM calls) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM calls)) AS distinct_rows,
       (SELECT count(*) FROM calls) - (SELECT count(*) FROM (SELECT DISTINCT * FROM calls)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT call_id FROM calls WHERE call_id IS NOT NULL GROUP BY call_id
                              HAVING count(DISTINCT run_id) > 1)) AS keys_in_several_runs,
       (SELECT count(*) FROM calls WHERE call_id IS NULL) AS null_key_rows
UNION ALL
SELECT 'sessions' AS table_name, (SELECT count(*) FROM sessions) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sessions)) AS distinct_rows,
       (SELECT count(*) FROM sessions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sessions)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT session_id FROM sessions WHERE session_id IS NOT NULL GROUP BY session_id
                              HAVING count(DISTINCT run_id) > 1)) AS keys_in_several_runs,
       (SELECT count(*) FROM sessions WHERE session_id IS NULL) AS null_key_rows
UNION ALL
SELECT 'session_attendance' AS table_name, (SELECT count(*) FROM session_attendance) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM session_attendance)) AS distinct_rows,
       (SELECT count(*) FROM session_attendance) - (SELECT count(*) FROM (SELECT DISTINCT * FROM session_attendance)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT attendance_id FROM session_attendance WHERE attendance_id IS NOT NULL GROUP BY attendance_id
                              HAVING count(DISTINCT run_id) > 1)) AS keys_in_several_runs,
       (SELECT count(*) FROM session_attendance WHERE attendance_id IS NULL) AS null_key_rows
UNION ALL
SELECT 'refunds' AS table_name, (SELECT count(*) FROM refunds) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM refunds)) AS distinct_rows,
       (SELECT count(*) FROM refunds) - (SELECT count(*) FROM (SELECT DISTINCT * FROM refunds)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT refund_id FROM refunds WHERE refund_id IS NOT NULL GROUP BY refund_id
                              HAVING count(DISTINCT run_id) > 1)) AS keys_in_several_runs,
       (SELECT count(*) FROM refunds WHERE refund_id IS NULL) AS null_key_rows
