-- A first refresh: every landed row read, each Silver snapshot's rows written.
SELECT 'users' AS entity, (SELECT count(*) FROM users) AS rows_read,
       (SELECT count(*) FROM {{silver_users}}) AS rows_written, 'OK' AS status
UNION ALL
SELECT 'counselors' AS entity, (SELECT count(*) FROM counselors) AS rows_read,
       (SELECT count(*) FROM {{silver_counselors}}) AS rows_written, 'OK' AS status
UNION ALL
SELECT 'opportunities' AS entity, (SELECT count(*) FROM opportunities) AS rows_read,
       (SELECT count(*) FROM {{silver_opportunities}}) AS rows_written, 'OK' AS status
UNION ALL
SELECT 'lead_status_history' AS entity, (SELECT count(*) FROM lead_status_history) AS rows_read,
       (SELECT count(*) FROM {{silver_lead_status_history}}) AS rows_written, 'OK' AS status
UNION ALL
SELECT 'activities' AS entity, (SELECT count(*) FROM activities) AS rows_read,
       (SELECT count(*) FROM {{silver_activities}}) AS rows_written, 'OK' AS status
UNION ALL
SELECT 'calls' AS entity, (SELECT count(*) FROM calls) AS rows_read,
       (SELECT count(*) FROM {{silver_calls}}) AS rows_written, 'OK' AS status
UNION ALL
SELECT 'sessions' AS entity, (SELECT count(*) FROM sessions) AS rows_read,
       (SELECT count(*) FROM {{silver_sessions}}) AS rows_written, 'OK' AS status
UNION ALL
SELECT 'session_attendance' AS entity, (SELECT count(*) FROM session_attendance) AS rows_read,
       (SELECT count(*) FROM {{silver_session_attendance}}) AS rows_written, 'OK' AS status
UNION ALL
SELECT 'refunds' AS entity, (SELECT count(*) FROM refunds) AS rows_read,
       (SELECT count(*) FROM {{silver_refunds}}) AS rows_written, 'OK' AS status
