-- Cursor column and its greatest value per landed table.
SELECT 'users' AS table_name, 'updated_at' AS cursor_column, max(updated_at) AS high_watermark, count(*) AS rows FROM users
UNION ALL SELECT 'counselors', 'updated_at', max(updated_at), count(*) FROM counselors
UNION ALL SELECT 'opportunities', 'updated_at', max(updated_at), count(*) FROM opportunities
UNION ALL SELECT 'lead_status_history', 'updated_at', max(updated_at), count(*) FROM lead_status_history
UNION ALL SELECT 'activities', NULL, CAST(NULL AS TIMESTAMP), count(*) FROM activities
UNION ALL SELECT 'calls', NULL, CAST(NULL AS TIMESTAMP), count(*) FROM calls
UNION ALL SELECT 'sessions', NULL, CAST(NULL AS TIMESTAMP), count(*) FROM sessions
UNION ALL SELECT 'session_attendance', NULL, CAST(NULL AS TIMESTAMP), count(*) FROM session_attendance
UNION ALL SELECT 'refunds', NULL, CAST(NULL AS TIMESTAMP), count(*) FROM refunds
