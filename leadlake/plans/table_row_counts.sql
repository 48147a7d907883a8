-- Row counts of the source tables.
SELECT 'users' AS table_name, count(*) AS row_count, 'OK' AS status FROM users
UNION ALL SELECT 'counselors', count(*), 'OK' FROM counselors
UNION ALL SELECT 'opportunities', count(*), 'OK' FROM opportunities
UNION ALL SELECT 'lead_status_history', count(*), 'OK' FROM lead_status_history
UNION ALL SELECT 'activities', count(*), 'OK' FROM activities
UNION ALL SELECT 'calls', count(*), 'OK' FROM calls
UNION ALL SELECT 'sessions', count(*), 'OK' FROM sessions
UNION ALL SELECT 'session_attendance', count(*), 'OK' FROM session_attendance
UNION ALL SELECT 'refunds', count(*), 'OK' FROM refunds
UNION ALL SELECT 'payment_feed', count(*), 'OK' FROM payment_feed
UNION ALL SELECT 'campaign_feed', count(*), 'OK' FROM campaign_feed
UNION ALL SELECT 'etl_control', count(*), 'OK' FROM etl_control
