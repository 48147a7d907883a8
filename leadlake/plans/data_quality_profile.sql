-- Per landed column: NULL rate against 0.3, out-of-domain values, repeated keys.
SELECT 'users' AS table_name, 'user_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE user_id IS NULL) AS nulls,
       count(*) FILTER (WHERE user_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE user_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, (SELECT count(*) FROM (SELECT user_id FROM users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)) AS repeated_keys FROM users
UNION ALL
SELECT 'users' AS table_name, 'name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE name IS NULL) AS nulls,
       count(*) FILTER (WHERE name IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE name IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM users
UNION ALL
SELECT 'users' AS table_name, 'email' AS column_name, count(*) AS rows, count(*) FILTER (WHERE email IS NULL) AS nulls,
       count(*) FILTER (WHERE email IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE email IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM users
UNION ALL
SELECT 'users' AS table_name, 'city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE city IS NULL) AS nulls,
       count(*) FILTER (WHERE city IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE city IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM users
UNION ALL
SELECT 'users' AS table_name, 'created_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE created_at IS NULL) AS nulls,
       count(*) FILTER (WHERE created_at IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE created_at IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM users
UNION ALL
SELECT 'users' AS table_name, 'updated_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE updated_at IS NULL) AS nulls,
       count(*) FILTER (WHERE updated_at IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE updated_at IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM users
UNION ALL
SELECT 'users' AS table_name, 'run_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE run_id IS NULL) AS nulls,
       count(*) FILTER (WHERE run_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE run_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM users
UNION ALL
SELECT 'users' AS table_name, 'run_timestamp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE run_timestamp IS NULL) AS nulls,
       count(*) FILTER (WHERE run_timestamp IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE run_timestamp IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM users
UNION ALL
SELECT 'counselors' AS table_name, 'counselor_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE counselor_id IS NULL) AS nulls,
       count(*) FILTER (WHERE counselor_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE counselor_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, (SELECT count(*) FROM (SELECT counselor_id FROM counselors WHERE counselor_id IS NOT NULL GROUP BY counselor_id HAVING count(*) > 1)) AS repeated_keys FROM counselors
UNION ALL
SELECT 'counselors' AS table_name, 'counselor_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE counselor_name IS NULL) AS nulls,
       count(*) FILTER (WHERE counselor_name IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE counselor_name IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM counselors
UNION ALL
SELECT 'counselors' AS table_name, 'team_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE team_name IS NULL) AS nulls,
       count(*) FILTER (WHERE team_name IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE team_name IS NULL) / count(*) > 0.3 AS over_threshold,
       count(*) FILTER (WHERE team_name IS NOT NULL AND team_name NOT IN ('Team A', 'Team B')) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM counselors
UNION ALL
SELECT 'counselors' AS table_name, 'manager_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE manager_name IS NULL) AS nulls,
       count(*) FILTER (WHERE manager_name IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE manager_name IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM counselors
UNION ALL
SELECT 'counselors' AS table_name, 'updated_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE updated_at IS NULL) AS nulls,
       count(*) FILTER (WHERE updated_at IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE updated_at IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM counselors
UNION ALL
SELECT 'counselors' AS table_name, 'run_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE run_id IS NULL) AS nulls,
       count(*) FILTER (WHERE run_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE run_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM counselors
UNION ALL
SELECT 'counselors' AS table_name, 'run_timestamp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE run_timestamp IS NULL) AS nulls,
       count(*) FILTER (WHERE run_timestamp IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE run_timestamp IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM counselors
UNION ALL
SELECT 'opportunities' AS table_name, 'opportunity_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE opportunity_id IS NULL) AS nulls,
       count(*) FILTER (WHERE opportunity_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE opportunity_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, (SELECT count(*) FROM (SELECT opportunity_id FROM opportunities WHERE opportunity_id IS NOT NULL GROUP BY opportunity_id HAVING count(*) > 1)) AS repeated_keys FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'user_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE user_id IS NULL) AS nulls,
       count(*) FILTER (WHERE user_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE user_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'assigned_counselor_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE assigned_counselor_id IS NULL) AS nulls,
       count(*) FILTER (WHERE assigned_counselor_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE assigned_counselor_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'campaign_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE campaign_id IS NULL) AS nulls,
       count(*) FILTER (WHERE campaign_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE campaign_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'stage' AS column_name, count(*) AS rows, count(*) FILTER (WHERE stage IS NULL) AS nulls,
       count(*) FILTER (WHERE stage IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE stage IS NULL) / count(*) > 0.3 AS over_threshold,
       count(*) FILTER (WHERE stage IS NOT NULL AND stage NOT IN ('NEW', 'CONTACTED', 'QUALIFIED', 'WON')) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'created_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE created_at IS NULL) AS nulls,
       count(*) FILTER (WHERE created_at IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE created_at IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'updated_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE updated_at IS NULL) AS nulls,
       count(*) FILTER (WHERE updated_at IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE updated_at IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'run_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE run_id IS NULL) AS nulls,
       count(*) FILTER (WHERE run_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE run_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM opportunities
UNION ALL
SELECT 'opportunities' AS table_name, 'run_timestamp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE run_timestamp IS NULL) AS nulls,
       count(*) FILTER (WHERE run_timestamp IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE run_timestamp IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM opportunities
UNION ALL
SELECT 'lead_status_history' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls,
       count(*) FILTER (WHERE id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, (SELECT count(*) FROM (SELECT id FROM lead_status_history WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_keys FROM lead_status_history
UNION ALL
SELECT 'lead_status_history' AS table_name, 'opportunity_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE opportunity_id IS NULL) AS nulls,
       count(*) FILTER (WHERE opportunity_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE opportunity_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM lead_status_history
UNION ALL
SELECT 'lead_status_history' AS table_name, 'status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE status IS NULL) AS nulls,
       count(*) FILTER (WHERE status IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE status IS NULL) / count(*) > 0.3 AS over_threshold,
       count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('NEW', 'CONTACTED', 'QUALIFIED', 'WON')) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM lead_status_history
UNION ALL
SELECT 'lead_status_history' AS table_name, 'updated_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE updated_at IS NULL) AS nulls,
       count(*) FILTER (WHERE updated_at IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE updated_at IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM lead_status_history
UNION ALL
SELECT 'lead_status_history' AS table_name, 'run_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE run_id IS NULL) AS nulls,
       count(*) FILTER (WHERE run_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE run_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM lead_status_history
UNION ALL
SELECT 'lead_status_history' AS table_name, 'run_timestamp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE run_timestamp IS NULL) AS nulls,
       count(*) FILTER (WHERE run_timestamp IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE run_timestamp IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM lead_status_history
UNION ALL
SELECT 'activities' AS table_name, 'activity_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE activity_id IS NULL) AS nulls,
       count(*) FILTER (WHERE activity_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE activity_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, (SELECT count(*) FROM (SELECT activity_id FROM activities WHERE activity_id IS NOT NULL GROUP BY activity_id HAVING count(*) > 1)) AS repeated_keys FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'opportunity_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE opportunity_id IS NULL) AS nulls,
       count(*) FILTER (WHERE opportunity_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE opportunity_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'user_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE user_id IS NULL) AS nulls,
       count(*) FILTER (WHERE user_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE user_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'campaign_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE campaign_id IS NULL) AS nulls,
       count(*) FILTER (WHERE campaign_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE campaign_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'activity_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE activity_type IS NULL) AS nulls,
       count(*) FILTER (WHERE activity_type IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE activity_type IS NULL) / count(*) > 0.3 AS over_threshold,
       count(*) FILTER (WHERE activity_type IS NOT NULL AND activity_type NOT IN ('EMAIL_SENT', 'EMAIL_OPENED', 'MEETING_SCHEDULED', 'MEETING_HELD')) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'activity_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE activity_date IS NULL) AS nulls,
       count(*) FILTER (WHERE activity_date IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE activity_date IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'notes' AS column_name, count(*) AS rows, count(*) FILTER (WHERE notes IS NULL) AS nulls,
       count(*) FILTER (WHERE notes IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE notes IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'run_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE run_id IS NULL) AS nulls,
       count(*) FILTER (WHERE run_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE run_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'run_timestamp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE run_timestamp IS NULL) AS nulls,
       count(*) FILTER (WHERE run_timestamp IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE run_timestamp IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM activities
UNION ALL
SELECT 'calls' AS table_name, 'call_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE call_id IS NULL) AS nulls,
       count(*) FILTER (WHERE call_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE call_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, (SELECT count(*) FROM (SELECT call_id FROM calls WHERE call_id IS NOT NULL GROUP BY call_id HAVING count(*) > 1)) AS repeated_keys FROM calls
UNION ALL
SELECT 'calls' AS table_name, 'user_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE user_id IS NULL) AS nulls,
       count(*) FILTER (WHERE user_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE user_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM calls
UNION ALL
SELECT 'calls' AS table_name, 'counselor_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE counselor_id IS NULL) AS nulls,
       count(*) FILTER (WHERE counselor_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE counselor_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM calls
UNION ALL
SELECT 'calls' AS table_name, 'opportunity_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE opportunity_id IS NULL) AS nulls,
       count(*) FILTER (WHERE opportunity_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE opportunity_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM calls
UNION ALL
SELECT 'calls' AS table_name, 'call_datetime' AS column_name, count(*) AS rows, count(*) FILTER (WHERE call_datetime IS NULL) AS nulls,
       count(*) FILTER (WHERE call_datetime IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE call_datetime IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM calls
UNION ALL
SELECT 'calls' AS table_name, 'duration_seconds' AS column_name, count(*) AS rows, count(*) FILTER (WHERE duration_seconds IS NULL) AS nulls,
       count(*) FILTER (WHERE duration_seconds IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE duration_seconds IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM calls
UNION ALL
SELECT 'calls' AS table_name, 'call_outcome' AS column_name, count(*) AS rows, count(*) FILTER (WHERE call_outcome IS NULL) AS nulls,
       count(*) FILTER (WHERE call_outcome IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE call_outcome IS NULL) / count(*) > 0.3 AS over_threshold,
       count(*) FILTER (WHERE call_outcome IS NOT NULL AND call_outcome NOT IN ('CONNECTED', 'NO_ANSWER')) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM calls
UNION ALL
SELECT 'calls' AS table_name, 'call_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE call_type IS NULL) AS nulls,
       count(*) FILTER (WHERE call_type IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE call_type IS NULL) / count(*) > 0.3 AS over_threshold,
       count(*) FILTER (WHERE call_type IS NOT NULL AND call_type NOT IN ('INBOUND', 'OUTBOUND')) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM calls
UNION ALL
SELECT 'calls' AS table_name, 'run_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE run_id IS NULL) AS nulls,
       count(*) FILTER (WHERE run_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE run_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM calls
UNION ALL
SELECT 'calls' AS table_name, 'run_timestamp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE run_timestamp IS NULL) AS nulls,
       count(*) FILTER (WHERE run_timestamp IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE run_timestamp IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM calls
UNION ALL
SELECT 'sessions' AS table_name, 'session_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE session_id IS NULL) AS nulls,
       count(*) FILTER (WHERE session_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE session_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, (SELECT count(*) FROM (SELECT session_id FROM sessions WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) > 1)) AS repeated_keys FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'session_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE session_type IS NULL) AS nulls,
       count(*) FILTER (WHERE session_type IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE session_type IS NULL) / count(*) > 0.3 AS over_threshold,
       count(*) FILTER (WHERE session_type IS NOT NULL AND session_type NOT IN ('INTERVIEW', 'CLOSURE')) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'session_datetime' AS column_name, count(*) AS rows, count(*) FILTER (WHERE session_datetime IS NULL) AS nulls,
       count(*) FILTER (WHERE session_datetime IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE session_datetime IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'mentor_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE mentor_id IS NULL) AS nulls,
       count(*) FILTER (WHERE mentor_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE mentor_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'run_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE run_id IS NULL) AS nulls,
       count(*) FILTER (WHERE run_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE run_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'run_timestamp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE run_timestamp IS NULL) AS nulls,
       count(*) FILTER (WHERE run_timestamp IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE run_timestamp IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM sessions
UNION ALL
SELECT 'session_attendance' AS table_name, 'attendance_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE attendance_id IS NULL) AS nulls,
       count(*) FILTER (WHERE attendance_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE attendance_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, (SELECT count(*) FROM (SELECT attendance_id FROM session_attendance WHERE attendance_id IS NOT NULL GROUP BY attendance_id HAVING count(*) > 1)) AS repeated_keys FROM session_attendance
UNION ALL
SELECT 'session_attendance' AS table_name, 'session_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE session_id IS NULL) AS nulls,
       count(*) FILTER (WHERE session_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE session_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM session_attendance
UNION ALL
SELECT 'session_attendance' AS table_name, 'user_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE user_id IS NULL) AS nulls,
       count(*) FILTER (WHERE user_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE user_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM session_attendance
UNION ALL
SELECT 'session_attendance' AS table_name, 'joined_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE joined_at IS NULL) AS nulls,
       count(*) FILTER (WHERE joined_at IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE joined_at IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM session_attendance
UNION ALL
SELECT 'session_attendance' AS table_name, 'attended_flag' AS column_name, count(*) AS rows, count(*) FILTER (WHERE attended_flag IS NULL) AS nulls,
       count(*) FILTER (WHERE attended_flag IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE attended_flag IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM session_attendance
UNION ALL
SELECT 'session_attendance' AS table_name, 'run_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE run_id IS NULL) AS nulls,
       count(*) FILTER (WHERE run_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE run_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM session_attendance
UNION ALL
SELECT 'session_attendance' AS table_name, 'run_timestamp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE run_timestamp IS NULL) AS nulls,
       count(*) FILTER (WHERE run_timestamp IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE run_timestamp IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM session_attendance
UNION ALL
SELECT 'refunds' AS table_name, 'refund_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE refund_id IS NULL) AS nulls,
       count(*) FILTER (WHERE refund_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE refund_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, (SELECT count(*) FROM (SELECT refund_id FROM refunds WHERE refund_id IS NOT NULL GROUP BY refund_id HAVING count(*) > 1)) AS repeated_keys FROM refunds
UNION ALL
SELECT 'refunds' AS table_name, 'payment_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE payment_id IS NULL) AS nulls,
       count(*) FILTER (WHERE payment_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE payment_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM refunds
UNION ALL
SELECT 'refunds' AS table_name, 'refund_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE refund_amount IS NULL) AS nulls,
       count(*) FILTER (WHERE refund_amount IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE refund_amount IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM refunds
UNION ALL
SELECT 'refunds' AS table_name, 'reason' AS column_name, count(*) AS rows, count(*) FILTER (WHERE reason IS NULL) AS nulls,
       count(*) FILTER (WHERE reason IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE reason IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM refunds
UNION ALL
SELECT 'refunds' AS table_name, 'refund_datetime' AS column_name, count(*) AS rows, count(*) FILTER (WHERE refund_datetime IS NULL) AS nulls,
       count(*) FILTER (WHERE refund_datetime IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE refund_datetime IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM refunds
UNION ALL
SELECT 'refunds' AS table_name, 'run_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE run_id IS NULL) AS nulls,
       count(*) FILTER (WHERE run_id IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE run_id IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM refunds
UNION ALL
SELECT 'refunds' AS table_name, 'run_timestamp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE run_timestamp IS NULL) AS nulls,
       count(*) FILTER (WHERE run_timestamp IS NULL) / count(*) AS null_rate,
       count(*) FILTER (WHERE run_timestamp IS NULL) / count(*) > 0.3 AS over_threshold,
       CAST(NULL AS BIGINT) AS out_of_domain, CAST(NULL AS BIGINT) AS repeated_keys FROM refunds
