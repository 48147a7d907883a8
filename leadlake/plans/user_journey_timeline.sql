-- Every user's activities, calls, attendance and payments in one ordered timeline.
WITH ev AS (
  SELECT user_id, 'activity' AS source, activity_id AS event_id, activity_date AS event_time,
         activity_type AS detail FROM {{silver_activities}}
  UNION ALL
  SELECT user_id, 'call', call_id, call_datetime, call_outcome FROM {{silver_calls}}
  UNION ALL
  SELECT user_id, 'attendance', attendance_id, joined_at,
         CASE WHEN attended_flag THEN 'true' WHEN NOT attended_flag THEN 'false' END
  FROM {{silver_session_attendance}}
  UNION ALL
  SELECT user_id, 'payment', payment_id, payment_datetime + INTERVAL 330 MINUTE, payment_status
  FROM {{payments_current}}
)
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time ASC NULLS LAST, source, event_id) AS seq
FROM ev
