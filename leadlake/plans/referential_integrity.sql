-- Orphaned foreign keys between cleaned tables, and activities before user creation.
WITH fk(check_name, child_rows, orphan_rows) AS (
  SELECT 'opportunities.user_id', count(*), count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM {{silver_users}}))
  FROM {{silver_opportunities}} WHERE user_id IS NOT NULL
  UNION ALL
  SELECT 'activities.opportunity_id', count(*), count(*) FILTER (WHERE opportunity_id NOT IN (SELECT opportunity_id FROM {{silver_opportunities}}))
  FROM {{silver_activities}} WHERE opportunity_id IS NOT NULL
  UNION ALL
  SELECT 'calls.opportunity_id', count(*), count(*) FILTER (WHERE opportunity_id NOT IN (SELECT opportunity_id FROM {{silver_opportunities}}))
  FROM {{silver_calls}} WHERE opportunity_id IS NOT NULL
  UNION ALL
  SELECT 'calls.user_id', count(*), count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM {{silver_users}}))
  FROM {{silver_calls}} WHERE user_id IS NOT NULL
  UNION ALL
  SELECT 'session_attendance.session_id', count(*), count(*) FILTER (WHERE session_id NOT IN (SELECT session_id FROM {{silver_sessions}}))
  FROM {{silver_session_attendance}} WHERE session_id IS NOT NULL
  UNION ALL
  SELECT 'session_attendance.user_id', count(*), count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM {{silver_users}}))
  FROM {{silver_session_attendance}} WHERE user_id IS NOT NULL
  UNION ALL
  SELECT 'refunds.payment_id', count(*), count(*) FILTER (WHERE payment_id NOT IN (SELECT payment_id FROM {{payments_current}}))
  FROM {{silver_refunds}} WHERE payment_id IS NOT NULL
  UNION ALL
  SELECT 'opportunities.assigned_counselor_id', count(*),
         count(*) FILTER (WHERE assigned_counselor_id NOT IN (SELECT counselor_id FROM {{silver_counselors}}))
  FROM {{silver_opportunities}} WHERE assigned_counselor_id IS NOT NULL
  UNION ALL
  SELECT 'payments.user_id', count(*), count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM {{silver_users}}))
  FROM {{payments_current}} WHERE user_id IS NOT NULL
)
SELECT * FROM fk
UNION ALL
SELECT 'activities_before_user_created', count(*), count(*) FILTER (WHERE a.activity_date < u.created_at)
FROM {{silver_activities}} a JOIN {{silver_users}} u ON a.user_id = u.user_id
