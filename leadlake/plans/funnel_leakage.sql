-- Leads without a counselor, users who never paid, sessions nobody attended.
SELECT 'opportunity_without_counselor' AS leak, count(*) AS base,
       count(*) FILTER (WHERE assigned_counselor_id IS NULL) AS leaked,
       CAST(count(*) FILTER (WHERE assigned_counselor_id IS NULL) AS DOUBLE) / nullif(count(*), 0) AS share
FROM {{silver_opportunities}}
UNION ALL
SELECT 'user_never_paid', count(*),
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM {{payments_current}}
                                              WHERE payment_status = 'SUCCESS' AND user_id IS NOT NULL)),
       CAST(count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM {{payments_current}}
                                              WHERE payment_status = 'SUCCESS' AND user_id IS NOT NULL)) AS DOUBLE)
         / nullif(count(*), 0)
FROM {{silver_users}}
UNION ALL
SELECT 'session_without_attendance', count(*),
       count(*) FILTER (WHERE session_id NOT IN (SELECT session_id FROM {{silver_session_attendance}}
                                                 WHERE session_id IS NOT NULL)),
       CAST(count(*) FILTER (WHERE session_id NOT IN (SELECT session_id FROM {{silver_session_attendance}}
                                                 WHERE session_id IS NOT NULL)) AS DOUBLE) / nullif(count(*), 0)
FROM {{silver_sessions}}
