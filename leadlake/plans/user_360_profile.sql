-- One wide row per user; each source reduced per user before joining.
WITH o AS (SELECT user_id, count(*) AS opportunities, count(*) FILTER (WHERE stage = 'WON') AS won
           FROM {{silver_opportunities}} GROUP BY user_id),
     c AS (SELECT user_id, count(*) AS calls FROM {{silver_calls}} GROUP BY user_id),
     a AS (SELECT user_id, count(*) AS activities FROM {{silver_activities}} GROUP BY user_id),
     s AS (SELECT user_id, count(*) FILTER (WHERE attended_flag) AS sessions_attended
           FROM {{silver_session_attendance}} GROUP BY user_id),
     p AS (SELECT user_id, sum(paid_amount) AS paid_amount, sum(refund_total) AS refunded,
                  min(payment_datetime) FILTER (WHERE payment_status = 'SUCCESS') AS first_payment_at
           FROM {{fact_payments}} GROUP BY user_id),
     att AS (SELECT f.user_id, cc.platform FROM {{first_campaign}} f
             LEFT JOIN {{campaigns_current}} cc ON f.campaign_id = cc.campaign_id)
SELECT u.user_id, u.proper_name, u.email, u.city,
       coalesce(o.opportunities, 0) AS opportunities, coalesce(o.won, 0) AS won,
       coalesce(c.calls, 0) AS calls, coalesce(a.activities, 0) AS activities,
       coalesce(s.sessions_attended, 0) AS sessions_attended,
       CAST(coalesce(p.paid_amount, 0) AS BIGINT) AS paid_amount,
       CAST(coalesce(p.refunded, 0) AS BIGINT) AS refunded,
       CAST(coalesce(p.paid_amount, 0) - coalesce(p.refunded, 0) AS BIGINT) AS net,
       p.first_payment_at, att.platform AS attributed_platform
FROM {{silver_users}} u
LEFT JOIN o ON u.user_id = o.user_id LEFT JOIN c ON u.user_id = c.user_id
LEFT JOIN a ON u.user_id = a.user_id LEFT JOIN s ON u.user_id = s.user_id
LEFT JOIN p ON u.user_id = p.user_id LEFT JOIN att ON u.user_id = att.user_id
