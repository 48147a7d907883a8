-- Refund bands of paying users with attendance before their first refund.
WITH payers AS (
  SELECT DISTINCT user_id FROM {{fact_payments}} WHERE payment_status = 'SUCCESS' AND user_id IS NOT NULL
), money AS (
  SELECT user_id, sum(paid_amount) AS paid, sum(refund_total) AS refunded
  FROM {{fact_payments}} WHERE user_id IS NOT NULL GROUP BY user_id
), fr AS (
  SELECT f.user_id, min(r.refund_datetime) AS first_refund
  FROM {{silver_refunds}} r JOIN {{fact_payments}} f ON r.payment_id = f.payment_id
  GROUP BY f.user_id
), u AS (
  SELECT p.user_id, m.paid, m.refunded, fr.first_refund,
         CAST(m.refunded AS DOUBLE) / nullif(m.paid, 0) AS ratio
  FROM payers p LEFT JOIN money m ON p.user_id = m.user_id LEFT JOIN fr ON p.user_id = fr.user_id
), att AS (
  SELECT u.user_id, count(a.attended_flag) AS recorded, count(*) FILTER (WHERE a.attended_flag) AS attended
  FROM u JOIN {{silver_session_attendance}} a ON a.user_id = u.user_id
  WHERE u.first_refund IS NULL OR a.joined_at < u.first_refund
  GROUP BY u.user_id
), scored AS (
  SELECT u.*, CAST(att.attended AS DOUBLE) / nullif(att.recorded, 0) AS rate,
         CASE WHEN u.refunded = 0 THEN 'none' WHEN u.ratio IS NULL THEN 'unknown'
              WHEN u.ratio <= 0.1 THEN 'low' ELSE 'high' END AS refund_band
  FROM u LEFT JOIN att ON u.user_id = att.user_id
)
SELECT refund_band, count(*) AS users, avg(ratio) AS avg_refund_ratio, avg(rate) AS avg_attendance_rate,
       count(*) FILTER (WHERE rate IS NULL) AS users_without_attendance
FROM scored GROUP BY refund_band
