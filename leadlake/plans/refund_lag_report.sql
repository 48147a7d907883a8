-- Days from payment to refund per payment mode, refunds of known payments only.
SELECT p.payment_mode, count(*) AS refunds,
       avg((epoch_us(r.refund_datetime) - epoch_us(f.payment_datetime)) / 86400000000.0) AS avg_lag_days,
       max((epoch_us(r.refund_datetime) - epoch_us(f.payment_datetime)) / 86400000000.0) AS max_lag_days,
       count(*) FILTER (WHERE r.refund_datetime < f.payment_datetime) AS refunds_before_payment
FROM {{silver_refunds}} r
JOIN {{fact_payments}} f ON r.payment_id = f.payment_id
JOIN {{payments_current}} p ON r.payment_id = p.payment_id
GROUP BY p.payment_mode
