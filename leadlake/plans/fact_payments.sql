-- One row per current payment with its refunds totalled before joining.
SELECT p.payment_id, p.user_id, p.amount, p.payment_status,
       p.payment_datetime + INTERVAL 330 MINUTE AS payment_datetime,
       coalesce(r.refund_count, 0) AS refund_count,
       CAST(coalesce(r.refund_total, 0) AS BIGINT) AS refund_total,
       CAST(CASE WHEN p.payment_status = 'SUCCESS' THEN coalesce(p.amount, 0) ELSE 0 END AS BIGINT) AS paid_amount,
       CAST(CASE WHEN p.payment_status = 'SUCCESS' THEN coalesce(p.amount, 0) ELSE 0 END
            - coalesce(r.refund_total, 0) AS BIGINT) AS net_amount
FROM {{payments_current}} p
LEFT JOIN (SELECT payment_id, count(*) AS refund_count, sum(coalesce(refund_amount, 0)) AS refund_total
           FROM {{silver_refunds}} WHERE payment_id IS NOT NULL GROUP BY payment_id) r
  ON p.payment_id = r.payment_id
