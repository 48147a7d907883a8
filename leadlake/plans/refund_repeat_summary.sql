-- Refunds by repeat flag: count, amount (NULL ignored) and latest local time.
SELECT payment_id_discrepancy, count(*) AS refunds,
       CAST(sum(refund_amount) AS BIGINT) AS refund_amount,
       max(refund_datetime) AS last_refund
FROM {{silver_refunds}}
GROUP BY payment_id_discrepancy
