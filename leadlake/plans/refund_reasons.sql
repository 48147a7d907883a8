-- Refunds per reason, ignoring case and surrounding spaces.
SELECT lower(trim(reason)) AS reason_key, count(*) AS refunds, CAST(sum(refund_amount) AS BIGINT) AS refund_amount,
       count(*) FILTER (WHERE payment_id_discrepancy = 'YES') AS repeats
FROM {{silver_refunds}} GROUP BY 1
