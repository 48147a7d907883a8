-- Failure rate per payment mode, and failed payments per reason.
SELECT 'payment_mode' AS dimension, payment_mode AS value, count(*) AS payments,
       count(*) FILTER (WHERE payment_status = 'FAILED') AS failed,
       CAST(count(*) FILTER (WHERE payment_status = 'FAILED') AS DOUBLE) / count(*) AS rate
FROM {{payments_current}} GROUP BY payment_mode
UNION ALL
SELECT 'failure_reason', failure_reason, count(*), count(*),
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER ()
FROM {{payments_current}} WHERE payment_status = 'FAILED' GROUP BY failure_reason
