-- Share of each payment mode among a local month's successful payments.
SELECT CAST(date_trunc('month', payment_datetime + INTERVAL '330 minutes') AS DATE) AS month, payment_mode,
       count(*) AS payments, count(DISTINCT user_id) AS payers,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY date_trunc('month', payment_datetime + INTERVAL '330 minutes')) AS share
FROM {{payments_current}} WHERE payment_status = 'SUCCESS'
GROUP BY date_trunc('month', payment_datetime + INTERVAL '330 minutes'), payment_mode
