-- Per paying user: first and last successful payment, shifted to local time.
SELECT user_id, min(payment_datetime + INTERVAL 330 MINUTE) AS first_paid,
       max(payment_datetime + INTERVAL 330 MINUTE) AS last_paid
FROM {{payments_current}}
WHERE payment_status = 'SUCCESS' AND payment_datetime IS NOT NULL AND user_id IS NOT NULL
GROUP BY user_id
