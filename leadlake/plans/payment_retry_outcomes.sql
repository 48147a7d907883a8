-- Failed reports before each payment's final status and minutes to recover.
WITH recs AS (
  SELECT DISTINCT payment_id, line, payment_status, updated_at
  FROM {{payment_records}} WHERE payment_id IS NOT NULL
), per AS (
  SELECT payment_id, count(*) AS reports, count(*) FILTER (WHERE payment_status = 'FAILED') AS failed_reports,
         min(updated_at) FILTER (WHERE payment_status = 'FAILED') AS first_failed_at
  FROM recs GROUP BY payment_id
)
SELECT per.payment_id, per.reports, per.failed_reports, c.payment_status AS final_status,
       coalesce(c.payment_status = 'SUCCESS' AND per.failed_reports > 0, false) AS recovered,
       CASE WHEN c.payment_status = 'SUCCESS' AND per.failed_reports > 0
            THEN (epoch_us(c.updated_at) - epoch_us(per.first_failed_at)) / 60000000.0 END AS minutes_to_success
FROM per LEFT JOIN {{payments_current}} c ON per.payment_id = c.payment_id
