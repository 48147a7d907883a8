-- One current row per payment across every delivered file.
SELECT payment_id, user_id, amount, payment_status, payment_datetime, updated_at,
       payment_mode, failure_reason, currency
FROM (
  SELECT *, row_number() OVER (PARTITION BY payment_id
          ORDER BY updated_at DESC NULLS LAST, payment_datetime DESC NULLS LAST,
                   arrived_at DESC, object_key DESC, line_no DESC) AS rn
  FROM {{payment_records}} WHERE payment_id IS NOT NULL
) WHERE rn = 1
