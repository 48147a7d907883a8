-- Per-file payment rows: latest payment_datetime per payment id within each file.
SELECT object_key, regexp_extract(object_key, '[^/]*$') AS batch_id,
       payment_id, user_id, amount, payment_status, payment_datetime, updated_at,
       payment_mode, failure_reason, currency, gateway_ref,
       'api_payments' AS source, CAST(NULL AS TIMESTAMP) AS ingested_datetime
FROM (
  SELECT *, row_number() OVER (PARTITION BY object_key, payment_id
          ORDER BY payment_datetime DESC NULLS LAST, line_no DESC) AS rn
  FROM {{payment_records}}
) WHERE rn = 1
