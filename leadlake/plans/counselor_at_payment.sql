-- The counselor on the payer's opportunity version valid at payment time.
WITH typed AS (
  SELECT opportunity_id, user_id, updated_at, run_timestamp,
         CASE WHEN regexp_full_match(assigned_counselor_id, '[0-9]+(\.0)?')
              THEN TRY_CAST(regexp_extract(assigned_counselor_id, '^([0-9]+)', 1) AS BIGINT) END AS counselor_id
  FROM opportunities WHERE opportunity_id IS NOT NULL AND updated_at IS NOT NULL
), obs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY opportunity_id, updated_at ORDER BY run_timestamp DESC,
             CAST(user_id IS NOT NULL AS INTEGER) + CAST(counselor_id IS NOT NULL AS INTEGER) DESC,
             user_id DESC NULLS LAST, counselor_id DESC NULLS LAST) AS rn
    FROM typed) WHERE rn = 1
), v AS (
  SELECT *, lead(updated_at) OVER (PARTITION BY opportunity_id ORDER BY updated_at) AS end_at FROM obs
), m AS (
  SELECT p.payment_id, p.user_id, p.payment_datetime, v.opportunity_id, v.counselor_id,
         row_number() OVER (PARTITION BY p.payment_id ORDER BY v.updated_at DESC NULLS LAST,
                            v.opportunity_id DESC NULLS LAST) AS rn
  FROM {{payments_current}} p
  LEFT JOIN v ON p.user_id = v.user_id AND v.updated_at <= p.payment_datetime
             AND (v.end_at IS NULL OR p.payment_datetime < v.end_at)
)
SELECT payment_id, user_id, payment_datetime, opportunity_id, counselor_id FROM m WHERE rn = 1
