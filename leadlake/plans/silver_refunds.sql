-- One row per refund; the earliest refund of each payment is 'NO', later ones 'YES'.
WITH cur AS (
  SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY refund_id
           ORDER BY refund_datetime DESC NULLS LAST, run_timestamp DESC NULLS LAST,
                    CAST(refund_id IS NOT NULL AS INTEGER) + CAST(payment_id IS NOT NULL AS INTEGER) + CAST(refund_amount IS NOT NULL AS INTEGER) + CAST(reason IS NOT NULL AS INTEGER) + CAST(refund_datetime IS NOT NULL AS INTEGER) DESC,
                    refund_id DESC NULLS LAST, payment_id DESC NULLS LAST, refund_amount DESC NULLS LAST, reason DESC NULLS LAST, refund_datetime DESC NULLS LAST, run_id DESC NULLS LAST) AS rn
  FROM (
    SELECT refund_id,
         payment_id,
         refund_amount,
         reason,
         refund_datetime + INTERVAL 330 MINUTE AS refund_datetime,
           run_id, run_timestamp
    FROM refunds WHERE refund_id IS NOT NULL)
  ) WHERE rn = 1
)
SELECT refund_id,
       payment_id,
       refund_amount,
       reason,
       refund_datetime,
       CASE WHEN row_number() OVER (PARTITION BY payment_id
                                    ORDER BY refund_datetime ASC NULLS FIRST, refund_id) = 1
            THEN 'NO' ELSE 'YES' END AS payment_id_discrepancy,
       run_id,
       run_id AS batch_id,
       'mysql_refunds' AS source,
       CAST(NULL AS TIMESTAMP) AS ingested_datetime
FROM cur
