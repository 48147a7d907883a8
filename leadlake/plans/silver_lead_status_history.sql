-- One row per status-history id, newest updated_at, then latest run.
SELECT id,
       opportunity_id,
       status,
       updated_at,
       run_id,
       run_id AS batch_id,
       'mysql_lead_status_history' AS source,
       CAST(NULL AS TIMESTAMP) AS ingested_datetime
FROM (
  SELECT *, row_number() OVER (PARTITION BY id
           ORDER BY updated_at DESC NULLS LAST, run_timestamp DESC NULLS LAST,
                    CAST(id IS NOT NULL AS INTEGER) + CAST(opportunity_id IS NOT NULL AS INTEGER) + CAST(status IS NOT NULL AS INTEGER) + CAST(updated_at IS NOT NULL AS INTEGER) DESC,
                    id DESC NULLS LAST, opportunity_id DESC NULLS LAST, status DESC NULLS LAST, updated_at DESC NULLS LAST, run_id DESC NULLS LAST) AS rn
  FROM (
    SELECT id,
         opportunity_id,
         status,
         updated_at + INTERVAL 330 MINUTE AS updated_at,
           run_id, run_timestamp
    FROM lead_status_history WHERE id IS NOT NULL)
) WHERE rn = 1
