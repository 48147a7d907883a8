-- Per opportunity: first CONTACTED time and first WON time at or after it.
WITH rows AS (
  SELECT * FROM {{silver_lead_status_history}}
  WHERE updated_at IS NOT NULL AND opportunity_id IS NOT NULL
), c AS (
  SELECT opportunity_id, min(updated_at) FILTER (WHERE status = 'CONTACTED') AS contacted_at
  FROM rows GROUP BY opportunity_id
)
SELECT c.opportunity_id, c.contacted_at,
       (SELECT min(r.updated_at) FROM rows r
        WHERE r.opportunity_id = c.opportunity_id AND r.status = 'WON'
          AND r.updated_at >= c.contacted_at) AS won_at
FROM c
