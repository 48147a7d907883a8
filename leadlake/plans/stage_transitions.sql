-- Consecutive status pairs per opportunity with their mean gap in hours.
WITH s AS (
  SELECT opportunity_id, status, updated_at,
         lag(status) OVER w AS prev_status, lag(updated_at) OVER w AS prev_at,
         row_number() OVER w AS seq
  FROM {{silver_lead_status_history}}
  WHERE updated_at IS NOT NULL
  WINDOW w AS (PARTITION BY opportunity_id ORDER BY updated_at, id)
)
SELECT prev_status AS from_status, status AS to_status, count(*) AS transitions,
       avg((epoch_us(updated_at) - epoch_us(prev_at)) / 3600000000.0) AS mean_hours
FROM s WHERE seq > 1 GROUP BY 1, 2
