-- Field usage per feed: records sending each field, nulls, first and last arrival.
WITH l AS (
  SELECT 'payments' AS entity, arrived_at, line FROM payment_feed
  UNION ALL
  SELECT 'campaigns', arrived_at, line FROM campaign_feed
), recs AS (
  SELECT entity, arrived_at, j FROM (
    SELECT *, CASE WHEN line <> '' AND json_valid(trim(line)) THEN trim(line) END AS j FROM l)
  WHERE json_type(j) = 'OBJECT'
), fields AS (
  SELECT entity, arrived_at, j, unnest(list_distinct(json_keys(j))) AS field FROM recs
)
SELECT entity, field, count(*) AS records,
       count(*) FILTER (WHERE json_type(j, '$."' || field || '"') = 'NULL') AS null_values,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM fields GROUP BY entity, field
