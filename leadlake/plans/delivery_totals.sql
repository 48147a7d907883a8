-- Per feed: files delivered, records sent, records rejected.
WITH l AS (
  SELECT 'payments' AS entity, object_key, line FROM payment_feed
  UNION ALL
  SELECT 'campaigns', object_key, line FROM campaign_feed
), v AS (
  SELECT *, line <> '' AS nonblank,
         coalesce(json_type(CASE WHEN json_valid(trim(line)) THEN trim(line) END) = 'OBJECT', false) AS ok
  FROM l
)
SELECT entity, count(DISTINCT object_key) AS batches,
       count(*) FILTER (WHERE nonblank AND ok) AS sent,
       count(*) FILTER (WHERE nonblank AND NOT ok) AS failed
FROM v GROUP BY entity
