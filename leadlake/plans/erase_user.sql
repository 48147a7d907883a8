-- Rows of each table, and those that name user 100007 or one of their leads or payments.
WITH sent AS (
  SELECT line, CASE WHEN line <> '' AND json_valid(trim(line)) THEN trim(line) END AS j FROM payment_feed
), records AS (
  SELECT TRY_CAST(json_extract_string(j, '$.user_id') AS BIGINT) AS user_id, TRY_CAST(json_extract_string(j, '$.payment_id') AS BIGINT) AS payment_id
  FROM sent WHERE json_type(j) = 'OBJECT'
), leads AS (
  SELECT DISTINCT opportunity_id FROM opportunities WHERE user_id = 100007 AND opportunity_id IS NOT NULL
), payments AS (
  SELECT DISTINCT payment_id FROM records WHERE user_id = 100007 AND payment_id IS NOT NULL
)
SELECT 'users' AS table_name, count(*) AS rows, count(*) FILTER (user_id = 100007) AS erased FROM users
UNION ALL SELECT 'session_attendance', count(*), count(*) FILTER (user_id = 100007) FROM session_attendance
UNION ALL SELECT 'opportunities', count(*), count(*) FILTER (user_id = 100007 OR l.opportunity_id IS NOT NULL)
  FROM opportunities t LEFT JOIN leads l ON t.opportunity_id = l.opportunity_id
UNION ALL SELECT 'activities', count(*), count(*) FILTER (user_id = 100007 OR l.opportunity_id IS NOT NULL)
  FROM activities t LEFT JOIN leads l ON t.opportunity_id = l.opportunity_id
UNION ALL SELECT 'calls', count(*), count(*) FILTER (user_id = 100007 OR l.opportunity_id IS NOT NULL)
  FROM calls t LEFT JOIN leads l ON t.opportunity_id = l.opportunity_id
UNION ALL SELECT 'lead_status_history', count(*), count(l.opportunity_id)
  FROM lead_status_history t LEFT JOIN leads l ON t.opportunity_id = l.opportunity_id
UNION ALL SELECT 'refunds', count(*), count(p.payment_id) FROM refunds t LEFT JOIN payments p ON t.payment_id = p.payment_id
UNION ALL SELECT 'payment_feed', (SELECT count(*) FROM payment_feed), count(*) FILTER (user_id = 100007) FROM records
