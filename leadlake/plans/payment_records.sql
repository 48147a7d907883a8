-- Valid payment records (one JSON object per non-blank line) with typed fields.
SELECT object_key, arrived_at, line_no, line,
       TRY_CAST(json_extract_string(j, '$.payment_id') AS BIGINT) AS payment_id,
       TRY_CAST(json_extract_string(j, '$.user_id') AS BIGINT) AS user_id,
       TRY_CAST(json_extract_string(j, '$.amount') AS BIGINT) AS amount,
       json_extract_string(j, '$.payment_status') AS payment_status,
       TRY_CAST(json_extract_string(j, '$.payment_datetime') AS TIMESTAMP) AS payment_datetime,
       TRY_CAST(json_extract_string(j, '$.updated_at') AS TIMESTAMP) AS updated_at,
       coalesce(json_extract_string(j, '$.payment_mode'), 'UNKNOWN') AS payment_mode,
       json_extract_string(j, '$.failure_reason') AS failure_reason,
       coalesce(json_extract_string(j, '$.currency'), 'UNKNOWN') AS currency,
       json_extract_string(j, '$.gateway_ref') AS gateway_ref
FROM (SELECT *, CASE WHEN line <> '' AND json_valid(trim(line)) THEN trim(line) END AS j
      FROM payment_feed)
WHERE json_type(j) = 'OBJECT'
