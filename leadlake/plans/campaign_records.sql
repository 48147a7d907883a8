-- Valid campaign records (one JSON object per non-blank line) with typed fields.
SELECT object_key, arrived_at, line_no, line,
       TRY_CAST(json_extract_string(j, '$.campaign_id') AS BIGINT) AS campaign_id,
       json_extract_string(j, '$.platform') AS platform,
       json_extract_string(j, '$.source') AS campaign_source,
       TRY_CAST(json_extract_string(j, '$.daily_spend') AS BIGINT) AS daily_spend,
       TRY_CAST(json_extract_string(j, '$.clicks') AS BIGINT) AS clicks,
       TRY_CAST(json_extract_string(j, '$.campaign_date') AS DATE) AS campaign_date,
       TRY_CAST(json_extract_string(j, '$.updated_at') AS TIMESTAMP) AS updated_at,
       TRY_CAST(json_extract_string(j, '$.start_date') AS TIMESTAMP) AS start_date,
       json_extract_string(j, '$.ad_format') AS ad_format,
       TRY_CAST(json_extract_string(j, '$.conversion_rate') AS DOUBLE) AS conversion_rate,
       json_extract_string(j, '$.region') AS region
FROM (SELECT *, CASE WHEN line <> '' AND json_valid(trim(line)) THEN trim(line) END AS j
      FROM campaign_feed)
WHERE json_type(j) = 'OBJECT'
