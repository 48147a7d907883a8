-- Per-file campaign rows: latest updated_at (else start_date, else first line) per campaign.
WITH f AS (
  SELECT *, bool_or(updated_at IS NOT NULL) OVER (PARTITION BY object_key) AS has_upd,
            bool_or(start_date IS NOT NULL) OVER (PARTITION BY object_key) AS has_start
  FROM {{campaign_records}}
)
SELECT object_key, regexp_extract(object_key, '[^/]*$') AS batch_id,
       campaign_id, platform, campaign_source, daily_spend, clicks, campaign_date,
       updated_at, ad_format, conversion_rate, region,
       'api_campaigns' AS source, CAST(NULL AS TIMESTAMP) AS ingested_datetime
FROM (
  SELECT *, row_number() OVER (PARTITION BY object_key, campaign_id
          ORDER BY CASE WHEN has_upd THEN updated_at WHEN has_start THEN start_date END DESC NULLS LAST,
                   CASE WHEN has_upd OR has_start THEN line_no ELSE -line_no END DESC) AS rn
  FROM f
) WHERE rn = 1
