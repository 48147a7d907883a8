-- One current row per campaign across every delivered file.
SELECT campaign_id, platform, campaign_source, daily_spend, clicks, campaign_date,
       updated_at, ad_format, conversion_rate, region
FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign_id
          ORDER BY updated_at DESC NULLS LAST, arrived_at DESC, object_key DESC, line_no DESC) AS rn
  FROM {{campaign_records}} WHERE campaign_id IS NOT NULL
) WHERE rn = 1
