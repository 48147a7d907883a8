-- Current opportunities with text ids parsed: digits with an optional '.0'.
SELECT opportunity_id,
       user_id,
       assigned_counselor_id,
       campaign_id,
       stage,
       created_at,
       updated_at,
       run_id,
       run_id AS batch_id,
       'mysql_opportunities' AS source,
       CAST(NULL AS TIMESTAMP) AS ingested_datetime
FROM (
  SELECT *, row_number() OVER (PARTITION BY opportunity_id
           ORDER BY updated_at DESC NULLS LAST, run_timestamp DESC NULLS LAST,
                    CAST(opportunity_id IS NOT NULL AS INTEGER) + CAST(user_id IS NOT NULL AS INTEGER) + CAST(assigned_counselor_id IS NOT NULL AS INTEGER) + CAST(campaign_id IS NOT NULL AS INTEGER) + CAST(stage IS NOT NULL AS INTEGER) + CAST(created_at IS NOT NULL AS INTEGER) + CAST(updated_at IS NOT NULL AS INTEGER) DESC,
                    opportunity_id DESC NULLS LAST, user_id DESC NULLS LAST, assigned_counselor_id DESC NULLS LAST, campaign_id DESC NULLS LAST, stage DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, run_id DESC NULLS LAST) AS rn
  FROM (
    SELECT opportunity_id,
         user_id,
         CASE WHEN regexp_full_match(assigned_counselor_id, '[0-9]+(\.0)?')
              THEN TRY_CAST(regexp_extract(assigned_counselor_id, '^([0-9]+)', 1) AS BIGINT) END AS assigned_counselor_id,
         CASE WHEN regexp_full_match(campaign_id, '[0-9]+(\.0)?')
              THEN TRY_CAST(regexp_extract(campaign_id, '^([0-9]+)', 1) AS BIGINT) END AS campaign_id,
         stage,
         created_at + INTERVAL 330 MINUTE AS created_at,
         updated_at + INTERVAL 330 MINUTE AS updated_at,
           run_id, run_timestamp
    FROM opportunities WHERE opportunity_id IS NOT NULL)
) WHERE rn = 1
