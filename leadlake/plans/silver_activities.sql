-- One row per activity; type kept only when exactly one of the four known values.
SELECT activity_id,
       opportunity_id,
       user_id,
       campaign_id,
       activity_type,
       activity_date,
       notes,
       run_id,
       run_id AS batch_id,
       'mysql_activities' AS source,
       CAST(NULL AS TIMESTAMP) AS ingested_datetime
FROM (
  SELECT *, row_number() OVER (PARTITION BY activity_id
           ORDER BY activity_date DESC NULLS LAST, run_timestamp DESC NULLS LAST,
                    CAST(activity_id IS NOT NULL AS INTEGER) + CAST(opportunity_id IS NOT NULL AS INTEGER) + CAST(user_id IS NOT NULL AS INTEGER) + CAST(campaign_id IS NOT NULL AS INTEGER) + CAST(activity_type IS NOT NULL AS INTEGER) + CAST(activity_date IS NOT NULL AS INTEGER) + CAST(notes IS NOT NULL AS INTEGER) DESC,
                    activity_id DESC NULLS LAST, opportunity_id DESC NULLS LAST, user_id DESC NULLS LAST, campaign_id DESC NULLS LAST, activity_type DESC NULLS LAST, activity_date DESC NULLS LAST, notes DESC NULLS LAST, run_id DESC NULLS LAST) AS rn
  FROM (
    SELECT activity_id,
         opportunity_id,
         user_id,
         CASE WHEN regexp_full_match(campaign_id, '[0-9]+(\.0)?')
              THEN TRY_CAST(regexp_extract(campaign_id, '^([0-9]+)', 1) AS BIGINT) END AS campaign_id,
         CASE WHEN activity_type IN ('EMAIL_SENT', 'EMAIL_OPENED', 'MEETING_SCHEDULED', 'MEETING_HELD') THEN activity_type ELSE 'OTHERS' END AS activity_type,
         activity_date + INTERVAL 330 MINUTE AS activity_date,
         notes,
           run_id, run_timestamp
    FROM activities WHERE activity_id IS NOT NULL)
) WHERE rn = 1
