-- Current counselors: one row per counselor_id, newest updated_at, then latest run.
SELECT counselor_id,
       counselor_name,
       team_name,
       manager_name,
       updated_at,
       run_id,
       run_id AS batch_id,
       'mysql_counselors' AS source,
       CAST(NULL AS TIMESTAMP) AS ingested_datetime
FROM (
  SELECT *, row_number() OVER (PARTITION BY counselor_id
           ORDER BY updated_at DESC NULLS LAST, run_timestamp DESC NULLS LAST,
                    CAST(counselor_id IS NOT NULL AS INTEGER) + CAST(counselor_name IS NOT NULL AS INTEGER) + CAST(team_name IS NOT NULL AS INTEGER) + CAST(manager_name IS NOT NULL AS INTEGER) + CAST(updated_at IS NOT NULL AS INTEGER) DESC,
                    counselor_id DESC NULLS LAST, counselor_name DESC NULLS LAST, team_name DESC NULLS LAST, manager_name DESC NULLS LAST, updated_at DESC NULLS LAST, run_id DESC NULLS LAST) AS rn
  FROM (
    SELECT counselor_id,
         counselor_name,
         team_name,
         manager_name,
         updated_at + INTERVAL 330 MINUTE AS updated_at,
           run_id, run_timestamp
    FROM counselors WHERE counselor_id IS NOT NULL)
) WHERE rn = 1
