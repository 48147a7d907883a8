-- One row per call with the counselor id parsed from text.
SELECT call_id,
       user_id,
       counselor_id,
       opportunity_id,
       call_datetime,
       duration_seconds,
       call_outcome,
       call_type,
       run_id,
       run_id AS batch_id,
       'mysql_calls' AS source,
       CAST(NULL AS TIMESTAMP) AS ingested_datetime
FROM (
  SELECT *, row_number() OVER (PARTITION BY call_id
           ORDER BY call_datetime DESC NULLS LAST, run_timestamp DESC NULLS LAST,
                    CAST(call_id IS NOT NULL AS INTEGER) + CAST(user_id IS NOT NULL AS INTEGER) + CAST(counselor_id IS NOT NULL AS INTEGER) + CAST(opportunity_id IS NOT NULL AS INTEGER) + CAST(call_datetime IS NOT NULL AS INTEGER) + CAST(duration_seconds IS NOT NULL AS INTEGER) + CAST(call_outcome IS NOT NULL AS INTEGER) + CAST(call_type IS NOT NULL AS INTEGER) DESC,
                    call_id DESC NULLS LAST, user_id DESC NULLS LAST, counselor_id DESC NULLS LAST, opportunity_id DESC NULLS LAST, call_datetime DESC NULLS LAST, duration_seconds DESC NULLS LAST, call_outcome DESC NULLS LAST, call_type DESC NULLS LAST, run_id DESC NULLS LAST) AS rn
  FROM (
    SELECT call_id,
         user_id,
         CASE WHEN regexp_full_match(counselor_id, '[0-9]+(\.0)?')
              THEN TRY_CAST(regexp_extract(counselor_id, '^([0-9]+)', 1) AS BIGINT) END AS counselor_id,
         opportunity_id,
         call_datetime + INTERVAL 330 MINUTE AS call_datetime,
         duration_seconds,
         call_outcome,
         call_type,
           run_id, run_timestamp
    FROM calls WHERE call_id IS NOT NULL)
) WHERE rn = 1
