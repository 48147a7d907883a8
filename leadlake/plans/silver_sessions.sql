-- One row per session with the mentor id parsed from text.
SELECT session_id,
       session_type,
       session_datetime,
       mentor_id,
       run_id,
       run_id AS batch_id,
       'mysql_sessions' AS source,
       CAST(NULL AS TIMESTAMP) AS ingested_datetime
FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id
           ORDER BY session_datetime DESC NULLS LAST, run_timestamp DESC NULLS LAST,
                    CAST(session_id IS NOT NULL AS INTEGER) + CAST(session_type IS NOT NULL AS INTEGER) + CAST(session_datetime IS NOT NULL AS INTEGER) + CAST(mentor_id IS NOT NULL AS INTEGER) DESC,
                    session_id DESC NULLS LAST, session_type DESC NULLS LAST, session_datetime DESC NULLS LAST, mentor_id DESC NULLS LAST, run_id DESC NULLS LAST) AS rn
  FROM (
    SELECT session_id,
         session_type,
         session_datetime + INTERVAL 330 MINUTE AS session_datetime,
         CASE WHEN regexp_full_match(mentor_id, '[0-9]+(\.0)?')
              THEN TRY_CAST(regexp_extract(mentor_id, '^([0-9]+)', 1) AS BIGINT) END AS mentor_id,
           run_id, run_timestamp
    FROM sessions WHERE session_id IS NOT NULL)
) WHERE rn = 1
