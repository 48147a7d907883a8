-- One row per attendance record, newest joined_at, then latest run.
SELECT attendance_id,
       session_id,
       user_id,
       joined_at,
       attended_flag,
       run_id,
       run_id AS batch_id,
       'mysql_session_attendance' AS source,
       CAST(NULL AS TIMESTAMP) AS ingested_datetime
FROM (
  SELECT *, row_number() OVER (PARTITION BY attendance_id
           ORDER BY joined_at DESC NULLS LAST, run_timestamp DESC NULLS LAST,
                    CAST(attendance_id IS NOT NULL AS INTEGER) + CAST(session_id IS NOT NULL AS INTEGER) + CAST(user_id IS NOT NULL AS INTEGER) + CAST(joined_at IS NOT NULL AS INTEGER) + CAST(attended_flag IS NOT NULL AS INTEGER) DESC,
                    attendance_id DESC NULLS LAST, session_id DESC NULLS LAST, user_id DESC NULLS LAST, joined_at DESC NULLS LAST, attended_flag DESC NULLS LAST, run_id DESC NULLS LAST) AS rn
  FROM (
    SELECT attendance_id,
         session_id,
         user_id,
         joined_at + INTERVAL 330 MINUTE AS joined_at,
         attended_flag,
           run_id, run_timestamp
    FROM session_attendance WHERE attendance_id IS NOT NULL)
) WHERE rn = 1
