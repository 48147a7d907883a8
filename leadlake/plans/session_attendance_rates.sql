-- Attendance per session, sessions nobody attended included.
WITH a AS (
  SELECT session_id, count(*) AS n, count(*) FILTER (WHERE attended_flag) AS att,
         count(*) FILTER (WHERE attended_flag IS NULL) AS unk
  FROM {{silver_session_attendance}} WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT s.session_id, s.session_type, s.session_datetime, coalesce(a.n, 0) AS attendance_rows,
       coalesce(a.att, 0) AS attended, coalesce(a.unk, 0) AS unknown,
       CAST(coalesce(a.att, 0) AS DOUBLE) / nullif(coalesce(a.n, 0) - coalesce(a.unk, 0), 0) AS rate
FROM {{silver_sessions}} s LEFT JOIN a ON s.session_id = a.session_id
