-- Attended over recorded sessions per user.
SELECT user_id, count(attended_flag) AS recorded, count(*) FILTER (WHERE attended_flag) AS attended,
       count(*) FILTER (WHERE attended_flag IS NULL) AS unknown,
       CAST(count(*) FILTER (WHERE attended_flag) AS DOUBLE) / nullif(count(attended_flag), 0) AS score
FROM {{silver_session_attendance}} GROUP BY user_id
