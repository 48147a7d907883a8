-- Calls per team of the counselor at call time.
SELECT d.team_name AS team, count(*) AS calls,
       count(*) FILTER (WHERE c.call_outcome = 'CONNECTED') AS connected,
       count(DISTINCT c.counselor_id) AS counselors
FROM {{silver_calls}} c
LEFT JOIN {{dim_counselors_scd2}} d
  ON c.counselor_id = d.counselor_id AND d.effective_start_date <= c.call_datetime
 AND (d.effective_end_date IS NULL OR c.call_datetime < d.effective_end_date)
WHERE c.counselor_id IS NOT NULL AND c.call_datetime IS NOT NULL
GROUP BY 1
