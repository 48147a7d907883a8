-- Weekly calls per counselor (team as of each call) against the team's weekly mean.
WITH per AS (
  SELECT CAST(date_trunc('week', c.call_datetime) AS DATE) AS week, d.team_name AS team,
         c.counselor_id, count(*) AS calls
  FROM {{silver_calls}} c
  LEFT JOIN {{dim_counselors_scd2}} d
    ON c.counselor_id = d.counselor_id AND d.effective_start_date <= c.call_datetime
   AND (d.effective_end_date IS NULL OR c.call_datetime < d.effective_end_date)
  WHERE c.counselor_id IS NOT NULL AND c.call_datetime IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT *, avg(calls) OVER (PARTITION BY week, team) AS team_avg_calls,
       calls / avg(calls) OVER (PARTITION BY week, team) AS load_ratio
FROM per
