-- Share of each counselor's called users who paid at or after the first call.
WITH pairs AS (
  SELECT counselor_id, user_id, min(call_datetime) AS first_call
  FROM {{silver_calls}} WHERE counselor_id IS NOT NULL GROUP BY counselor_id, user_id
), per AS (
  SELECT p.counselor_id, count(p.user_id) AS called_users,
         count(*) FILTER (WHERE t.last_paid >= p.first_call) AS converted_users
  FROM pairs p LEFT JOIN {{paid_times}} t ON p.user_id = t.user_id
  GROUP BY p.counselor_id
)
SELECT *, CAST(converted_users AS DOUBLE) / nullif(called_users, 0) AS conversion_rate,
       CAST(dense_rank() OVER (ORDER BY CAST(converted_users AS DOUBLE) / nullif(called_users, 0)
                               DESC NULLS LAST) AS INTEGER) AS conversion_rank
FROM per
