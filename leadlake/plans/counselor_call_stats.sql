-- Weekly calls, connected calls and talk time per counselor.
SELECT counselor_id, CAST(date_trunc('week', call_datetime) AS DATE) AS week, count(*) AS calls,
       count(*) FILTER (WHERE call_outcome = 'CONNECTED') AS connected,
       CAST(sum(duration_seconds) AS BIGINT) AS total_seconds, avg(duration_seconds) AS avg_seconds
FROM {{silver_calls}} WHERE counselor_id IS NOT NULL GROUP BY 1, 2
