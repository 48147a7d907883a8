-- Logged watermarks with the never-decreasing effective watermark and regressions.
WITH e AS (
  SELECT table_name, run_id, run_timestamp, last_watermark,
         max(last_watermark) OVER (PARTITION BY table_name ORDER BY run_timestamp, run_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS effective_watermark
  FROM etl_control
)
SELECT *, coalesce(last_watermark < lag(effective_watermark) OVER (PARTITION BY table_name
                                                                    ORDER BY run_timestamp, run_id), false) AS regressed
FROM e
