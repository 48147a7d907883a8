-- Current extraction watermark per table: the flagged log row of the latest run.
SELECT t.table_name, c.last_watermark, c.run_id, t.log_rows
FROM (SELECT table_name, count(*) AS log_rows FROM etl_control GROUP BY table_name) t
LEFT JOIN (
  SELECT * FROM (
    SELECT table_name, last_watermark, run_id,
           row_number() OVER (PARTITION BY table_name ORDER BY run_timestamp DESC, last_watermark DESC, run_id DESC) AS rn
    FROM etl_control WHERE is_latest) WHERE rn = 1
) c ON t.table_name = c.table_name
