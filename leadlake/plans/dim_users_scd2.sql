-- Type 2 user versions: a new version whenever a tracked value changes.
WITH obs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, updated_at ORDER BY run_timestamp DESC,
             CAST(email IS NOT NULL AS INTEGER) + CAST(proper_name IS NOT NULL AS INTEGER)
             + CAST(city IS NOT NULL AS INTEGER) DESC,
             email DESC NULLS LAST, proper_name DESC NULLS LAST, city DESC NULLS LAST) AS rn
    FROM {{conformed_users}}) WHERE rn = 1
), marked AS (
  SELECT *, lag(updated_at) OVER w IS NULL
            OR (email IS DISTINCT FROM lag(email) OVER w)
            OR (proper_name IS DISTINCT FROM lag(proper_name) OVER w)
            OR (city IS DISTINCT FROM lag(city) OVER w) AS is_new
  FROM obs WINDOW w AS (PARTITION BY user_id ORDER BY updated_at)
), starts AS (
  SELECT user_id, email, proper_name, city, updated_at AS effective_start_date,
         lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS effective_end_date
  FROM marked WHERE is_new
)
SELECT sha256(CAST(user_id AS VARCHAR) || '|' || strftime(effective_start_date, '%Y-%m-%d %H:%M:%S')) AS user_sk,
       user_id, email, proper_name, city, effective_start_date, effective_end_date,
       effective_end_date IS NULL AS is_active
FROM starts
