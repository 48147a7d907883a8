-- Current users: one row per user_id, newest updated_at, then latest run, then the fuller copy.
SELECT user_id,
       name,
       proper_name,
       email,
       city,
       created_at,
       updated_at,
       run_id,
       run_id AS batch_id,
       'mysql_users' AS source,
       CAST(NULL AS TIMESTAMP) AS ingested_datetime
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
           ORDER BY updated_at DESC NULLS LAST, run_timestamp DESC NULLS LAST,
                    CAST(user_id IS NOT NULL AS INTEGER) + CAST(name IS NOT NULL AS INTEGER) + CAST(email IS NOT NULL AS INTEGER) + CAST(city IS NOT NULL AS INTEGER) + CAST(created_at IS NOT NULL AS INTEGER) + CAST(updated_at IS NOT NULL AS INTEGER) DESC,
                    user_id DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, run_id DESC NULLS LAST) AS rn
  FROM (
    SELECT user_id,
         name,
         lower(trim(email)) AS email,
         city,
         created_at + INTERVAL 330 MINUTE AS created_at,
         updated_at + INTERVAL 330 MINUTE AS updated_at,
         array_to_string(list_transform(string_split(trim(name), ' '),
                         lambda w: upper(w[1]) || lower(w[2:])), ' ') AS proper_name,
           run_id, run_timestamp
    FROM users WHERE user_id IS NOT NULL AND updated_at IS NOT NULL)
) WHERE rn = 1
