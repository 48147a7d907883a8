-- Type 2 counselor versions: a new version whenever name, team or manager changes.
WITH obs AS (
  SELECT * FROM (
    SELECT counselor_id, counselor_name, team_name, manager_name,
           updated_at + INTERVAL 330 MINUTE AS updated_at,
           row_number() OVER (PARTITION BY counselor_id, updated_at ORDER BY run_timestamp DESC,
             CAST(counselor_name IS NOT NULL AS INTEGER) + CAST(team_name IS NOT NULL AS INTEGER)
             + CAST(manager_name IS NOT NULL AS INTEGER) DESC,
             counselor_name DESC NULLS LAST, team_name DESC NULLS LAST, manager_name DESC NULLS LAST) AS rn
    FROM counselors WHERE counselor_id IS NOT NULL AND updated_at IS NOT NULL) WHERE rn = 1
), marked AS (
  SELECT *, lag(updated_at) OVER w IS NULL
            OR (counselor_name IS DISTINCT FROM lag(counselor_name) OVER w)
            OR (team_name IS DISTINCT FROM lag(team_name) OVER w)
            OR (manager_name IS DISTINCT FROM lag(manager_name) OVER w) AS is_new
  FROM obs WINDOW w AS (PARTITION BY counselor_id ORDER BY updated_at)
), starts AS (
  SELECT counselor_id, counselor_name, team_name, manager_name, updated_at AS effective_start_date,
         lead(updated_at) OVER (PARTITION BY counselor_id ORDER BY updated_at) AS effective_end_date
  FROM marked WHERE is_new
)
SELECT sha256(CAST(counselor_id AS VARCHAR) || '|' || strftime(effective_start_date, '%Y-%m-%d %H:%M:%S')) AS counselor_sk,
       counselor_id, counselor_name, team_name, manager_name, effective_start_date,
       effective_end_date, effective_end_date IS NULL AS is_active
FROM starts
