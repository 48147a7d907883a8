-- Accounts joined by shared addresses: every account reaches the least one that any chain leads to.
WITH RECURSIVE owned AS (
  SELECT DISTINCT user_id, lower(trim(email, ' ')) AS email FROM users WHERE user_id IS NOT NULL
), links AS (
  SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM owned a JOIN owned b ON a.email = b.email AND a.email <> ''
), reached AS (
  SELECT DISTINCT user_id, user_id AS other FROM owned
  UNION
  SELECT r.user_id, l.b FROM reached r JOIN links l ON r.other = l.a
), people AS (
  SELECT user_id, min(other) AS person_id FROM reached GROUP BY user_id
)
SELECT user_id, person_id, count(*) OVER (PARTITION BY person_id) AS accounts FROM people
