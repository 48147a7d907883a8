-- First-touch, last-touch and linear campaign credit for paying users.
WITH t AS (
  SELECT a.user_id, a.campaign_id, a.activity_date, a.activity_id
  FROM {{silver_activities}} a JOIN {{paid_times}} p ON a.user_id = p.user_id
  WHERE a.campaign_id IS NOT NULL AND a.activity_date < p.first_paid
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY activity_date, activity_id) AS fr,
         row_number() OVER (PARTITION BY user_id ORDER BY activity_date DESC, activity_id DESC) AS lr,
         count(*) OVER (PARTITION BY user_id) AS n
  FROM t
)
SELECT campaign_id, count(*) FILTER (WHERE fr = 1) AS first_touch_users,
       count(*) FILTER (WHERE lr = 1) AS last_touch_users,
       sum(1.0 / n) AS linear_credit, count(*) AS touches
FROM r GROUP BY campaign_id
