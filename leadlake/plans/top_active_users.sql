-- The ten users with the most activities and their share of all activities.
SELECT CAST(row_number() OVER (ORDER BY activities DESC, user_id) AS INTEGER) AS rank, user_id, activities,
       CAST(activities AS DOUBLE) / (SELECT count(*) FROM {{silver_activities}}) AS share
FROM (SELECT user_id, count(*) AS activities FROM {{silver_activities}}
      WHERE user_id IS NOT NULL GROUP BY user_id)
ORDER BY activities DESC, user_id LIMIT 10
