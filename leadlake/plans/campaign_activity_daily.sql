-- Daily activities and distinct users per campaign and activity type.
SELECT campaign_id, CAST(activity_date AS DATE) AS day, activity_type, count(*) AS activities,
       count(DISTINCT user_id) AS users
FROM {{silver_activities}} GROUP BY 1, 2, 3
