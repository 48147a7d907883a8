-- Emails sent before each paying user's first payment, by attributed platform and source.
WITH e AS (
  SELECT t.user_id, count(a.activity_id) AS emails
  FROM {{paid_times}} t
  LEFT JOIN {{silver_activities}} a
    ON a.user_id = t.user_id AND a.activity_type = 'EMAIL_SENT' AND a.activity_date < t.first_paid
  GROUP BY t.user_id
), g AS (
  SELECT e.user_id, e.emails, c.platform, c.campaign_source
  FROM e LEFT JOIN {{first_campaign}} f ON e.user_id = f.user_id
  LEFT JOIN {{campaigns_current}} c ON f.campaign_id = c.campaign_id
)
SELECT platform, campaign_source, count(*) AS paying_users, CAST(sum(emails) AS BIGINT) AS emails,
       CAST(sum(emails) AS DOUBLE) / count(*) AS avg_emails
FROM g GROUP BY platform, campaign_source
