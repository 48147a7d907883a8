-- Each user's campaign: that of the earliest opportunity with a campaign.
SELECT user_id, campaign_id FROM (
  SELECT user_id, campaign_id, row_number() OVER (PARTITION BY user_id
         ORDER BY created_at ASC NULLS LAST, opportunity_id ASC) AS rn
  FROM {{silver_opportunities}} WHERE campaign_id IS NOT NULL AND user_id IS NOT NULL
) WHERE rn = 1
