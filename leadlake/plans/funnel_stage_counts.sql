-- Current opportunities per platform and stage, with the stage's share of the platform.
SELECT platform, stage, count(*) AS opportunities,
       count(*) / sum(count(*)) OVER (PARTITION BY platform) AS share
FROM (SELECT o.stage, c.platform FROM {{silver_opportunities}} o
      LEFT JOIN {{campaigns_current}} c ON o.campaign_id = c.campaign_id)
GROUP BY platform, stage
